"""Port inventory: validation, binding of ports to interfaces, request planning.

A billed port is bound to an interface index (``snmpid``) on its router by one
of two rules: ``ref = 'ifname'`` matches the interface name, ``ref = 'ifip'``
the interface address.  Matching is exact (case and white space count) and a
null never matches.  The two rules are kept as two equi-joins and unioned, so
each is a hash or broadcast join instead of one join on a disjunction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portmeter.functions.net import counter_oid, inet_ntoa
from portmeter.session import shared_root

PORT_COLUMNS = ["name", "routerip", "ref", "ifname", "ifip", "group_id", "contract_speed"]
DEFAULT_COMMUNITY = "load"  # read community used when a router has none of its own
MAX_OIDS = 20  # OIDs per request: ten ports, in and out


def _port_summary(ports: DataFrame) -> DataFrame:
    """Per name: smallest and largest whole row, and the row count.

    Equal smallest and largest rows mean all rows of the name are identical.
    Min and max are partial aggregates, so a name with many copies is combined
    map-side instead of being gathered into one task.
    """
    row = F.struct(*[F.col(c) for c in PORT_COLUMNS])
    return ports.groupBy("name").agg(
        F.min(row).alias("lo"), F.max(row).alias("hi"), F.count(F.lit(1)).alias("n_rows")
    )


def read_inventory(ports: DataFrame) -> DataFrame:
    """One row per port name whose rows are all identical.

    Exact repeats collapse to one row; names with two or more different rows are
    left out (see :func:`inventory_conflicts`).  Names compare exactly, so names
    differing by case or a trailing space are distinct ports.
    """
    s = _port_summary(ports)
    return s.filter(F.col("lo").eqNullSafe(F.col("hi"))).select("lo.*")


def inventory_conflicts(ports: DataFrame) -> DataFrame:
    """Names with two or more different rows: the unique-key violations."""
    s = _port_summary(ports)
    return s.filter(~F.col("lo").eqNullSafe(F.col("hi"))).select(
        "name", "n_rows", F.lit("conflicting_rows").alias("problem")
    )


def resolve_by_ifname(ports: DataFrame, ifaces: DataFrame) -> DataFrame:
    """Bindings of ports with ``ref = 'ifname'`` by exact interface name on the same router."""
    p = ports.filter(F.col("ref") == "ifname").select("name", "routerip", "ifname").distinct()
    i = ifaces.select("routerip", "ifname", "snmpid").distinct()
    return p.join(i, ["routerip", "ifname"], "inner").select("name", "routerip", "snmpid").distinct()


def resolve_by_ifip(ports: DataFrame, ifaces: DataFrame) -> DataFrame:
    """Bindings of ports with ``ref = 'ifip'`` by interface address on the same router."""
    p = ports.filter(F.col("ref") == "ifip").select("name", "routerip", "ifip").distinct()
    i = ifaces.select("routerip", "ifip", "snmpid").distinct()
    return p.join(i, ["routerip", "ifip"], "inner").select("name", "routerip", "snmpid").distinct()


def resolve_ports(ports: DataFrame, ifaces: DataFrame) -> DataFrame:
    """All bindings of both rules for all routers at once (distinct union)."""
    return resolve_by_ifname(ports, ifaces).unionByName(resolve_by_ifip(ports, ifaces)).distinct()


def port_bindings(inventory: DataFrame, bindings: DataFrame) -> DataFrame:
    """The interface accounting reads for each inventory port: its smallest bound ``snmpid``.

    The port's ``contract_speed`` and ``group_id`` ride along, so samples
    carry them and the ledger never joins the inventory on its per-poll rows.
    """
    return (
        inventory.select("name", "routerip", "contract_speed", "group_id")
        .join(bindings, ["name", "routerip"], "inner")
        .groupBy("name", "routerip", "contract_speed", "group_id")
        .agg(F.min("snmpid").alias("snmpid"))
    )


def list_devices(ports: DataFrame, routers: DataFrame, default: str = DEFAULT_COMMUNITY) -> DataFrame:
    """One row per router that has a billed port, with dotted address and read community."""
    r = ports.select("routerip").distinct()
    d = routers.select(F.col("ip").alias("routerip"), "snmp_ro").distinct()
    return r.join(d, "routerip", "left").select(
        "routerip",
        inet_ntoa("routerip").alias("ip_text"),
        F.coalesce(F.col("snmp_ro"), F.lit(default)).alias("snmp_ro"),
    )


def counter_oids(bindings: DataFrame) -> DataFrame:
    """Two rows per binding: the inbound and the outbound 64-bit octet counter OID.

    Other columns of ``bindings`` (such as the contract speed) are kept.
    """
    return bindings.select("*", F.explode(F.array(F.lit("in"), F.lit("out"))).alias("direction")).withColumn(
        "oid", counter_oid("direction", "snmpid")
    )


def poll_batches(oids: DataFrame, max_oids: int = MAX_OIDS) -> DataFrame:
    """Split each router's counter OIDs into requests of at most ``max_oids``, the last shorter.

    Rows are numbered per router by name (binary order), snmpid, then in before
    out.  The numbering needs no window over a router: a global sort range-
    partitions the rows, so even a router holding most ports is spread over
    many tasks.  A row's number is its position inside its sorted partition
    plus the router's rows in earlier partitions, taken from a small table of
    (router, partition) counts.  The sorted rows are checkpointed (an
    inventory-sized write) so that both uses see the same partitions.
    """
    keys = ["routerip", "name", "snmpid", "_out"]
    ordered = (
        oids.withColumn("_out", F.col("direction") == "out")
        .orderBy(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered = ordered.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # The sort samples its input to choose range boundaries, so two evaluations
    # may cut partitions differently; counts and rows must come from one
    # materialised ordering.  It is checkpointed in the shared folder.
    shared_root(oids.sparkSession)
    ordered = ordered.checkpoint()
    parts = ordered.groupBy("routerip", "_pid").agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("routerip").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = ordered.join(parts.select("routerip", "_pid", "_first", "_before"), ["routerip", "_pid"], "inner")
    numbered = numbered.withColumn("i", F.col("_local") - F.col("_first") + F.col("_before")).withColumn(
        "batch_no", (F.col("i") / max_oids).cast("int")
    )
    return (
        numbered.groupBy("routerip", "batch_no")
        .agg(F.array_sort(F.collect_list(F.struct("i", "oid"))).alias("items"))
        .select(
            "routerip",
            "batch_no",
            F.transform("items", lambda x: x["oid"]).alias("oids"),
            F.size("items").alias("n_oids"),
        )
    )


def poll_plan(batches: DataFrame, devices: DataFrame) -> DataFrame:
    """The collector's request plan: per router and batch, address, community and OIDs."""
    return batches.join(devices, "routerip", "inner").select(
        "routerip", "ip_text", "snmp_ro", "batch_no", "oids", "n_oids"
    )


def _bad_ref(ref) -> F.Column:
    return ref.isNull() | ~ref.isin("ifname", "ifip")


def unmatched_ports(ports: DataFrame, bindings: DataFrame) -> DataFrame:
    """Ports that bind to no interface, with the reason ``bad_ref`` or ``no_interface``."""
    bound = bindings.select("name").distinct()
    return (
        ports.select("name", "routerip", "ref")
        .distinct()
        .join(bound, "name", "left_anti")
        .withColumn("reason", F.when(_bad_ref(F.col("ref")), "bad_ref").otherwise("no_interface"))
    )


def ambiguous_port_bindings(bindings: DataFrame) -> DataFrame:
    """Ports bound to more than one interface, and the one accounting uses (the smallest)."""
    return (
        bindings.groupBy("name", "routerip")
        .agg(F.array_sort(F.collect_set("snmpid")).alias("snmpids"))
        .filter(F.size("snmpids") >= 2)
        .select(
            "name",
            "routerip",
            F.size("snmpids").alias("n_matches"),
            "snmpids",
            F.element_at("snmpids", 1).alias("chosen_snmpid"),
        )
    )


def orphan_interfaces(ifaces: DataFrame, bindings: DataFrame) -> DataFrame:
    """Discovered interfaces that no billed port binds to."""
    used = bindings.select("routerip", "snmpid").distinct()
    return ifaces.select("routerip", "snmpid", "ifname").distinct().join(used, ["routerip", "snmpid"], "left_anti")


def inventory_validation(ports: DataFrame, ifaces: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every rule violation of the port inventory, one row per (name, problem).

    ``n_rows`` counts the input rows of the name that show the problem.
    """
    rows = ports.groupBy(*PORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    groups = contracts.select(F.col("id").alias("group_id")).distinct().withColumn("known_group", F.lit(True))
    resolved = resolve_ports(ports, ifaces).select("name").distinct().withColumn("resolved", F.lit(True))
    flagged = rows.join(groups, "group_id", "left").withColumn(
        "unknown_group", (F.col("group_id") > 0) & F.col("known_group").isNull()
    )
    copies = F.col("copies")
    per_name = (
        flagged.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("n_distinct"),
            F.sum(copies).alias("n_rows"),
            F.sum(F.when(copies > 1, copies).otherwise(0)).alias("repeated_row"),
            F.sum(F.when(_bad_ref(F.col("ref")), copies).otherwise(0)).alias("bad_ref"),
            F.sum(
                F.when(F.col("contract_speed").isNull() | (F.col("contract_speed") == 0), copies).otherwise(0)
            ).alias("null_speed"),
            F.sum(F.when(F.col("unknown_group"), copies).otherwise(0)).alias("unknown_group"),
        )
        .join(resolved, "name", "left")
    )
    problems = F.array(
        F.struct(F.lit("repeated_row").alias("problem"), F.col("repeated_row").alias("n")),
        F.struct(
            F.lit("conflicting_rows").alias("problem"),
            F.when(F.col("n_distinct") > 1, F.col("n_rows")).otherwise(0).alias("n"),
        ),
        F.struct(F.lit("bad_ref").alias("problem"), F.col("bad_ref").alias("n")),
        F.struct(F.lit("null_speed").alias("problem"), F.col("null_speed").alias("n")),
        F.struct(F.lit("unknown_group").alias("problem"), F.col("unknown_group").alias("n")),
        F.struct(
            F.lit("unresolved").alias("problem"),
            F.when(F.col("resolved").isNull(), F.col("n_rows")).otherwise(0).alias("n"),
        ),
    )
    return (
        per_name.select("name", F.explode(problems).alias("p"))
        .filter(F.col("p.n") > 0)
        .select("name", F.col("p.problem").alias("problem"), F.col("p.n").cast("bigint").alias("n_rows"))
    )


def _loose(text) -> F.Column:
    """Text without regard to case and to spaces at either end."""
    return F.lower(F.trim(text))


def inventory_repair(ports: DataFrame, ifaces: DataFrame) -> DataFrame:
    """Ports that bind to no interface, with the binding they would have but for case and stray spaces.

    One row per port without a binding.  ``new_ref`` and ``new_ifname`` are the
    values under which :func:`resolve_ports` binds it to ``snmpid``; they are null
    when nothing matches.
    """
    unbound = read_inventory(ports).join(resolve_ports(ports, ifaces).select("name").distinct(), "name", "left_anti")
    unbound = unbound.withColumn("rule", _loose(F.col("ref")))
    named = ifaces.select("routerip", _loose(F.col("ifname")).alias("loose"), F.col("ifname").alias("spelling"), "snmpid").distinct()
    by_name = unbound.where("rule = 'ifname'").withColumn("loose", _loose(F.col("ifname"))).join(named, ["routerip", "loose"])
    addressed = ifaces.select("routerip", "ifip", "snmpid").distinct()
    by_address = unbound.where("rule = 'ifip'").join(addressed, ["routerip", "ifip"]).withColumn("spelling", F.col("ifname"))
    matched = by_name.select("name", "rule", "snmpid", "spelling").unionByName(by_address.select("name", "rule", "snmpid", "spelling"))
    best = matched.groupBy("name", "rule", "snmpid").agg(F.min("spelling").alias("spelling")).groupBy("name").agg(
        F.count(F.lit(1)).cast("int").alias("n_matches"), F.min(F.struct("snmpid", "rule", "spelling")).alias("m")
    )
    return unbound.join(best, "name", "left").select(
        "name", "routerip", F.coalesce("n_matches", F.lit(0)).alias("n_matches"), "m.snmpid",
        F.col("m.rule").alias("new_ref"), F.col("m.spelling").alias("new_ifname"),
    )


def repaired_ports(ports: DataFrame, repairs: DataFrame) -> DataFrame:
    """The port inventory with the repairs of :func:`inventory_repair` put in."""
    fixes = repairs.where("n_matches > 0").select("name", "new_ref", "new_ifname")
    fixed = F.col("new_ref").isNotNull()
    values = {"ref": F.coalesce("new_ref", "ref"), "ifname": F.when(fixed, F.col("new_ifname")).otherwise(F.col("ifname"))}
    return ports.join(fixes, "name", "left").withColumns(values).select(*PORT_COLUMNS)
