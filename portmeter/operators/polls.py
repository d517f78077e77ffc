"""Counter polls: failed runs, numeric coercion, samples per port and run, feed health.

``poll_values`` holds one row per value a router returned; ``poll_outcomes`` one
row per request.  A run (``routerip``, ``cycle_id``) in which any request
failed is discarded as a whole, including batches answered before the failure.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portmeter.functions.net import IN_OCTETS_OID, INTEGER_TYPES, OUT_OCTETS_OID
from portmeter.functions.timefn import PERIOD, slot_of, utc_date
from portmeter.operators.inventory import counter_oids

# What a counter's value is, and what is kept of the row that holds it.
TEXT, NUMBER, OTHER = 0, 1, 2
PICKED = ["kind", "num", "poll_ts", "received_ts"]

VALUE_KEY = ["routerip", "cycle_id", "batch_no", "pos"]


def failed_runs(outcomes: DataFrame) -> DataFrame:
    """(routerip, cycle_id) of runs with a request whose outcome is not 'ok'."""
    return outcomes.filter(F.col("outcome") != "ok").select("routerip", "cycle_id").distinct()


def without_failed_runs(values: DataFrame, outcomes: DataFrame, few: int = 500_000) -> DataFrame:
    """``values`` of the runs in which no request failed.

    Failed runs are rare.  While there are ``few``, every task gets all of them, so that the values needn't move.
    """
    failed = failed_runs(outcomes)
    if failed.limit(few + 1).count() <= few:
        failed = F.broadcast(failed)
    return values.join(failed, ["routerip", "cycle_id"], "left_anti")


def tasks_for(values: DataFrame, rows_per_task: int = 500_000) -> int:
    """As many tasks as keep each near ``rows_per_task`` of ``values``, but no fewer than usual.

    Memory per task so stays the same however much is read.  Counting a stored table reads no
    more than its metadata.
    """
    usual = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-values.count() // rows_per_task))


def by_run(values: DataFrame) -> DataFrame:
    """``values`` dealt out by run, so that copies of a row are in one task.

    Nearly all rows differ, so looking for copies any earlier would only fill memory.
    """
    return values.repartition(tasks_for(values), "routerip", "cycle_id")


def drop_failed_polls(values: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Distinct value rows of runs in which no request failed; runs without outcome rows are kept."""
    return by_run(values).join(failed_runs(outcomes), ["routerip", "cycle_id"], "left_anti").distinct()


def _is_integer(type_col) -> F.Column:
    return type_col.isin(*INTEGER_TYPES)


def numeric_values(values: DataFrame) -> DataFrame:
    """Values as numbers: OctetString rows dropped, integer types kept, all else read as 0 (``coerced``)."""
    used = _is_integer(F.col("type")) & F.col("num").isNotNull()
    return (
        by_run(values)
        .filter(F.col("type") != "OctetString")
        .select(*VALUE_KEY, "oid", "type", "num")
        .distinct()
        .select(
            *VALUE_KEY,
            "oid",
            F.when(used, F.col("num")).otherwise(F.lit(0).cast("decimal(20,0)")).alias("value"),
            (~used).alias("coerced"),
        )
    )


def _counter_pick(values: DataFrame, outcomes: DataFrame, port_bindings: DataFrame, port_runs: DataFrame | None = None) -> DataFrame:
    """Per (port, run): the in and out value rows, the highest (batch_no, pos) winning.

    Failed runs are left out.  The port OIDs, two per port,
    go to every task, and the counter rows of billed ports are then put together by
    port, as the ledger needs them, so that the samples needn't move again.
    ``vin`` and ``vout`` hold only fixed-size fields, which Spark can add up in a hash table.
    All of ``port_runs``, if given, are in the result, with their ``failed``.
    """
    carried = [c for c in ("contract_speed", "group_id") if c in port_bindings.columns]
    oids = counter_oids(port_bindings).select("name", "routerip", "oid", "direction", *carried)
    integer = _is_integer(F.col("type")) & F.col("num").isNotNull()
    kind = F.when(F.col("type") == "OctetString", TEXT).when(integer, NUMBER).when(F.col("type").isNotNull(), OTHER)
    at = F.coalesce("batch_no", F.lit(-1)).cast("bigint") * (1 << 32) + F.coalesce("pos", F.lit(-1))
    rows = values.select("routerip", "cycle_id", "oid", "num", "poll_ts", "received_ts", kind.alias("kind"), at.alias("at"))
    rows = without_failed_runs(rows, outcomes)
    rows = rows.join(F.broadcast(oids), ["routerip", "oid"], "inner").drop("oid")
    sides = {"vin": "in", "vout": "out"}
    aggs = [F.max(c).alias(c) for c in carried]
    for side, direction in sides.items():
        place = F.when(F.col("direction") == direction, F.col("at"))
        aggs += [F.max(place).alias(side), *[F.max_by(c, place).alias(f"{side}_{c}") for c in PICKED]]
    kept = carried
    if port_runs is not None:
        rows = rows.unionByName(port_runs, allowMissingColumns=True)
        aggs.append(F.max("failed").alias("failed"))
        kept = [*carried, "failed"]
    picked = rows.repartition(tasks_for(values), "name").groupBy("name", "routerip", "cycle_id").agg(*aggs)
    found = [F.when(F.col(side).isNotNull(), F.struct(*[F.col(f"{side}_{c}").alias(c) for c in PICKED])).alias(side) for side in sides]
    return picked.select("name", "routerip", "cycle_id", *found, *kept)


def _octets(v) -> F.Column:
    return F.when(v["kind"] == NUMBER, v["num"]).otherwise(F.lit(0).cast("decimal(20,0)"))


def attach_counters(values: DataFrame, outcomes: DataFrame, port_bindings: DataFrame) -> DataFrame:
    """The samples table: one row per (port, run) with both counters present and not text.

    ``port_bindings`` gives each accounted port its router and interface index.
    A missing or non-integer counter value is read as 0 and flagged ``coerced``.
    """
    return _samples(_counter_pick(values, outcomes, port_bindings))


def _samples(picked: DataFrame) -> DataFrame:
    vin, vout = F.col("vin"), F.col("vout")
    ok = vin.isNotNull() & vout.isNotNull() & (vin["kind"] != TEXT) & (vout["kind"] != TEXT)
    coerced = (vin["kind"] != NUMBER) | (vout["kind"] != NUMBER)
    extra = [c for c in ("contract_speed", "group_id") if c in picked.columns]
    return picked.filter(ok).select(
        "name",
        "routerip",
        "cycle_id",
        F.greatest(vin["poll_ts"], vout["poll_ts"]).alias("poll_ts"),
        F.greatest(vin["received_ts"], vout["received_ts"]).alias("received_ts"),
        _octets(vin).alias("in_octets"),
        _octets(vout).alias("out_octets"),
        coerced.alias("coerced"),
        *extra,
    )


def judged_port_runs(values: DataFrame, outcomes: DataFrame, port_bindings: DataFrame) -> DataFrame:
    """Every run of every port once, with its counters and, if they give no sample, the reason.

    The reason is ``failed_run``, ``missing`` or ``text``.  A port's runs are the runs
    its router appears in within ``outcomes``, and those with values.  Written
    once, this gives both the samples (:func:`samples_of`) and what was rejected (:func:`rejects_of`).
    """
    runs = outcomes.groupBy("routerip", "cycle_id").agg(F.max(F.col("outcome") != "ok").alias("failed"))
    # Pair ports with their router's runs one UTC day at a time: the join key is
    # (router, day), so a large router's pairs are spread over its days.
    runs = runs.withColumn("_day", utc_date(F.timestamp_seconds("cycle_id")))
    bounds = runs.agg(F.min("_day").alias("lo"), F.max("_day").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        bounds = {"lo": datetime.date(1970, 1, 1), "hi": datetime.date(1970, 1, 1)}
    port_days = port_bindings.select(
        "name", "routerip", F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("_day")
    )
    port_runs = port_days.join(runs, ["routerip", "_day"], "inner").drop("_day")
    picked = _counter_pick(values, outcomes, port_bindings, port_runs)
    vin, vout = F.col("vin"), F.col("vout")
    # Runs without any outcome are not known to be the port's, so what they lack is not reported.
    reason = (
        F.when(F.col("failed"), F.lit("failed_run"))
        .when(F.col("failed").isNotNull() & (vin.isNull() | vout.isNull()), F.lit("missing"))
        .when(F.col("failed").isNotNull() & ((vin["kind"] == TEXT) | (vout["kind"] == TEXT)), F.lit("text"))
    )
    return picked.withColumn("reason", reason).drop("failed")


def samples_of(port_runs: DataFrame) -> DataFrame:
    """The samples table from :func:`judged_port_runs`, as :func:`attach_counters` gives it."""
    return _samples(port_runs.where("reason is null"))


def rejects_of(port_runs: DataFrame) -> DataFrame:
    """Port runs without a sample, with the reason, from :func:`judged_port_runs`."""
    return port_runs.where("reason is not null").select("name", "cycle_id", "routerip", "reason")


def rejected_samples(values: DataFrame, outcomes: DataFrame, port_bindings: DataFrame) -> DataFrame:
    """Port runs without a sample, with the reason."""
    return rejects_of(judged_port_runs(values, outcomes, port_bindings))


def align_slots(samples: DataFrame, period: int = PERIOD) -> DataFrame:
    """Each sample's poll time floored to its ``period``-second slot on the Unix epoch."""
    return samples.select("name", "cycle_id", "poll_ts", slot_of("poll_ts", period).alias("slot"))


def duplicate_poll_rows(values: DataFrame) -> DataFrame:
    """Value positions delivered more than once, with the number of copies."""
    return (
        values.groupBy(*VALUE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def poll_success_rate(outcomes: DataFrame) -> DataFrame:
    """Request outcomes per router and UTC day, with the share answered."""
    o = F.col("outcome")
    return (
        outcomes.distinct()
        .groupBy("routerip", utc_date("sent_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count(F.when(o == "ok", 1)).alias("n_ok"),
            F.count(F.when(o == "timeout", 1)).alias("n_timeout"),
            F.count(F.when(o == "error", 1)).alias("n_error"),
        )
        .withColumn("ok_ratio", F.col("n_ok") / F.col("n_requests"))
    )


def router_outages(outcomes: DataFrame) -> DataFrame:
    """Maximal sequences of consecutive failed runs per router.

    Runs are aggregated first, so the per-router window sees one row per run.
    """
    runs = outcomes.distinct().groupBy("routerip", "cycle_id").agg(
        F.max(F.col("outcome") != "ok").alias("failed"),
        F.min("sent_ts").alias("start_ts"),
        F.max("sent_ts").alias("end_ts"),
    )
    w = Window.partitionBy("routerip").orderBy("cycle_id")
    runs = runs.withColumn(
        "island", F.sum(F.when(~F.col("failed"), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        runs.filter("failed")
        .groupBy("routerip", "island")
        .agg(
            F.min("cycle_id").alias("first_cycle_id"),
            F.max("cycle_id").alias("last_cycle_id"),
            F.count(F.lit(1)).alias("n_runs"),
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
        )
        .drop("island")
    )


def ingest_checks(values: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Value rows of runs without a failed request, with ``reason`` null when clean.

    A clean row is a non-null Counter64 at an in or out octet counter OID and the
    only distinct row at its (routerip, cycle_id, batch_no, pos).
    """
    kept = drop_failed_polls(values, outcomes)
    n_at_key = F.count(F.lit(1)).over(Window.partitionBy(*VALUE_KEY))
    oid = F.col("oid")
    reason = (
        F.when(F.col("_n") > 1, F.lit("conflicting_copies"))
        .when(F.col("type") != "Counter64", F.lit("not_counter"))
        .when(F.col("num").isNull(), F.lit("null_value"))
        .when(~(oid.startswith(IN_OCTETS_OID) | oid.startswith(OUT_OCTETS_OID)), F.lit("unknown_oid"))
    )
    return (
        kept.withColumn("_n", n_at_key)
        .withColumn("reason", reason)
        .withColumn("day", utc_date("poll_ts"))
        .drop("_n")
    )
