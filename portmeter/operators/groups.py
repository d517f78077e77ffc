"""Shared contracts: group load per cycle and the group's monthly burst budget.

For a group with ``id > 0`` and at least one member port, at each cycle:

    bits   = max(sum(d_in), sum(d_out)) * 8      members' latest deltas
    speed  = bits / 300
    remain = days_in_month(t) * 4320  if month(last_upd) != month(t)
             remain                   if contract_speed * 300 > bits
             remain - 300             otherwise (equality and null speed charge)

A member keeps contributing its latest delta until it is polled again.  Instead
of building a port-by-cycle grid, each member's poll contributes its *change*
``d - previous d``; the group's load at a cycle is the running sum of those
changes plus the members' opening deltas.  Only (group, cycle) rows, the
result itself, are ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portmeter.functions.timefn import PERIOD, date_allowance, utc_date, utc_month_number
from portmeter.session import shared_root


def group_members(inventory: DataFrame, contracts: DataFrame) -> DataFrame:
    """(name, group_id) of inventory ports on a known shared contract with id > 0."""
    ids = contracts.filter(F.col("id") > 0).select(F.col("id").alias("group_id")).distinct()
    return inventory.filter(F.col("group_id") > 0).select("name", "group_id").join(ids, "group_id", "inner")


def _opening_deltas(port_state: DataFrame) -> DataFrame:
    return port_state.select(
        "name",
        (F.col("input") - F.col("input_p")).cast("decimal(21,0)").alias("d_in"),
        (F.col("output") - F.col("output_p")).cast("decimal(21,0)").alias("d_out"),
    )


def cycle_slots(deltas: DataFrame) -> DataFrame:
    """Every distinct slot in which any sample arrived, with its UTC day."""
    return deltas.select("slot").distinct().withColumn("_cday", utc_date("slot"))


def opening_deltas(port_state: DataFrame) -> DataFrame:
    """Each port's stored deltas (counter minus previous counter) before its next poll."""
    return _opening_deltas(port_state)


def group_load(
    spark: SparkSession,
    deltas: DataFrame,
    members: DataFrame,
    opening: DataFrame,
    period: int = PERIOD,
) -> DataFrame:
    """Per group and cycle: summed member deltas and the larger summed rate.

    ``deltas`` is the port ledger (with ``prev_d_in``/``prev_d_out``, the
    deltas of each port's previous poll), ``members`` is :func:`group_members`
    and ``opening`` each port's deltas before its first row in ``deltas``
    (name, d_in, d_out; 0 when absent), which give the groups' opening sums.  The
    (group, cycle) grid is built by an equi-join on the UTC day between each
    group's days and the day's cycles, so no task sees more than one day's
    cycles per group.
    """
    zero = F.lit(0).cast("decimal(21,0)")
    sums = (
        members.join(opening, "name", "left")
        .groupBy("group_id")
        .agg(
            F.sum(F.coalesce("d_in", zero)).alias("open_in"),
            F.sum(F.coalesce("d_out", zero)).alias("open_out"),
        )
    )
    change = {
        "ch_in": F.sum(F.col("d_in") - F.coalesce("prev_d_in", zero)),
        "ch_out": F.sum(F.col("d_out") - F.coalesce("prev_d_out", zero)),
    }
    if "group_id" not in deltas.columns:
        deltas = deltas.join(members, "name", "left")
    # The ledger is read once: what is left of it, one row per group and slot, gives both the cycles and the changes.
    group = F.when(F.col("group_id") > 0, F.col("group_id")).alias("group_id")
    shared_root(spark)  # names a folder for the checkpoint
    per_slot = deltas.groupBy(group, "slot").agg(*[v.alias(k) for k, v in change.items()]).checkpoint()
    changes = per_slot.join(members.select("group_id").distinct(), "group_id", "inner")
    cycles = cycle_slots(per_slot)
    bounds = cycles.agg(F.min("_cday").alias("lo"), F.max("_cday").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "group_id bigint, slot timestamp, sum_in decimal(38,0), sum_out decimal(38,0), last_speed double")
    group_days = sums.select(
        "group_id", "open_in", "open_out",
        F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("_cday"),
    )
    grid = group_days.join(cycles, "_cday", "inner").drop("_cday")
    w = Window.partitionBy("group_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = grid.join(changes, ["group_id", "slot"], "left")
    g = g.withColumn("sum_in", (F.col("open_in") + F.sum(F.coalesce("ch_in", zero)).over(w)).cast("decimal(38,0)"))
    g = g.withColumn("sum_out", (F.col("open_out") + F.sum(F.coalesce("ch_out", zero)).over(w)).cast("decimal(38,0)"))
    speed = F.greatest(F.col("sum_in"), F.col("sum_out")).cast("double") * 8 / period
    return g.select("group_id", "slot", "sum_in", "sum_out", speed.alias("last_speed"))


def group_budget(load: DataFrame, contracts: DataFrame, period: int = PERIOD) -> DataFrame:
    """Remaining monthly burst seconds of each group after each cycle.

    Rows per group are cycles, so the per-group window is bounded by the time
    span, not by the number of member ports.
    """
    c = contracts.select(
        F.col("id").alias("group_id"),
        F.col("contract_speed"),
        F.col("contract_remain").alias("_opening"),
        F.col("last_upd").alias("_stored_upd"),
    )
    g = load.join(c, "group_id", "inner")
    w = Window.partitionBy("group_id").orderBy("slot")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_upd = F.coalesce(F.lag("slot").over(w), F.col("_stored_upd"))
    g = g.withColumn("_prev_upd", prev_upd)
    reset = F.col("_prev_upd").isNotNull() & (utc_month_number("slot") != utc_month_number("_prev_upd"))
    bits = F.greatest(F.col("sum_in"), F.col("sum_out")) * 8
    free = F.col("contract_speed").cast("decimal(20,0)") * period > bits
    burst = ~F.coalesce(free, F.lit(False))
    g = g.withColumn("month_reset", reset).withColumn("burst", burst)
    g = g.withColumn("_epoch", F.sum(F.col("month_reset").cast("int")).over(run))
    w_epoch = Window.partitionBy("group_id", "_epoch").orderBy("slot")
    run_epoch = w_epoch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    charges = F.sum((F.col("burst") & ~F.col("month_reset")).cast("bigint")).over(run_epoch)
    base = F.when(F.col("_epoch") == 0, F.col("_opening")).otherwise(
        F.first(date_allowance(utc_date("slot"))).over(run_epoch)
    )
    remain = (base - charges * period).cast("bigint")
    return g.select(
        "group_id",
        "slot",
        "last_speed",
        "month_reset",
        "burst",
        remain.alias("contract_remain"),
        F.col("slot").alias("last_upd"),
        "sum_in",
        "sum_out",
    )


def settle_contracts(contracts: DataFrame, ledger: DataFrame) -> DataFrame:
    """New contracts state: the last ledger row of each settled group, stored rows for the rest."""
    last = ledger.groupBy("group_id").agg(
        F.max_by(F.struct("contract_remain", "last_speed", "last_upd"), "slot").alias("r")
    )
    return (
        contracts.join(last, contracts["id"] == last["group_id"], "left")
        .select(
            "id",
            "contract_speed",
            F.when(F.col("r").isNotNull(), F.col("r.contract_remain")).otherwise(F.col("contract_remain")).alias("contract_remain"),
            F.when(F.col("r").isNotNull(), F.col("r.last_speed")).otherwise(F.col("last_speed")).alias("last_speed"),
            F.when(F.col("r").isNotNull(), F.col("r.last_upd")).otherwise(F.col("last_upd")).alias("last_upd"),
        )
    )


def settle_run(
    contracts: DataFrame,
    inventory: DataFrame,
    port_state: DataFrame,
    run_deltas: DataFrame,
    slot_ts,
    period: int = PERIOD,
) -> DataFrame:
    """One settlement after a run: members' deltas of the run, or their stored deltas.

    ``slot_ts`` is the run's slot (a Column or literal timestamp).
    """
    members = group_members(inventory, contracts)
    zero = F.lit(0).cast("decimal(21,0)")
    run = run_deltas.select("name", F.col("d_in").alias("r_in"), F.col("d_out").alias("r_out"))
    stored = _opening_deltas(port_state)
    m = members.join(run, "name", "left").join(stored, "name", "left")
    sums = m.groupBy("group_id").agg(
        F.sum(F.coalesce("r_in", "d_in", zero)).alias("sum_in"),
        F.sum(F.coalesce("r_out", "d_out", zero)).alias("sum_out"),
    )
    bits = F.greatest(F.col("sum_in"), F.col("sum_out")) * 8
    t = slot_ts
    joined = contracts.join(sums, contracts["id"] == sums["group_id"], "left")
    settled = F.col("group_id").isNotNull()
    reset = F.col("last_upd").isNotNull() & (utc_month_number("last_upd") != utc_month_number(t))
    free = F.coalesce(F.col("contract_speed").cast("decimal(20,0)") * period > bits, F.lit(False))
    remain = (
        F.when(reset, date_allowance(utc_date(t)))
        .when(free, F.col("contract_remain"))
        .otherwise(F.col("contract_remain") - period)
    )
    return joined.select(
        "id",
        "contract_speed",
        F.when(settled, remain).otherwise(F.col("contract_remain")).cast("bigint").alias("contract_remain"),
        F.when(settled, bits.cast("double") / period).otherwise(F.col("last_speed")).alias("last_speed"),
        F.when(settled, t).otherwise(F.col("last_upd")).alias("last_upd"),
    )
