"""Statements over the port ledger: own billing periods, and the contract speed that would have sufficed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portmeter.functions.timefn import PERIOD, date_allowance, utc_date, utc_month_start

BUDGET_SHARE = 20  # one part in 20 (5 %) of a period's seconds may be spent in bursts
TOTALS = ["n_samples", "vol_in", "vol_out", "bursts", "carried"]


def period_problems(periods: DataFrame, inventory: DataFrame) -> DataFrame:
    """Billing periods that end at or before their start, or whose port is not in the inventory."""
    known = inventory.select("name", F.lit(True).alias("known"))
    problem = F.when(F.col("known").isNull(), "unknown_port").when(F.col("end_ts") <= F.col("start_ts"), "ends_before_start")
    rows = periods.distinct().join(known, "name", "left").withColumn("problem", problem).drop("known")
    return rows.where("problem is not null")


def _port_periods(periods: DataFrame, inventory: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each port's own valid periods, or without any the UTC months in which it was polled."""
    ports = inventory.select("name", "contract_speed")
    own = periods.where("end_ts is null or end_ts > start_ts").distinct().join(ports, "name")
    months = ledger.select("name", utc_month_start("poll_ts").alias("m")).distinct().join(own.select("name").distinct(), "name", "left_anti")

    def midnight(day) -> F.Column:
        return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)

    months = months.select("name", midnight(F.col("m")).alias("start_ts"), midnight(F.add_months("m", 1)).alias("end_ts"))
    return own.select("name", "start_ts", "end_ts").unionByName(months)


def _totals_before(events: DataFrame, bounds: DataFrame) -> DataFrame:
    """For every bound (name, at), the sums of ``TOTALS`` over the port's events before it.

    Whole days come from one row per port and day; only a bound's own day is
    looked at event by event.  A bound so costs the same however long the history is.
    """
    sums = [F.sum(c).alias(c) for c in TOTALS]
    events = events.withColumn("day", utc_date("at"))
    bounds = bounds.distinct().withColumn("day", utc_date("at"))
    that_day = (
        bounds.alias("b").join(events.alias("e"), (F.col("b.name") == F.col("e.name")) & (F.col("b.day") == F.col("e.day")))
        .where(F.col("e.at") < F.col("b.at")).groupBy("b.name", "b.at").agg(*sums).withColumn("day", utc_date("at"))
    )
    # Days and bounds in one order; a bound comes before its own day's row.
    daily = events.groupBy("name", "day").agg(*sums)
    order = Window.partitionBy("name").orderBy("day", F.asc_nulls_first("at")).rowsBetween(Window.unboundedPreceding, -1)
    marked = daily.withColumn("at", F.timestamp_seconds(F.lit(1 << 40))).withColumn("is_bound", F.lit(False)).unionByName(
        bounds.withColumn("is_bound", F.lit(True)), allowMissingColumns=True
    )
    earlier = marked.withColumns({c: F.sum(c).over(order) for c in TOTALS}).where("is_bound").drop("is_bound")
    return earlier.unionByName(that_day).groupBy("name", "at").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTALS])


def billing_statement(ledger: DataFrame, periods: DataFrame, inventory: DataFrame, period: int = PERIOD) -> DataFrame:
    """Volume, charged seconds and budget left per port and billing period.

    A poll counts in every period that holds it, so also in overlapping ones.
    Periods are answered by differences of running totals at their bounds, which begin
    with a poll slot.  A period is not charged for its first poll if the poll before it
    lies outside: such a burst is ``carried`` in, and counts as of the previous poll.
    """
    zero = F.lit(0).cast("decimal(21,0)")
    burst = F.col("burst").cast("bigint")
    polls = ledger.select("name", F.col("poll_ts").alias("at"), F.lit(1).cast("bigint").alias("n_samples"), "vol_in", "vol_out", burst.alias("bursts"), F.lit(0).cast("bigint").alias("carried"))
    nothing = F.lit(0).cast("bigint")
    carried = ledger.where("burst").select(
        "name", F.coalesce("prev_slot", "poll_ts").alias("at"), nothing.alias("n_samples"), zero.alias("vol_in"), zero.alias("vol_out"), nothing.alias("bursts"), burst.alias("carried")
    )
    spans = _port_periods(periods, inventory, ledger)
    # An open period ends after all polls.
    spans = spans.withColumn("_until", F.coalesce("end_ts", F.timestamp_seconds(F.lit(1 << 39))))
    bounds = spans.select("name", F.explode(F.array("start_ts", "_until")).alias("at"))
    totals = _totals_before(polls.unionByName(carried), bounds)
    first, last = (totals.select("name", F.col("at").alias(at), F.struct(*TOTALS).alias(side)) for at, side in (("start_ts", "a"), ("_until", "b")))
    j = spans.join(first, ["name", "start_ts"]).join(last, ["name", "_until"])
    n = F.col("b.n_samples") - F.col("a.n_samples")
    charged = F.when(n > 0, (F.col("b.bursts") - F.col("a.carried")) * period).otherwise(0)
    seconds = F.unix_seconds("end_ts") - F.unix_seconds("start_ts")
    return j.select(
        "name",
        F.col("start_ts").alias("period_start"),
        F.col("end_ts").alias("period_end"),
        n.alias("n_samples"),
        (F.col("b.vol_in") - F.col("a.vol_in")).cast("decimal(38,0)").alias("vol_in"),
        (F.col("b.vol_out") - F.col("a.vol_out")).cast("decimal(38,0)").alias("vol_out"),
        charged.cast("bigint").alias("charged_seconds"),
        (F.floor(seconds / BUDGET_SHARE) - charged).cast("bigint").alias("contract_remain"),
    )


def contract_advice(ledger: DataFrame, inventory: DataFrame, period: int = PERIOD) -> DataFrame:
    """Per port and month, the lowest speed on offer that would have kept the port within its burst budget.

    The budget pays for k polls above the speed, so the (k+1)-th busiest poll
    decides; only the busiest polls of each month are kept.  The speeds on offer
    are the price list, the few distinct contract speeds of the inventory.
    """
    offered = sorted(r.contract_speed for r in inventory.where("contract_speed > 0").select("contract_speed").distinct().collect())
    ladder = F.array(*map(F.lit, offered)).cast("array<bigint>")
    load = F.greatest("d_in", "d_out") * 8
    polls = ledger.select(
        "name", utc_month_start("poll_ts").alias("month"), F.when(~F.col("month_reset"), load).alias("load"), F.col("contract_speed").alias("speed")
    )
    paid = F.floor(date_allowance("month") / period)
    busiest = F.row_number().over(Window.partitionBy("name", "month").orderBy(F.desc_nulls_last("load")))

    def limit(speed) -> F.Column:
        return speed.cast("decimal(20,0)") * period

    months = polls.withColumn("rank", busiest).groupBy("name", "month").agg(
        F.max("speed").alias("current_speed"),
        (F.count(F.when(F.col("load") > limit(F.col("speed")), 1)) * period).alias("current_charged"),
        F.collect_list(F.when(F.col("rank") <= paid + 1, F.col("load"))).alias("top"),
    )
    enough = F.filter(ladder, lambda v: F.size(F.filter("top", lambda x: x > limit(v))) <= paid)
    months = months.withColumn("advised_speed", F.get(enough, F.lit(0)))
    charged = F.size(F.filter("top", lambda x: x > limit(F.col("advised_speed")))) * period
    return months.select(
        "name", "month", "current_speed", "current_charged", "advised_speed",
        F.when(F.col("advised_speed").isNotNull(), charged).cast("bigint").alias("advised_charged"),
    )
