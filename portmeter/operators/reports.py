"""Reports over the port and group ledgers: summaries, load series, rankings, rollups.

Per-day rankings are computed as a distributed top-k: each day is first split
into hash buckets of names, every bucket keeps its own top k, and only those
few candidates per bucket meet in the final per-day ranking.  No task ever
holds all ports of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portmeter.functions.timefn import PERIOD, SECONDS_PER_DAY, epoch_seconds, floor_to, utc_date, utc_month_start

TOPK_BUCKETS = 64  # hash buckets per day in the first top-k phase


def _run(w):
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def port_month_summary(ledger: DataFrame) -> DataFrame:
    """Per port and UTC month: polls, charged polls, volumes, lowest and closing budget."""
    return ledger.groupBy("name", utc_month_start("poll_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count(F.when(F.col("burst"), 1)).alias("n_burst"),
        F.sum("vol_in").cast("decimal(38,0)").alias("vol_in"),
        F.sum("vol_out").cast("decimal(38,0)").alias("vol_out"),
        F.min("contract_remain").alias("min_remain"),
        F.max_by("contract_remain", "poll_ts").alias("end_remain"),
    )


def group_month_summary(group_ledger: DataFrame) -> DataFrame:
    """Per group and UTC month: cycles, charged cycles, peak rate and closing budget."""
    return group_ledger.groupBy("group_id", utc_month_start("slot").alias("month")).agg(
        F.count(F.lit(1)).alias("n_cycles"),
        F.count(F.when(F.col("burst"), 1)).alias("n_burst"),
        F.max("last_speed").alias("max_speed"),
        F.max_by("contract_remain", "slot").alias("end_remain"),
    )


def budget_exhausted_ports(ledger: DataFrame) -> DataFrame:
    """Per port and month in which the budget reached 0: when first, closing budget, charges after."""
    l = ledger.withColumn("month", utc_month_start("poll_ts"))
    months = (
        l.groupBy("name", "month")
        .agg(
            F.min(F.when(F.col("contract_remain") <= 0, F.col("poll_ts"))).alias("first_ts"),
            F.max_by("contract_remain", "poll_ts").alias("end_remain"),
        )
        .filter(F.col("first_ts").isNotNull())
    )
    over = (
        l.join(months.select("name", "month", "first_ts"), ["name", "month"], "inner")
        .filter(F.col("burst") & (F.col("poll_ts") >= F.col("first_ts")))
        .groupBy("name", "month")
        .agg(F.count(F.lit(1)).alias("n_over"))
    )
    return months.join(over, ["name", "month"], "left").select(
        "name", "month", "first_ts", "end_remain", F.coalesce("n_over", F.lit(0)).cast("bigint").alias("n_over")
    )


def burst_events(ledger_with_runs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive charged polls per port.

    ``ledger_with_runs`` carries ``calm_count``: the running count of polls
    without burst in poll order, which is constant along each burst run.
    """
    b = ledger_with_runs.filter(F.col("burst"))
    return (
        b.groupBy("name", "calm_count")
        .agg(
            F.min("poll_ts").alias("start_ts"),
            F.max("poll_ts").alias("end_ts"),
            F.count(F.lit(1)).alias("n_polls"),
            F.max(F.greatest("in_bps", "out_bps")).alias("peak_bps"),
            (F.count(F.when(~F.col("month_reset"), 1)) * PERIOD).cast("bigint").alias("charged_seconds"),
        )
        .drop("calm_count")
    )


def port_utilisation_daily(ledger: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per port and UTC day: mean and peak rate, and their share of the contracted speed."""
    rate = F.greatest("in_bps", "out_bps")
    daily = (
        ledger.filter(~F.col("counter_reset"))
        .groupBy("name", utc_date("poll_ts").alias("day"))
        .agg(F.avg(rate).alias("mean_bps"), F.max(rate).alias("peak_bps"))
    )
    speed = inventory.select("name", "contract_speed")
    cs = F.col("contract_speed")
    ok = cs.isNotNull() & (cs != 0)
    return daily.join(speed, "name", "left").select(
        "name",
        "day",
        "mean_bps",
        "peak_bps",
        F.when(ok, F.col("mean_bps") / cs).alias("mean_util"),
        F.when(ok, F.col("peak_bps") / cs).alias("peak_util"),
    )


def last_slot(samples: DataFrame, period: int = PERIOD):
    """The slot of the newest sample (one aggregate row to the driver)."""
    return samples.agg(F.max(F.timestamp_seconds(F.unix_seconds("poll_ts") - F.pmod(F.unix_seconds("poll_ts"), F.lit(period)))).alias("m")).first()["m"]


def average_load(
    spark: SparkSession, deltas: DataFrame, resolution: int = PERIOD, span: int = 3600, last=None
) -> DataFrame:
    """Mean in and out bit rate per port and bucket over the last ``span`` seconds of data.

    The window ends at the largest slot plus one resolution step (``last``,
    the largest slot, may be given, e.g. from :func:`last_slot` of the
    samples, to avoid evaluating ``deltas`` twice).  Every port with a sample
    gets every bucket; empty buckets are null.
    """
    if last is None:
        row = deltas.agg(F.max("slot").alias("m")).first()
        last = None if row is None else row["m"]
    if last is None:
        return spark.createDataFrame([], "name string, bucket timestamp, in_avg double, out_avg double")
    end = F.unix_seconds(F.lit(last)) + resolution
    start = end - span
    n = span // resolution
    names = deltas.select("name").distinct()
    grid = names.select(
        "name",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.timestamp_seconds(start + i * resolution))).alias("bucket"),
    )
    bucket = F.timestamp_seconds(
        epoch_seconds("slot") - F.pmod(epoch_seconds("slot") - start, F.lit(resolution))
    )
    recent = (
        deltas.filter(~F.col("counter_reset"))
        .filter((epoch_seconds("slot") >= start) & (epoch_seconds("slot") < end))
        .groupBy("name", bucket.alias("bucket"))
        .agg(F.avg("in_bps").alias("in_avg"), F.avg("out_bps").alias("out_avg"))
    )
    return grid.join(recent, ["name", "bucket"], "left")


def _rate_text(x) -> F.Column:
    """A rate as ``%8.2f`` text, half away from zero; null prints as ``nan``."""
    r = F.round(x.cast("decimal(38,18)"), 2).cast("double")
    return F.when(x.isNull(), F.lit("     nan")).otherwise(F.format_string("%8.2f", r))


def load_lines(load: DataFrame) -> DataFrame:
    """Report lines: bucket time as 'Www Mmm dd HH:MM:SS YYYY' in UTC, then in and out rates."""
    b = F.col("bucket")
    day = utc_date(b)
    sod = F.pmod(epoch_seconds(b), F.lit(SECONDS_PER_DAY))
    when_text = F.concat(
        F.date_format(day, "EEE MMM "),
        F.lpad(F.dayofmonth(day).cast("string"), 2, " "),
        F.format_string(" %02d:%02d:%02d ", (sod / 3600).cast("int"), (F.pmod(sod, F.lit(3600)) / 60).cast("int"), F.pmod(sod, F.lit(60))),
        F.year(day).cast("string"),
    )
    line = F.concat(when_text, F.lit(","), _rate_text(F.col("in_avg")), F.lit(","), _rate_text(F.col("out_avg")), F.lit(" "))
    return load.select("name", "bucket", line.alias("line"))


def top_ports_by_volume(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest ports of each day by octets carried, ties by name."""
    d = daily.select("name", "day", (F.col("vol_in") + F.col("vol_out")).cast("decimal(38,0)").alias("total"))
    d = d.withColumn("_b", F.pmod(F.xxhash64("name"), F.lit(TOPK_BUCKETS)))
    order = [F.col("total").desc(), F.col("name").asc()]
    local = d.withColumn("_r", F.row_number().over(Window.partitionBy("day", "_b").orderBy(*order))).filter(
        F.col("_r") <= k
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "name", "total")


def router_volume_rollup(daily: DataFrame, inventory: DataFrame) -> DataFrame:
    """Daily octets per router, with router subtotals (day null) and a grand total (both null)."""
    d = daily.join(inventory.select("name", "routerip"), "name", "inner")
    return d.rollup("routerip", "day").agg(
        F.sum("vol_in").cast("decimal(38,0)").alias("vol_in"),
        F.sum("vol_out").cast("decimal(38,0)").alias("vol_out"),
        F.countDistinct("name").alias("n_ports"),
    )


def group_member_share(daily: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's share of its group's daily octets (null when the group carried none)."""
    d = daily.join(members, "name", "inner").select(
        "group_id", "day", "name", (F.col("vol_in") + F.col("vol_out")).cast("decimal(38,0)").alias("total")
    )
    sums = d.groupBy("group_id", "day").agg(F.sum("total").alias("_sum"))
    return d.join(sums, ["group_id", "day"], "inner").select(
        "group_id",
        "day",
        "name",
        "total",
        F.when(F.col("_sum") != 0, F.col("total").cast("double") / F.col("_sum").cast("double")).alias("share"),
    )


def distinct_ports_approx(samples: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct ports per router and UTC day, from mergeable HLL sketches.

    Sketches are built per task and merged, so a large router never gathers
    its names in one place; small counts are exact (the sketch keeps a coupon
    list before it turns into registers).
    """
    return samples.groupBy("routerip", utc_date("poll_ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_k)).cast("bigint").alias("n_ports")
    )


def budget_exhaustion_forecast(ledger: DataFrame) -> DataFrame:
    """For each port, when its burst budget runs out this month at the month's burn rate so far.

    The burn rate is the charged seconds of the port's latest month divided by
    the time observed in it (first to last poll, at least one period).
    ``forecast_ts`` is the first poll at which the budget reached 0 when it
    already has, the extrapolated time otherwise, and null when nothing burns.
    """
    l = ledger.withColumn("month", utc_month_start("poll_ts"))
    latest = l.groupBy("name").agg(F.max("month").alias("month"))
    cur = l.join(latest, ["name", "month"], "inner")
    m = cur.groupBy("name", "month").agg(
        F.min("poll_ts").alias("first_ts"),
        F.max("poll_ts").alias("last_poll_ts"),
        F.max_by("contract_remain", "poll_ts").alias("contract_remain"),
        (F.count(F.when(F.col("burst") & ~F.col("month_reset"), 1)) * PERIOD).cast("bigint").alias("charged_seconds"),
        F.min(F.when(F.col("contract_remain") <= 0, F.col("poll_ts"))).alias("exhausted_ts"),
    )
    observed = F.greatest(
        (F.unix_micros("last_poll_ts") - F.unix_micros("first_ts")) / 1e6 + PERIOD, F.lit(float(PERIOD))
    )
    rate = F.col("charged_seconds") / observed
    month_end = F.timestamp_seconds(F.unix_date(F.add_months("month", 1)).cast("bigint") * SECONDS_PER_DAY)
    eta = F.timestamp_seconds(epoch_seconds("last_poll_ts") + (F.col("contract_remain") / rate).cast("bigint"))
    forecast = (
        F.when(F.col("exhausted_ts").isNotNull(), F.col("exhausted_ts"))
        .when(F.col("charged_seconds") > 0, eta)
    )
    return m.select(
        "name",
        "month",
        "last_poll_ts",
        "contract_remain",
        "charged_seconds",
        observed.alias("observed_seconds"),
        (rate * 3600).alias("burn_seconds_per_hour"),
        F.col("exhausted_ts").isNotNull().alias("exhausted"),
        forecast.alias("forecast_ts"),
        (forecast.isNotNull() & (forecast < month_end)).alias("before_month_end"),
    )


def port_p95_monthly(ledger: DataFrame, inventory: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per port and UTC month: the 95th-percentile poll rate and how it compares with the contract.

    This is the percentile form of 95/5 burstable billing (the top 5 % of
    polls are free); the burst budget countdown is its running approximation.
    Polls with a falling counter are left out.  Quantiles come from mergeable
    sketches, so a port's month never has to be gathered in one place.
    """
    rate = F.greatest("in_bps", "out_bps")
    m = (
        ledger.filter(~F.col("counter_reset"))
        .groupBy("name", utc_month_start("poll_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_samples"), F.percentile_approx(rate, 0.95, accuracy).alias("p95_bps"))
    )
    cs = F.col("contract_speed")
    return m.join(inventory.select("name", "contract_speed"), "name", "left").select(
        "name",
        "month",
        "n_samples",
        "p95_bps",
        "contract_speed",
        F.when(cs.isNotNull() & (cs > 0), F.col("p95_bps") > cs).alias("over_contract"),
    )


RESOLUTIONS = (300, 1800, 7200, 86400)  # seconds; each a multiple of the one before


def load_archive(deltas: DataFrame, start=None, end=None, resolutions: tuple[int, ...] = RESOLUTIONS) -> DataFrame:
    """Mean and peak load of each port at several resolutions, for slots from ``start`` up to ``end``.

    Polls are added up once at the finest resolution; all coarser rows are made
    from those sums, so each resolution agrees with the others.  Polls at which a
    counter fell are left out.
    """
    rows = deltas.where(~F.col("counter_reset"))
    if start is not None:
        rows = rows.where(F.col("slot") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("slot") < F.lit(end))
    finest = rows.groupBy("name", floor_to("slot", resolutions[0]).alias("at")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(d).alias(f"sum_{d}") for d in ("d_in", "d_out")],
        *[F.max(b).alias(f"max_{b}") for b in ("in_bps", "out_bps")],
    )
    each = finest.withColumn("resolution", F.explode(F.array(*map(F.lit, resolutions))))
    at = F.unix_seconds("at")

    def mean(total: str) -> F.Column:
        return F.sum(total).cast("double") * 8 / PERIOD / F.sum("n")

    return each.groupBy("name", "resolution", F.timestamp_seconds(at - F.pmod(at, F.col("resolution"))).alias("bucket")).agg(
        F.sum("n").alias("n_samples"), mean("sum_d_in").alias("in_avg"), mean("sum_d_out").alias("out_avg"),
        F.max("max_in_bps").alias("in_max"), F.max("max_out_bps").alias("out_max"),
    )
