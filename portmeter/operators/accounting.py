"""Port accounting: counter deltas, monthly burst budget, traffic volumes, state fold.

The rules (per port, per poll at time t, ``P`` = 300 s):

    d_in, d_out = in - prev_in, out - prev_out                     signed, exact
    month_reset = month(t) != month(prev_slot)                     false if no prev_slot
    burst       = max(d_in, d_out) * 8 > contract_speed * P        false if no contract
    remain      = days_in_month(t) * 4320   if month_reset
                  remain - P                if burst
                  remain                    otherwise
    vol_x       = d_x if d_x > 0 and prev_x > 0 else 0

No row-by-row fold is needed: a charge never depends on the remaining budget,
so the budget is an opening value minus ``P`` times a running count.

Scale: samples are paired, put in order and accounted on one partitioning by
port.  A port has at most one poll per 300 s, about 100,000 a year, so its
history fits a task, and windows spill what doesn't fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portmeter.functions.timefn import (
    PERIOD,
    date_allowance,
    epoch_seconds,
    slot_of,
    utc_date,
    utc_month_number,
    utc_month_start,
)

KEY = "name"
#: Optional column of samples that keeps several histories of one port apart.
VERSION = "version"
CHUNK = "day"
ORDER = ["poll_ts", "cycle_id"]


def _zero(precision: int = 20):
    return F.lit(0).cast(f"decimal({precision},0)")


def _history(rows: DataFrame) -> list[str]:
    return [KEY, VERSION] if VERSION in rows.columns else [KEY]


def _chunk_window(history: list[str]):
    return Window.partitionBy(*history, CHUNK).orderBy(*ORDER)


def _port_window(history: list[str]):
    """A port's polls in order; ``day`` follows from the poll time and lets windows per day share the sort."""
    return Window.partitionBy(*history).orderBy(CHUNK, *ORDER)


def _running(w):
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_sum(df: DataFrame, value, out: str) -> DataFrame:
    """Add ``out``: the running sum of ``value`` over the name's rows in poll order."""
    return df.withColumn("_v", value).withColumn(out, F.sum("_v").over(_running(_port_window(_history(df))))).drop("_v")


def unique_samples(samples: DataFrame, period: int = PERIOD) -> DataFrame:
    """Samples with ``slot`` and ``day``, one per (name, poll_ts): the lowest cycle_id.

    Samples without a name or a poll time belong to no port's history and are left out.
    """
    s = samples.where(F.col(KEY).isNotNull() & F.col("poll_ts").isNotNull())
    s = s.withColumn("slot", slot_of("poll_ts", period)).withColumn(CHUNK, utc_date("poll_ts"))
    same = F.lag("poll_ts").over(_port_window(_history(s))) == F.col("poll_ts")
    return s.withColumn("_dup", F.coalesce(same, F.lit(False))).where("not _dup").drop("_dup")


def _with_speed(samples: DataFrame, inventory: DataFrame | None) -> DataFrame:
    """Samples carrying the port's ``contract_speed`` (joined from the inventory when absent)."""
    if "contract_speed" in samples.columns:
        return samples
    if inventory is None:
        return samples.withColumn("contract_speed", F.lit(None).cast("bigint"))
    return samples.join(inventory.select(KEY, "contract_speed"), KEY, "left")


def _burst(d_in, d_out, speed, period: int) -> F.Column:
    limit = speed.cast("decimal(20,0)") * period
    return F.coalesce(speed.isNotNull() & (F.greatest(d_in, d_out) * 8 > limit), F.lit(False))


def _vol(d, prev) -> F.Column:
    return F.when((d > 0) & (prev > 0), d).otherwise(_zero(21))


def port_ledger(
    samples: DataFrame, inventory: DataFrame | None, port_state: DataFrame, period: int = PERIOD
) -> DataFrame:
    """Deltas, budget, volumes and running day totals for every accepted poll.

    The first poll of a port continues from its stored state.  All windows share
    one partitioning by port and one order, so the samples are shuffled and sorted
    at most once.  Samples with a ``version`` give a ledger for each.  Besides the ledger columns the result carries
    ``prev_in``, ``prev_out``, ``prev_slot``, ``day``, ``day_in``,
    ``day_out``, ``is_first_poll`` and the previous row's deltas
    ``prev_d_in``/``prev_d_out`` (for group load).
    """
    s = unique_samples(_with_speed(samples, inventory), period)
    col, w = F.col, _port_window(_history(s))
    run, day_run = _running(w), _running(_chunk_window(_history(s)))
    seed = port_state.select(
        KEY,
        F.struct(
            col("input").alias("in_octets"),
            col("output").alias("out_octets"),
            col("changed_mod").alias("slot"),
            (col("input") - col("input_p")).cast("decimal(21,0)").alias("d_in"),
            (col("output") - col("output_p")).cast("decimal(21,0)").alias("d_out"),
            col("contract_remain").alias("remain"),
            utc_date("changed_mod").alias("day"),
            col("input_day").alias("day_in"),
            col("output_day").alias("day_out"),
        ).alias("_seed"),
    )
    s = s.join(seed, KEY, "left")
    first, has_seed = col("is_first_poll"), col("_seed").isNotNull()

    def previous(column: str, stored: str, missing) -> F.Column:
        return F.when(~first, F.lag(column).over(w)).when(has_seed, col(f"_seed.{stored}")).otherwise(missing)

    s = s.withColumn("is_first_poll", F.row_number().over(w) == 1)
    s = s.withColumns(
        {
            "prev_in": previous("in_octets", "in_octets", _zero()),
            "prev_out": previous("out_octets", "out_octets", _zero()),
            "prev_slot": previous("slot", "slot", F.lit(None)),
        }
    )
    s = s.withColumns(
        {
            "d_in": (col("in_octets") - col("prev_in")).cast("decimal(21,0)"),
            "d_out": (col("out_octets") - col("prev_out")).cast("decimal(21,0)"),
            "month_reset": col("prev_slot").isNotNull() & (utc_month_number("poll_ts") != utc_month_number("prev_slot")),
        }
    )
    s = s.withColumns(
        {
            "burst": _burst(col("d_in"), col("d_out"), col("contract_speed"), period),
            "vol_in": _vol(col("d_in"), col("prev_in")),
            "vol_out": _vol(col("d_out"), col("prev_out")),
        }
    )
    s = s.withColumns(
        {
            "_charges": F.sum((col("burst") & ~col("month_reset")).cast("bigint")).over(run),
            "_opening": F.first(F.coalesce("_seed.remain", date_allowance(CHUNK))).over(run),
            "prev_d_in": previous("d_in", "d_in", F.lit(None)),
            "prev_d_out": previous("d_out", "d_out", F.lit(None)),
            "day_in": F.sum("vol_in").over(day_run),
            "day_out": F.sum("vol_out").over(day_run),
        }
    )
    # The budget counts down from the month's last reset, or from the opening value before any.
    at_reset = F.when(col("month_reset"), date_allowance(CHUNK) + col("_charges") * period)
    s = s.withColumn("_base", F.coalesce(F.last(at_reset, ignorenulls=True).over(run), col("_opening")))

    def stored_today(column: str) -> F.Column:
        return F.coalesce(F.when(col("_seed.day") == col(CHUNK), col(f"_seed.{column}")), F.lit(0))

    extra = [c for c in ("routerip", "received_ts", "contract_speed", "group_id", VERSION) if c in s.columns]
    return s.select(
        KEY,
        "cycle_id",
        "poll_ts",
        "slot",
        "in_octets",
        "out_octets",
        "prev_in",
        "prev_out",
        "prev_slot",
        "d_in",
        "d_out",
        "vol_in",
        "vol_out",
        (col("d_in").cast("double") * 8 / period).alias("in_bps"),
        (col("d_out").cast("double") * 8 / period).alias("out_bps"),
        (first & ~has_seed).alias("first_sample"),
        ((col("d_in") < 0) | (col("d_out") < 0)).alias("counter_reset"),
        "month_reset",
        "burst",
        ((epoch_seconds("slot") - epoch_seconds("prev_slot")) / period - 1).cast("int").alias("gap_slots"),
        (col("_base") - col("_charges") * period).cast("bigint").alias("contract_remain"),
        "coerced",
        CHUNK,
        (stored_today("day_in") + col("day_in")).cast("decimal(38,0)").alias("day_in"),
        (stored_today("day_out") + col("day_out")).cast("decimal(38,0)").alias("day_out"),
        "is_first_poll",
        "prev_d_in",
        "prev_d_out",
        *extra,
    )


def samples_for_window(samples: DataFrame, start, end) -> DataFrame:
    """The samples from ``start`` up to ``end``, and before them each port's nearest other sample.

    These give the window the same deltas as all samples would.  A port whose samples all
    lie after ``end`` keeps its first one, so that it is still listed.
    """
    inside = samples.where((F.col("poll_ts") >= F.lit(start)) & (F.col("poll_ts") < F.lit(end)))
    outside = samples.where((F.col("poll_ts") < F.lit(start)) | (F.col("poll_ts") >= F.lit(end)))
    is_before, at = F.col("poll_ts") < F.lit(start), F.unix_micros("poll_ts")
    nearest = F.struct(is_before, F.when(is_before, at).otherwise(-at), -F.col("cycle_id"))
    other = outside.groupBy(KEY).agg(F.max_by(F.struct(*samples.columns), nearest).alias("s")).select("s.*")
    return inside.unionByName(other)


def counter_deltas(samples: DataFrame, port_state: DataFrame, period: int = PERIOD) -> DataFrame:
    """Per port and poll: previous counters and slot, signed deltas, bit rates and flags.

    The first sample of a name compares with its ``port_state`` row (counters
    and ``changed_mod``), or with 0, 0 and no slot without one.  This is the
    port ledger; its budget columns use the samples' ``contract_speed`` when
    they carry one.
    """
    return port_ledger(samples, None, port_state, period)


def traffic_volume(ledger: DataFrame) -> DataFrame:
    """Inbound and outbound octets per port and UTC day (stored totals not added)."""
    return ledger.groupBy(KEY, CHUNK).agg(
        F.sum("vol_in").cast("decimal(38,0)").alias("vol_in"),
        F.sum("vol_out").cast("decimal(38,0)").alias("vol_out"),
        F.count(F.lit(1)).alias("n_samples"),
    )


def period_volume(daily: DataFrame, port_state: DataFrame) -> DataFrame:
    """Octets per port and calendar month, continuing the stored period totals.

    ``daily`` is :func:`traffic_volume`; the stored totals are added to the month
    of the state's ``changed_mod``.
    """
    monthly = daily.groupBy(KEY, F.trunc(CHUNK, "month").alias("period")).agg(
        F.sum("vol_in").alias("_in"), F.sum("vol_out").alias("_out")
    )
    seed = port_state.select(
        KEY,
        utc_month_start("changed_mod").alias("_seed_period"),
        F.col("input_period").alias("_seed_in"),
        F.col("output_period").alias("_seed_out"),
    )
    same = F.col("_seed_period") == F.col("period")
    m = monthly.join(seed, KEY, "left")
    return m.select(
        KEY,
        "period",
        (F.col("_in") + F.coalesce(F.when(same, F.col("_seed_in")), F.lit(0))).cast("decimal(38,0)").alias("vol_in"),
        (F.col("_out") + F.coalesce(F.when(same, F.col("_seed_out")), F.lit(0))).cast("decimal(38,0)").alias("vol_out"),
    )


LEDGER_COLUMNS = [
    "name", "cycle_id", "poll_ts", "slot", "in_octets", "out_octets", "d_in", "d_out", "vol_in", "vol_out",
    "in_bps", "out_bps", "first_sample", "counter_reset", "month_reset", "burst", "gap_slots",
    "contract_remain", "coerced",
]

STATE_COLUMNS = [
    "name", "input", "output", "input_p", "output_p", "input_day", "output_day", "input_period",
    "output_period", "contract_remain", "changed", "changed_mod", "changed_mod_p",
]


def fold_state(port_state: DataFrame, ledger: DataFrame) -> DataFrame:
    """New port state: the last ledger row of each sampled name, stored rows for the rest.

    ``ledger`` is :func:`port_ledger`, which is read once: each port and month gives its
    last row and its volumes, and the latest month of a port its state.  The stored
    period totals count if they are of the same month, as in :func:`period_volume`.
    """
    kept = ["in_octets", "out_octets", "prev_in", "prev_out", "day_in", "day_out", "contract_remain", "poll_ts", "slot", "prev_slot"]
    months = ledger.where(F.col(KEY).isNotNull()).groupBy(KEY, F.trunc(CHUNK, "month").alias("period")).agg(
        F.max_by(F.struct(*kept), F.struct(*ORDER)).alias("r"), F.sum("vol_in").alias("in"), F.sum("vol_out").alias("out")
    )
    last = months.groupBy(KEY).agg(F.max_by(F.struct("r", "period", "in", "out"), "period").alias("n"))
    same = utc_month_start("changed_mod") == F.col("n.period")

    def total(new: str, stored: str) -> F.Column:
        return (F.col(new) + F.coalesce(F.when(same, F.col(stored)), F.lit(0))).cast("decimal(38,0)")

    fresh = {
        "input": F.col("n.r.in_octets"),
        "output": F.col("n.r.out_octets"),
        "input_p": F.col("n.r.prev_in"),
        "output_p": F.col("n.r.prev_out"),
        "input_day": F.col("n.r.day_in"),
        "output_day": F.col("n.r.day_out"),
        "input_period": total("n.in", "input_period"),
        "output_period": total("n.out", "output_period"),
        "contract_remain": F.col("n.r.contract_remain"),
        "changed": F.col("n.r.poll_ts"),
        "changed_mod": F.col("n.r.slot"),
        "changed_mod_p": F.col("n.r.prev_slot"),
    }
    both = port_state.select(*STATE_COLUMNS).join(last, KEY, "full")
    return both.select(KEY, *[F.when(F.col("n").isNotNull(), new).otherwise(F.col(c)).alias(c) for c, new in fresh.items()])


def with_latest_poll(samples: DataFrame) -> DataFrame:
    """Samples with ``latest_poll_ts``: the newest poll time of the port's samples that landed before."""
    arrival = ["received_ts", "poll_ts", "cycle_id"]
    before = Window.partitionBy(KEY).orderBy(*arrival).rowsBetween(Window.unboundedPreceding, -1)
    return samples.withColumn("latest_poll_ts", F.max("poll_ts").over(before))


def late_samples(samples: DataFrame) -> DataFrame:
    """Samples that landed after a newer sample of the same port had been accepted.

    In arrival order (received_ts, then poll_ts, cycle_id) a sample is late when
    its poll_ts is at or before the largest poll_ts seen before it; late
    samples never raise that maximum, so it equals the largest accepted one.
    """
    return (
        with_latest_poll(samples)
        .filter(F.col("poll_ts") <= F.col("latest_poll_ts"))
        .select(
            KEY, "cycle_id", "poll_ts", "received_ts", "latest_poll_ts",
            ((F.unix_micros("received_ts") - F.unix_micros("poll_ts")) / 1e6).alias("delay_s"),
        )
    )
