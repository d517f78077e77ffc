"""Working late samples back into a port ledger that was built without them.

Both ledgers come from one pass: a port's samples are put together once, and its
polls are accounted without the late ones and with them side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portmeter.operators import accounting as acc

SHOWN = ["vol_in", "vol_out", "burst", "contract_remain"]
STREAMED, REPAIRED, BOTH = 0, 1, 2


def both_histories(samples: DataFrame) -> DataFrame:
    """Each port's samples as they were accepted on time and, told apart by ``version``, with the late ones.

    Without late samples a port has one history, which serves both ledgers.
    """
    is_late = F.coalesce(F.col("poll_ts") <= F.col("latest_poll_ts"), F.lit(False))
    marked = acc.with_latest_poll(samples).withColumn("_late", is_late)
    has_late = F.max("_late").over(Window.partitionBy(acc.KEY))
    versions = F.when(~F.col("_has_late"), F.array(F.lit(BOTH))).when(F.col("_late"), F.array(F.lit(REPAIRED))).otherwise(F.array(F.lit(STREAMED), F.lit(REPAIRED)))
    return marked.withColumn("_has_late", has_late).withColumn(acc.VERSION, F.explode(versions)).drop("latest_poll_ts", "_late", "_has_late")


def compared_ledgers(ledger: DataFrame, columns: list[str]) -> DataFrame:
    """One row per port and run of the ledger over :func:`both_histories`.

    ``new`` holds the ``columns`` of the repaired ledger, or null if it lacks the row.  ``change`` says
    what became of the streamed ledger's row: ``added``, ``removed``, ``changed`` or, if it stays, null.
    ``old`` holds what is billed by the streamed row, if that changes.
    """
    version = F.col(acc.VERSION)
    rows = ledger.groupBy("name", "cycle_id").agg(
        F.first(F.when(version != REPAIRED, F.struct(*acc.LEDGER_COLUMNS)), ignorenulls=True).alias("old"),
        F.first(F.when(version != STREAMED, F.struct(*columns)), ignorenulls=True).alias("new"),
    )
    now = F.when(F.col("new").isNotNull(), F.struct(*[F.col(f"new.{c}").alias(c) for c in acc.LEDGER_COLUMNS]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(now), "changed")
    rows = rows.withColumn("change", change)
    return rows.withColumn("old", F.when(F.col("change").isNotNull() & F.col("old").isNotNull(), F.struct("old.poll_ts", *[f"old.{c}" for c in SHOWN])))


def ledger_changes(compared: DataFrame) -> DataFrame:
    """Rows added, removed or changed by the repair, with both values of what is billed."""
    values = [F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in SHOWN for s in ("old", "new")]
    return compared.where("change is not null").select("name", "cycle_id", F.coalesce("new.poll_ts", "old.poll_ts").alias("poll_ts"), "change", *values)
