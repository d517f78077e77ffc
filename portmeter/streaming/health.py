"""Hourly request outcomes per router, kept current from the outcome feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portmeter.functions.timefn import utc_date, utc_hour
from portmeter.sources.schemas import POLL_OUTCOMES
from portmeter.sources.versioned import VersionedTable, job_root
from portmeter.streaming.feeds import read_stream, run_batches

HEALTH = T.StructType(
    [
        T.StructField("routerip", T.LongType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("n_requests", T.LongType()),
        T.StructField("n_ok", T.LongType()),
        T.StructField("n_failed", T.LongType()),
    ]
)

LANDED = T.StructType([*POLL_OUTCOMES.fields, T.StructField("day", T.DateType())])


def hourly_health(outcomes: DataFrame) -> DataFrame:
    """Distinct outcome rows counted per router and UTC hour of sending."""
    ok = F.col("outcome") == "ok"
    return outcomes.dropDuplicates().groupBy("routerip", utc_hour("sent_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(ok, 1)).alias("n_ok"),
        F.count(F.when(~ok, 1)).alias("n_failed"),
    )


def stream_poll_health(spark: SparkSession, base: str, out: str | None = None, once: bool = True) -> DataFrame:
    """Run the health stream; returns the current counts per (router, hour).

    Each batch adds its outcomes to those landed so far and counts the hours it
    touched again, so copies count once and a row counts however late it lands.
    The current value of an hour is its newest written row.
    """
    root = out or job_root(spark, "stream_poll_health", base)
    landed = VersionedTable(spark, f"{root}/landed")
    table = VersionedTable(spark, f"{root}/health")

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed.write(batch.distinct().withColumn("day", utc_date("sent_ts")), batch_id, ["day"])
        touched = landed.read(batch_id, LANDED).select("routerip", "day", utc_hour("sent_ts").alias("hour")).distinct()
        days = [r.day for r in touched.select("day").distinct().collect()]
        rows = landed.read_all(LANDED, below=batch_id + 1).where(F.col("day").isin(days)).drop("day")
        table.write(hourly_health(rows).join(touched, ["routerip", "hour"], "left_semi"), batch_id)

    run_batches(read_stream(spark, base, "poll_outcomes"), handle, f"{root}/checkpoint", "append", once)
    return current_health(table)


def current_health(table: VersionedTable) -> DataFrame:
    rows = table.read_all(HEALTH, with_version=True)
    return rows.groupBy("routerip", "hour").agg(
        F.max_by(F.struct("n_requests", "n_ok", "n_failed"), "version").alias("c")
    ).select("routerip", "hour", "c.n_requests", "c.n_ok", "c.n_failed")
