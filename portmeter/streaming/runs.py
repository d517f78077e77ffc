"""Router runs assembled from the streamed feeds, each released once it is complete.

Values, outcomes and end marks are read as one stream and land in any order.
Every micro-batch adds its rows to what has landed and assembles the runs it
touched again from all their rows, so neither the order of arrival nor where
batches are cut changes a run.  Values of complete runs without a failed
request are released for accounting; all other runs are held back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portmeter.functions.timefn import utc_date
from portmeter.operators.polls import VALUE_KEY, by_run
from portmeter.operators.runs import RUN, assemble_runs
from portmeter.sources.schemas import POLL_VALUES, TABLES
from portmeter.sources.versioned import VersionedTable, job_root
from portmeter.streaming.feeds import read_stream, run_batches

FEEDS = ["poll_values", "poll_outcomes", "run_marks"]
RUNS = T.StructType(
    [
        T.StructField(n, t)
        for n, t in [
            ("routerip", T.LongType()), ("cycle_id", T.LongType()), ("n_requests", T.LongType()), ("want_requests", T.LongType()),
            ("n_values", T.LongType()), ("want_values", T.LongType()), ("failed", T.BooleanType()), ("status", T.StringType()),
            ("complete_ts", T.TimestampType()),
        ]
    ]
)


def tagged_feeds(spark: SparkSession, base: str, names: list[str]) -> DataFrame:
    """Several feeds as one stream, each row tagged with its feed."""
    feeds = [read_stream(spark, base, name).withColumn("_feed", F.lit(name)) for name in names]
    together = feeds[0]
    for feed in feeds[1:]:
        together = together.unionByName(feed, allowMissingColumns=True)
    return together


def feed_rows(batch: DataFrame, name: str) -> DataFrame:
    """The rows of one feed in a batch of :func:`tagged_feeds`, copies included."""
    return batch.where(F.col("_feed") == name).select(*TABLES[name].fieldNames())


class LandedRows:
    """Rows of one kind that have landed so far, with the UTC day on which their run started.

    They are stored as they come, without moving or sorting them.  A batch spans few days,
    so a day's rows are still found by the least and greatest ``run_day`` of each file.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.schema = T.StructType([*schema.fields, T.StructField("run_day", T.DateType())])
        self.table = VersionedTable(spark, root)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        self.table.write(rows.withColumn("run_day", utc_date(F.timestamp_seconds("cycle_id"))), batch_id)

    def any_before(self, batch_id: int) -> bool:
        return self.table.latest(at_most=batch_id - 1) is not None

    def of_batch(self, batch_id: int) -> DataFrame:
        return self.table.read_all(self.schema, above=batch_id - 1, below=batch_id + 1).drop("run_day")

    def before(self, runs: DataFrame, days: list, batch_id: int) -> DataFrame:
        """Rows of ``runs``, which started on ``days``, that landed in earlier batches."""
        rows = self.table.read_all(self.schema, below=batch_id).where(F.col("run_day").isin(days))
        return rows.drop("run_day").join(runs, RUN, "left_semi")


def days_of(runs: DataFrame) -> list:
    """The UTC days on which ``runs`` started; few, as they grow with time and not with routers."""
    return [r.d for r in runs.select(utc_date(F.timestamp_seconds("cycle_id")).alias("d")).distinct().collect()]


class RunAssembly:
    """Tables and per-batch step of the assembly job rooted at ``root``."""

    def __init__(self, spark: SparkSession, base: str, root: str):
        self.spark, self.base = spark, base
        self.landed = {name: LandedRows(spark, f"{root}/landed/{name}", TABLES[name]) for name in FEEDS}
        self.runs = VersionedTable(spark, f"{root}/runs")
        self.released = VersionedTable(spark, f"{root}/released")
        self.checkpoint = f"{root}/checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        for name, feed in self.landed.items():
            feed.add(feed_rows(batch, name), batch_id)
        rows = [self.landed[name].of_batch(batch_id) for name in FEEDS]
        has_earlier = self.landed[FEEDS[0]].any_before(batch_id)
        if has_earlier:
            touched = reduce(DataFrame.unionByName, [r.select(*RUN) for r in rows]).distinct().persist()
            days = days_of(touched)
            rows = [r.unionByName(self.landed[name].before(touched, days, batch_id)) for name, r in zip(FEEDS, rows)]
        values, outcomes, marks = rows
        self.runs.write(assemble_runs(values, outcomes, marks), batch_id)
        ready = self.runs.read(batch_id, RUNS).where("status = 'complete' and not failed").select(*RUN)
        new = by_run(values).join(ready, RUN, "left_semi").dropDuplicates(VALUE_KEY)
        if has_earlier:
            # A run that several marks share out may be complete more than once; each of its values is released once.
            before = self.released.read_all(POLL_VALUES, below=batch_id).join(ready, RUN, "left_semi")
            new = new.join(before, VALUE_KEY, "left_anti")
        self.released.write(new.select(*POLL_VALUES.fieldNames()), batch_id)
        if has_earlier:
            touched.unpersist()

    def run(self, once: bool = True):
        return run_batches(tagged_feeds(self.spark, self.base, FEEDS), self.handle, self.checkpoint, "append", once)

    def current(self) -> DataFrame:
        """Every run as its last batch left it."""
        rows = self.runs.read_all(RUNS, with_version=True)
        columns = [c for c in RUNS.fieldNames() if c not in RUN]
        newest = rows.groupBy(*RUN).agg(F.max_by(F.struct(*columns), "version").alias("r"))
        return newest.select(*RUN, *[f"r.{c}" for c in columns])


def stream_run_assembly(spark: SparkSession, base: str, out: str | None = None, once: bool = True) -> DataFrame:
    """Assemble the runs of all three feeds and release the complete ones; returns the state of every run."""
    job = RunAssembly(spark, base, out or job_root(spark, "stream_run_assembly", base))
    job.run(once)
    return job.current()
