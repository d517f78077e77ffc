"""Router runs put together from what the collector announced and what landed.

A run is one poll of one router.  The collector splits it into numbered
requests, lands the values and the outcome of each, and sends end marks that say
which requests and how many values to expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmeter.operators.polls import by_run

RUN = ["routerip", "cycle_id"]


def assemble_runs(values: DataFrame, outcomes: DataFrame, marks: DataFrame) -> DataFrame:
    """One row per run in any of the feeds: what was announced, what landed, and whether the run is complete.

    Copies count once.  A run is ``unmarked`` without a mark or when something
    landed for a request that no mark announces, ``short`` while less has
    landed than was announced, else ``complete``.  All feeds are first reduced to one row per
    request, so a large router's run is spread over many tasks.
    """
    marks = marks.groupBy(*RUN, "first_batch").agg(F.first(F.struct("last_batch", "n_values", "landed_ts")).alias("m"))
    marks = marks.select(*RUN, "first_batch", "m.*").withColumn("n_batches", F.greatest(F.col("last_batch") - F.col("first_batch") + 1, F.lit(0)))
    announced = marks.where("n_batches > 0").select(*RUN, F.explode(F.sequence("first_batch", "last_batch")).alias("batch_no"))
    per_value = by_run(values.select(*RUN, "batch_no", "pos", "received_ts")).groupBy(*RUN, "batch_no", "pos").agg(F.max("received_ts").alias("landed_ts"))
    landed = (
        per_value.select(*RUN, "batch_no", "landed_ts", F.lit(1).alias("is_value"))
        .unionByName(outcomes.select(*RUN, "batch_no", (F.col("outcome") != "ok").alias("failed"), F.lit(1).alias("is_outcome")), allowMissingColumns=True)
        .unionByName(announced.withColumn("is_announced", F.lit(1)), allowMissingColumns=True)
        .groupBy(*RUN, "batch_no")
        .agg(
            F.max("is_outcome").alias("n_requests"),
            F.count("is_value").alias("n_values"),
            F.max("failed").alias("failed"),
            F.max("landed_ts").alias("landed_ts"),
            F.max("is_announced").isNull().alias("stray"),
        )
    )
    wanted = marks.select(*RUN, F.col("n_batches").alias("want_requests"), F.col("n_values").alias("want_values"), "landed_ts")
    runs = (
        landed.unionByName(wanted, allowMissingColumns=True)
        .groupBy(*RUN)
        .agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_requests", "want_requests", "n_values", "want_values")],
            F.coalesce(F.max("failed"), F.lit(False)).alias("failed"),
            (F.coalesce(F.max("stray"), F.lit(False)) | (F.count("want_requests") == 0)).alias("unmarked"),
            F.max("landed_ts").alias("landed_ts"),
        )
    )
    is_short = (F.col("n_requests") < F.col("want_requests")) | (F.col("n_values") < F.col("want_values"))
    status = F.when(F.col("unmarked"), "unmarked").when(is_short, "short").otherwise("complete")
    return runs.withColumn("status", status).select(
        *RUN, "n_requests", "want_requests", "n_values", "want_values", "failed", "status",
        F.when(F.col("status") == "complete", F.col("landed_ts")).alias("complete_ts"),
    )
