"""Collector feed jobs: failed runs, numeric values, samples, feed health, ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portmeter.operators import polls
from portmeter.plans.common import Inputs
from portmeter.sources.tables import Tables
from portmeter.sources.versioned import VersionedTable, job_root

VALUE_COLUMNS = ["routerip", "cycle_id", "poll_ts", "batch_no", "pos", "oid", "type", "num", "text", "received_ts"]


def drop_failed_polls(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return polls.drop_failed_polls(t.poll_values, t.poll_outcomes).select(*VALUE_COLUMNS)


def numeric_values(spark: SparkSession, base: str) -> DataFrame:
    return polls.numeric_values(Tables(spark, base).poll_values)


def attach_counters(spark: SparkSession, base: str, out: str | None = None, report: bool = True) -> DataFrame:
    """The samples table; rejected port runs are written with their reason unless ``report`` is off."""
    i = Inputs(spark, base)
    samples = i.samples_and_rejects(out or job_root(spark, "attach_counters", base), 0)[0] if report else i.samples()
    return samples.select(
        "name", "routerip", "cycle_id", "poll_ts", "received_ts", "in_octets", "out_octets", "coerced"
    )


def rejected_samples(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return polls.rejected_samples(i.t.poll_values, i.t.poll_outcomes, i.port_bindings)


def align_slots(spark: SparkSession, base: str) -> DataFrame:
    return polls.align_slots(Inputs(spark, base).samples())


def duplicate_poll_rows(spark: SparkSession, base: str) -> DataFrame:
    return polls.duplicate_poll_rows(Tables(spark, base).poll_values)


def poll_success_rate(spark: SparkSession, base: str) -> DataFrame:
    return polls.poll_success_rate(Tables(spark, base).poll_outcomes)


def router_outages(spark: SparkSession, base: str) -> DataFrame:
    return polls.router_outages(Tables(spark, base).poll_outcomes)


def poll_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land the collector feed: clean counter values by day, everything else quarantined.

    Runs with a failed request are dropped first.  The clean table is written
    partitioned by UTC day as a new version of the same id, so a rerun of the
    same input is read back unchanged; the returned rows are read from it.
    """
    t = Tables(spark, base)
    root = out or job_root(spark, "poll_ingest", base)
    checked = polls.ingest_checks(t.poll_values, t.poll_outcomes)
    VersionedTable(spark, f"{root}/quarantine").write(checked.filter(F.col("reason").isNotNull()), 0)
    clean = VersionedTable(spark, f"{root}/values")
    clean.write(checked.filter(F.col("reason").isNull()).select(*VALUE_COLUMNS, "day"), 0, partition_by=["day"])
    return clean.read(0).select(*VALUE_COLUMNS, "day")
