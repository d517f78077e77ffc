"""Trap jobs over the capture archive: hourly rates, storms and link flaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portmeter.operators import captures as cap
from portmeter.operators import traps
from portmeter.plans.captures import stored_messages
from portmeter.sources.tables import Tables
from portmeter.sources.versioned import job_root


def _traps(spark: SparkSession, base: str) -> DataFrame:
    return cap.trap_events(cap.decode_captures(Tables(spark, base).captures))


def trap_rate_hourly(spark: SparkSession, base: str) -> DataFrame:
    return traps.trap_rate_hourly(_traps(spark, base))


def trap_storms(spark: SparkSession, base: str) -> DataFrame:
    return traps.trap_storms(_traps(spark, base))


def link_flaps(spark: SparkSession, base: str) -> DataFrame:
    messages = stored_messages(spark, Tables(spark, base).captures, job_root(spark, "link_flaps", base))
    return traps.link_flaps(traps.link_events(cap.trap_events(messages), cap.explode_varbinds(messages)))
