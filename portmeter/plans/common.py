"""Inputs shared by the jobs: typed tables, validated inventory, bindings, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portmeter.operators import accounting, inventory, polls
from portmeter.sources.tables import Tables
from portmeter.sources.versioned import VersionedTable


class Inputs:
    """Derived inputs of the accounting jobs, built lazily from one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.t = Tables(spark, base)

    @property
    def inventory(self) -> DataFrame:
        return inventory.read_inventory(self.t.ports)

    @property
    def bindings(self) -> DataFrame:
        return inventory.resolve_ports(self.t.ports, self.t.ifaces)

    @property
    def port_bindings(self) -> DataFrame:
        return inventory.port_bindings(self.inventory, self.bindings)

    def samples(self, values: DataFrame | None = None, outcomes: DataFrame | None = None) -> DataFrame:
        v = self.t.poll_values if values is None else values
        o = self.t.poll_outcomes if outcomes is None else outcomes
        return polls.attach_counters(v, o, self.port_bindings)

    def samples_and_rejects(
        self, root: str, version: int, values: DataFrame | None = None, outcomes: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Samples, and port runs without one, from a single pass over the feed; both are written below ``root``."""
        v = self.t.poll_values if values is None else values
        o = self.t.poll_outcomes if outcomes is None else outcomes
        judged = VersionedTable(self.spark, f"{root}/port_runs")
        judged.write(polls.judged_port_runs(v, o, self.port_bindings), version)
        rejected = VersionedTable(self.spark, f"{root}/rejected")
        rejected.write(polls.rejects_of(judged.read(version)), version)
        return polls.samples_of(judged.read(version)), rejected.read(version)

    def ledger(self) -> DataFrame:
        """The port ledger over all samples (deltas, budget, volumes, day totals)."""
        return accounting.port_ledger(self.samples(), self.inventory, self.t.port_state)

    deltas = ledger


def latest_cycle(values: DataFrame) -> int:
    """Largest cycle_id of a value table (one aggregate row to the driver); 0 when nothing was polled."""
    return int(values.agg(F.max("cycle_id").alias("c")).first()["c"] or 0)
