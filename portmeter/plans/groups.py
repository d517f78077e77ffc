"""Shared-contract jobs: group load, group budget, settlement and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portmeter.functions.timefn import slot_of, utc_date
from portmeter.operators import accounting as acc
from portmeter.operators import groups, reports
from portmeter.plans.common import Inputs, latest_cycle
from portmeter.sources.schemas import CONTRACTS
from portmeter.sources.versioned import VersionedTable, job_root

LEDGER = ["group_id", "slot", "last_speed", "month_reset", "burst", "contract_remain", "last_upd"]


def _load(i: Inputs) -> DataFrame:
    members = groups.group_members(i.inventory, i.t.contracts)
    return groups.group_load(i.spark, i.deltas(), members, groups.opening_deltas(i.t.port_state))


def group_load(spark: SparkSession, base: str) -> DataFrame:
    return _load(Inputs(spark, base))


def group_budget(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return groups.group_budget(_load(i), i.t.contracts).select(*LEDGER)


def group_backfill(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Group ledger over the whole history, written by UTC day, then the new contracts state."""
    i = Inputs(spark, base)
    root = out or job_root(spark, "group_backfill", base)
    version = latest_cycle(i.t.poll_values)
    ledger = groups.group_budget(_load(i), i.t.contracts).withColumn("day", utc_date("slot"))
    ledgers = VersionedTable(spark, f"{root}/ledger")
    ledgers.write(ledger, version, ["day"])
    state = groups.settle_contracts(i.t.contracts, ledgers.read(version))
    states = VersionedTable(spark, f"{root}/contracts")
    states.write(state, version)
    return states.read(version, CONTRACTS)


def group_settlement_run(spark: SparkSession, base: str, cycle_id: int | None = None, out: str | None = None) -> DataFrame:
    """Settle every shared contract once, after the port updates of run ``cycle_id``."""
    i = Inputs(spark, base)
    c = latest_cycle(i.t.poll_values) if cycle_id is None else int(cycle_id)
    values = i.t.poll_values.filter(F.col("cycle_id") == c)
    outcomes = i.t.poll_outcomes.filter(F.col("cycle_id") == c)
    run_deltas = acc.port_ledger(i.samples(values, outcomes), i.inventory, i.t.port_state)
    t = slot_of(F.timestamp_seconds(F.lit(c)))
    state = groups.settle_run(i.t.contracts, i.inventory, i.t.port_state, run_deltas, t)
    store = VersionedTable(spark, f"{out or job_root(spark, 'group_settlement_run', base)}/contracts")
    store.write(state, c)
    return store.read(c, CONTRACTS)


def group_month_summary(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    return reports.group_month_summary(groups.group_budget(_load(i), i.t.contracts))


def group_member_share(spark: SparkSession, base: str) -> DataFrame:
    i = Inputs(spark, base)
    daily = acc.traffic_volume(i.ledger())
    return reports.group_member_share(daily, groups.group_members(i.inventory, i.t.contracts))
