"""Inventory jobs: typed inventory, validation, bindings and the collector's request plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portmeter.operators import inventory as inv
from portmeter.sources.tables import Tables
from portmeter.sources.versioned import VersionedTable, job_root


def read_inventory(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Billed ports with declared types, one row per name whose rows all agree; the other names are reported."""
    ports = Tables(spark, base).ports
    VersionedTable(spark, f"{out or job_root(spark, 'read_inventory', base)}/conflicts").write(inv.inventory_conflicts(ports), 0)
    return inv.read_inventory(ports)


def inventory_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every rule violation of the port inventory, one row per (name, problem)."""
    t = Tables(spark, base)
    return inv.inventory_validation(t.ports, t.ifaces, t.contracts)


def list_devices(spark: SparkSession, base: str) -> DataFrame:
    """Routers that have a billed port, with dotted address and read community."""
    t = Tables(spark, base)
    return inv.list_devices(t.ports, t.routers)


def resolve_by_ifname(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return inv.resolve_by_ifname(t.ports, t.ifaces)


def resolve_by_ifip(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return inv.resolve_by_ifip(t.ports, t.ifaces)


def resolve_ports(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return inv.resolve_ports(t.ports, t.ifaces)


def counter_oids(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return inv.counter_oids(inv.resolve_ports(t.ports, t.ifaces))


def poll_batches(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return inv.poll_batches(inv.counter_oids(inv.resolve_ports(t.ports, t.ifaces)))


def unmatched_ports(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return inv.unmatched_ports(t.ports, inv.resolve_ports(t.ports, t.ifaces))


def ambiguous_port_bindings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return inv.ambiguous_port_bindings(inv.resolve_ports(t.ports, t.ifaces))


def orphan_interfaces(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return inv.orphan_interfaces(t.ifaces, inv.resolve_ports(t.ports, t.ifaces))


def poll_planning(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The collector's request plan, written with the inventory violations found.

    The plan is written as a new version next to the validation report; the
    returned DataFrame is the plan read back from storage.
    """
    t = Tables(spark, base)
    root = out or job_root(spark, "poll_planning", base)
    plan = inv.poll_plan(
        inv.poll_batches(inv.counter_oids(inv.resolve_ports(t.ports, t.ifaces))),
        inv.list_devices(t.ports, t.routers),
    )
    VersionedTable(spark, f"{root}/violations").write(inv.inventory_validation(t.ports, t.ifaces, t.contracts), 0)
    plans = VersionedTable(spark, f"{root}/plan")
    plans.write(plan, 0)
    return plans.read(0)


def inventory_repair(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Find the interfaces of ports that case or spaces keep apart; write the repaired inventory and what stays unmatched."""
    t = Tables(spark, base)
    root = out or job_root(spark, "inventory_repair", base)
    repairs = VersionedTable(spark, f"{root}/repairs")
    repairs.write(inv.inventory_repair(t.ports, t.ifaces), 0)
    found = repairs.read(0)
    VersionedTable(spark, f"{root}/ports").write(inv.repaired_ports(t.ports, found), 0)
    VersionedTable(spark, f"{root}/unmatched").write(found.where("n_matches = 0").select("name", "routerip"), 0)
    return found
