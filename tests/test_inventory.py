"""Request batching across partitions, against a brute-force numbering."""

from helpers import data_dir
from portmeter.operators import inventory as inv
from portmeter.sources.tables import Tables


def test_poll_batches_over_many_partitions(spark):
    # Made-up bindings: one router with most ports, a few small ones.
    rows = [(f"port-{k:05d}", 1, k % 7 + 1) for k in range(3000)]
    rows += [(f"edge-{k}", r, k + 1) for r in (2, 3, 4) for k in range(13)]
    bindings = spark.createDataFrame(rows, "name string, routerip bigint, snmpid int")
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.routerip, r.batch_no): list(r.oids) for r in inv.poll_batches(inv.counter_oids(bindings)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    expect = {}
    for router in {r[1] for r in rows}:
        items = sorted(
            ((n.encode(), s, d) for n, rt, s in rows if rt == router for d in (0, 1)),
        )
        oids = [f".1.3.6.1.2.1.31.1.1.1.{6 if d == 0 else 10}.{s}" for _, s, d in items]
        for b in range(0, len(oids), 20):
            expect[(router, b // 20)] = oids[b : b + 20]
    assert got == expect


def test_repaired_ports_bind_to_the_interface_found(spark):
    t = Tables(spark, data_dir("odd"))
    repairs = inv.inventory_repair(t.ports, t.ifaces)
    found = {(r.name, r.snmpid) for r in repairs.where("n_matches > 0").collect()}
    bound = {(r.name, r.snmpid) for r in inv.resolve_ports(inv.repaired_ports(t.ports, repairs), t.ifaces).collect()}
    assert found and found <= bound
