"""Streams equal their batch definitions, also across a restart with new files landing."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same, data_dir, duck, rows_of_duck, rows_of_spark
from portmeter.operators import groups
from portmeter.plans import sql_accounting
from portmeter.sources.tables import Tables
from portmeter.sources.versioned import VersionedTable
from portmeter.streaming import health, runs


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _copy_static(spark, src, dst):
    for t in ("ports", "ifaces", "port_state", "contracts", "routers"):
        Tables(spark, src).__getattr__(t).write.parquet(f"{dst}/{t}.parquet")


def accepted_by_rule(spark, samples):
    """The samples that are not late, judged one after another in order of arrival."""
    newest, kept = {}, []
    for r in sorted(samples.collect(), key=lambda r: (r.received_ts, r.poll_ts, r.cycle_id)):
        if r.name not in newest or r.poll_ts > newest[r.name]:
            newest[r.name] = r.poll_ts
            kept.append((r.name, r.cycle_id))
    return samples.join(spark.createDataFrame(kept, "name string, cycle_id bigint"), ["name", "cycle_id"])


# How a feed may be cut into batches: by run; each value at random, with the outcomes (and so the failures) last or first.
CUTS = {
    "by run": (lambda: F.ntile(3).over(Window.orderBy("cycle_id")), None),
    "at random, failures last": (lambda: F.pmod(F.xxhash64("routerip", "cycle_id", "batch_no", "pos"), F.lit(3)) + 1, 3),
    "newest first": (lambda: 4 - F.ntile(3).over(Window.orderBy("received_ts")), 1),
}


def test_runs_are_assembled_in_any_order_and_released_once(spark):
    src = data_dir("sf0.01")
    land, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="out-")
    t = Tables(spark, src)
    for k in (0, 1, 1):  # the last landing repeats the rows of the second
        for name in runs.FEEDS:
            rows = t.__getattr__(name)
            part = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == k)
            part.coalesce(1).write.mode("append").parquet(f"{land}/{name}.parquet")
        got = runs.stream_run_assembly(spark, land, out=out)
    cols = got.columns
    assert_same(rows_of_spark(got, cols), rows_of_duck(duck(src), sql_accounting.RUN_ASSEMBLY_SQL, cols), cols)
    ready = got.where("status = 'complete' and not failed")
    released = runs.RunAssembly(spark, land, out).released.read_all(t.poll_values.schema)
    key = ["routerip", "cycle_id", "batch_no", "pos"]
    assert _rows(released, key) == _rows(t.poll_values.join(ready, ["routerip", "cycle_id"], "left_semi").select(*key).distinct(), key)
    assert {r.status for r in got.select("status").distinct().collect()} == {"complete", "short", "unmarked"}


def test_all_versions_are_read_in_one_scan(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="table-"))
    schema = spark.range(0).schema
    assert table.read_all(schema, with_version=True).columns == ["id", "version"]
    for version in (0, 1, 2, 2):  # the last one is written again
        table.write(spark.range(version, version + 2), version)
    assert _rows(table.read_all(schema, with_version=True), ["id", "version"]) == [(0, 0), (1, 0), (1, 1), (2, 1), (2, 2), (3, 2)]
    plan = table.read_all(schema, below=2)._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan
    assert table.read_all(schema, below=2).count() == 4


def _in_three_landings(spark, src, table, seed, job, **options):
    """Run ``job`` after each of three random parts of ``table`` has landed, the last with the first once more."""
    land, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="out-")
    rows = getattr(Tables(spark, src), table)
    part = F.pmod(F.xxhash64(*rows.columns[:3], F.lit(seed)), F.lit(3))
    for k in (0, 1, 2):
        landing = rows.where((part == k) | ((part == 0) & F.lit(k == 2)))
        landing.coalesce(1).write.mode("append").parquet(f"{land}/{table}.parquet")
        got = job(spark, land, out=out, **options)
    return got


def test_stream_health_equals_batch_over_restarts_and_late_copies(spark):
    src = data_dir("odd")
    got = _in_three_landings(spark, src, "poll_outcomes", 2, health.stream_poll_health)
    cols = ["routerip", "hour", "n_requests", "n_ok", "n_failed"]
    assert _rows(got, cols) == _rows(health.hourly_health(Tables(spark, src).poll_outcomes), cols)
