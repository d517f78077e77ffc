"""Hand-worked port and group cases, and the sequential definition of the ledger."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from portmeter.operators import accounting as acc
from portmeter.operators import groups
from portmeter.plans.common import Inputs
from portmeter.sources.schemas import CONTRACTS, PORT_STATE

UTC = dt.timezone.utc


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def _state(spark, rows):
    return spark.createDataFrame(rows, PORT_STATE)


def test_worked_port_case(spark):
    polls = [
        ("2024-01-31 23:35:10", 100000000, 1000),
        ("2024-01-31 23:40:05", 137500000, 2000),
        ("2024-01-31 23:45:07", 137500100, 37502001),
        ("2024-01-31 23:55:02", 177500100, 37502001),
        ("2024-02-01 00:00:04", 277500100, 37503001),
        ("2024-02-01 00:05:03", 500, 700),
        ("2024-02-01 00:10:01", 0, 0),
        ("2024-02-01 00:15:06", 50000000, 900),
    ]
    samples = spark.createDataFrame(
        [("p", 1, n, ts(t), ts(t), Decimal(i), Decimal(o), False) for n, (t, i, o) in enumerate(polls)],
        "name string, routerip bigint, cycle_id bigint, poll_ts timestamp, received_ts timestamp, "
        "in_octets decimal(20,0), out_octets decimal(20,0), coerced boolean",
    )
    inventory = spark.createDataFrame([("p", 1000000)], "name string, contract_speed bigint")
    z = Decimal(0)
    state = _state(spark, [("p", z, z, z, z, z, z, z, z, 600, ts("2024-01-31 23:30:01"), ts("2024-01-31 23:30:00"), None)])
    rows = acc.port_ledger(samples, inventory, state).orderBy("poll_ts").collect()
    assert [r.vol_in for r in rows] == [0, 37500000, 100, 40000000, 100000000, 0, 0, 0]
    assert [r.vol_out for r in rows] == [0, 1000, 37500001, 0, 1000, 0, 0, 0]
    assert [r.contract_remain for r in rows] == [300, 300, 0, -300, 125280, 125280, 125280, 124980]
    assert [r.month_reset for r in rows] == [False, False, False, False, True, False, False, False]
    assert [r.counter_reset for r in rows] == [False, False, False, False, False, True, True, False]
    assert rows[3].gap_slots == 1
    assert not rows[0].first_sample


def test_port_without_state_or_contract(spark):
    samples = spark.createDataFrame(
        [("q", 1, 1, ts("2024-02-10 10:00:00"), ts("2024-02-10 10:00:00"), Decimal(2**64 - 1), Decimal(5), False)],
        "name string, routerip bigint, cycle_id bigint, poll_ts timestamp, received_ts timestamp, "
        "in_octets decimal(20,0), out_octets decimal(20,0), coerced boolean",
    )
    inventory = spark.createDataFrame([("q", None)], "name string, contract_speed bigint")
    r = acc.port_ledger(samples, inventory, _state(spark, [])).collect()[0]
    assert r.first_sample and not r.burst and not r.month_reset
    assert r.d_in == Decimal(2**64 - 1) and r.prev_slot is None and r.gap_slots is None
    assert r.contract_remain == 29 * 4320


def test_twelve_month_gap_does_not_reset(spark):
    samples = spark.createDataFrame(
        [("r", 1, 1, ts("2025-02-03 10:00:00"), ts("2025-02-03 10:00:00"), Decimal(1000), Decimal(10), False)],
        "name string, routerip bigint, cycle_id bigint, poll_ts timestamp, received_ts timestamp, "
        "in_octets decimal(20,0), out_octets decimal(20,0), coerced boolean",
    )
    inventory = spark.createDataFrame([("r", 1)], "name string, contract_speed bigint")
    z = Decimal(0)
    state = _state(spark, [("r", z, z, z, z, z, z, z, z, 77, ts("2024-02-01 00:00:00"), ts("2024-02-01 00:00:00"), None)])
    r = acc.port_ledger(samples, inventory, state).collect()[0]
    assert not r.month_reset and r.burst and r.contract_remain == 77 - 300


def test_worked_group_case(spark):
    slots = [ts(f"2024-02-10 10:{m:02d}:00") for m in (0, 5, 10, 15)]
    deltas = [
        ("A", 1, 30000000, 0), ("B", 1, 0, 30000000),
        ("A", 2, 20000000, 0), ("B", 2, 17500000, 0),
        ("B", 3, 25000000, 0),
        ("A", 4, -90000000, -10), ("B", 4, 45000000, 3750010),
    ]
    df = spark.createDataFrame(
        [(n, c, slots[c - 1] + dt.timedelta(seconds=7), slots[c - 1], Decimal(a), Decimal(b)) for n, c, a, b in deltas],
        "name string, cycle_id bigint, poll_ts timestamp, slot timestamp, d_in decimal(21,0), d_out decimal(21,0)",
    ).withColumn("day", F.to_date("slot"))
    from pyspark.sql import Window

    w = Window.partitionBy("name").orderBy("poll_ts")
    df = df.withColumn("prev_d_in", F.lag("d_in").over(w)).withColumn("prev_d_out", F.lag("d_out").over(w))
    inventory = spark.createDataFrame([("A", 1), ("B", 1)], "name string, group_id bigint")
    contracts = spark.createDataFrame([(1, 1000000, 900, 0.0, ts("2024-02-10 09:55:00"))], CONTRACTS)
    members = groups.group_members(inventory, contracts)
    opening = spark.createDataFrame([], "name string, d_in decimal(21,0), d_out decimal(21,0)")
    load = groups.group_load(spark, df, members, opening)
    rows = groups.group_budget(load, contracts).orderBy("slot").collect()
    assert [r.last_speed for r in rows] == pytest.approx([800000, 1000000, 1200000, 100000])
    assert [r.contract_remain for r in rows] == [900, 600, 300, 300]
    assert [r.burst for r in rows] == [False, True, True, False]


def _sequential_budget(rows, stored, allowance):
    """The plain poll-by-poll definition of the remaining budget."""
    out, remain = [], None
    for r in rows:
        if remain is None:
            remain = stored if stored is not None else allowance(r.poll_ts)
        if r.month_reset:
            remain = allowance(r.poll_ts)
        elif r.burst:
            remain -= 300
        out.append(remain)
    return out


def test_ledger_equals_sequential_fold(spark):
    import calendar

    base = data_dir("sf0.01")
    i = Inputs(spark, base)
    ledger = i.ledger().select("name", "poll_ts", "month_reset", "burst", "contract_remain").collect()
    stored = {r.name: r.contract_remain for r in i.t.port_state.collect()}
    by_name = {}
    for r in ledger:
        by_name.setdefault(r.name, []).append(r)

    def allowance(t):
        t = t.astimezone(UTC) if t.tzinfo else t
        return calendar.monthrange(t.year, t.month)[1] * 4320

    for name, rows in by_name.items():
        rows.sort(key=lambda r: r.poll_ts)
        assert [r.contract_remain for r in rows] == _sequential_budget(rows, stored.get(name), allowance), name
