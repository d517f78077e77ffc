"""Trap analytics on made-up trap rows, and the archive decode law."""

import datetime as dt
from portmeter.functions.net import LINK_DOWN_OID, LINK_UP_OID
from portmeter.operators import traps

T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def _traps(spark, rows):
    return spark.createDataFrame(
        rows, "capture_id bigint, ts timestamp, routerip bigint, trap_oid string, generic_trap int"
    )


def test_storm_windows_and_hourly_counts(spark):
    rows = [(k, T0 + dt.timedelta(seconds=20 * k), 1, LINK_DOWN_OID if k % 2 else LINK_UP_OID, None) for k in range(25)]
    rows += [(100 + k, T0 + dt.timedelta(minutes=7 * k), 2, None, 2) for k in range(5)]
    t = _traps(spark, rows)
    got = {(r.routerip, r.window_start): r.n for r in traps.trap_storms(t).collect()}
    expect = {}
    for start_min in range(-9, 10):
        s = T0 + dt.timedelta(minutes=start_min)
        n = sum(1 for _, ts, ip, _, _ in rows if ip == 1 and s <= ts < s + dt.timedelta(minutes=10))
        if n >= 20:
            expect[(1, s.replace(tzinfo=None))] = n
    assert {(k[0], k[1].replace(tzinfo=None)): v for k, v in got.items()} == expect and expect
    hourly = {(r.routerip, r.n_traps, r.n_down, r.n_up) for r in traps.trap_rate_hourly(t).collect()}
    assert hourly == {(1, 25, 12, 13), (2, 5, 5, 0)}


def test_link_flap_sessions_split_by_quiet(spark):
    gaps = [0, 5, 15, 15, 16, 1, 1, 30]  # minutes between consecutive traps
    ts, rows = T0, []
    for k, g in enumerate(gaps):
        ts = ts + dt.timedelta(minutes=g)
        rows.append((k, ts, 1, 7, "down" if k % 2 == 0 else "up"))
    events = spark.createDataFrame(rows, "capture_id bigint, ts timestamp, routerip bigint, ifindex bigint, kind string")
    got = sorted((r.n_events, r.n_down) for r in traps.link_flaps(events).collect())
    assert got == [(3, 2), (4, 2)]
    state = traps.link_state(events).collect()[0]
    assert state.state == "up" and state.n_changes == 8
