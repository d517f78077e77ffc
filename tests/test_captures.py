"""Request matching and trap rows against brute-force Python versions over decoded captures."""

import pytest

from helpers import data_dir
from portmeter.operators import captures as cap
from portmeter.sources.tables import Tables


def test_match_responses_brute_force(spark):
    t = Tables(spark, data_dir("sf0.01"))
    msgs = [m for m in cap.decode_captures(t.captures).collect() if m.status == "ok"]
    atts = list({tuple(a): a for a in t.attempts.collect()}.values())
    reqs = {}
    for a in atts:
        reqs.setdefault((a.routerip, a.cycle_id, a.batch_no), []).append(a)
    expect = {}
    for key, aa in reqs.items():
        first = min(a.sent_ts for a in aa)
        deadline = max(a.deadline_ts for a in aa)
        best = None
        for m in msgs:
            if m.routerip != key[0] or not (first <= m.ts <= deadline):
                continue
            report = (m.version == "3" and m.pdu_type == "Report" and len(m.varbinds) == 1
                      and any(m.varbinds[0].oid.startswith(f".1.3.6.1.6.3.15.1.1.{k}") for k in range(1, 7)))
            ids = [a for a in aa if a.request_id == m.request_id and a.sent_ts <= m.ts]
            if report or m.request_id == 0:
                att = None
            elif ids:
                att = max(ids, key=lambda a: (a.sent_ts, a.attempt))
            else:
                continue
            cand = ((m.ts, m.capture_id), att)
            if best is None or cand[0] < best[0]:
                best = cand
        expect[key] = None if best is None else (best[0][1], best[1].attempt if best[1] else None)
    got = {}
    for r in cap.match_responses(t.attempts, cap.decode_captures(t.captures)).collect():
        got[(r.routerip, r.cycle_id, r.batch_no)] = None if r.outcome == "timeout" else (r.capture_id, r.attempt)
    assert got == expect


def test_trap_rows(spark):
    t = Tables(spark, data_dir("sf0.01"))
    msgs = cap.decode_captures(t.captures)
    rows = cap.trap_events(msgs).collect()
    assert rows and all(r.pdu_type in ("Trap", "SNMPv2Trap", "InformRequest") for r in rows)
    for r in rows:
        if r.version == "1":
            assert r.trap_oid is None and r.generic_trap is not None
        else:
            assert r.enterprise is None and r.generic_trap is None
