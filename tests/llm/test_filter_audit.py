"""The filter audit against applying every order of the filters, one after another (texts are made up for the test)."""

import itertools
import re

from portmeter.llm import filter_audit

LONG = " ".join(f"word{i}" for i in range(250))
TEXTS = [
    LONG, LONG, "word " * 300, "word " * 150 + " ".join(f"x{i}" for i in range(150)), LONG.upper(), LONG + " 50%", "short", "", None, " \n\t ",
    "A" * 5000, "a b\x0bc\x1cd " * 40, "É" * 300, "SHORT | TABLE", LONG + "\n",
]


def audit_in_order(docs, names="ABCDE"):
    """Each order applied step by step to (failed filters, good, toxic) per part."""
    want = {}
    for part, rows in docs.items():
        orders = list(itertools.permutations(names))
        total = dict.fromkeys(names, 0)
        for order in orders:
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                total[name] += len(gone)
                failing = [r for r in rows if name in r[0]]
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(r[0] == {name} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone)
                )
        for order in orders:
            for step, name in enumerate(order, 1):
                want[part, "".join(order), step] += (total[name],)
    return want


def test_audit_equals_filters_applied_in_every_order(spark):
    rows = [(i, t, ("web", None, "")[i % 3], 1.5) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, (99, LONG, "web", None)], "doc_id long, text string, source string, part double")
    marks = {0: (1, 0), 2: (0, 1), 3: (1, 1), 99: (1, None)}
    labels = spark.createDataFrame(
        [(i, *m) for i, m in marks.items()] + [(0, 0, 0), (None, 1, 1), (12345, 1, 1)], "doc_id long, quality int, toxic int"
    )
    want, first = {}, {}
    for r in docs.collect():
        text, words = r.text or "", re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        fails = {
            name
            for name, failed in {
                "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                "D": bool(re.search("[#$%&*|]", text)), "E": first.setdefault(text, r.doc_id) < r.doc_id,
            }.items()
            if failed
        }
        good, toxic = marks.get(r.doc_id, (0, 0))
        want.setdefault(r.source or "", []).append((fails, good == 1, toxic == 1))
    got = filter_audit.audit(filter_audit.filter_outcomes(docs, labels)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == audit_in_order(want) and len(got) == 2 * 600


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    schema = "doc_id long, text string, source string"
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(5, "same", "a"), (5, "same", "a"), (None, "same", "b"), (7, "other", "a")], schema)
    counts = {(r.part, r.fails): r.n for r in filter_audit.filter_outcomes(docs, labels).collect() if r.n}
    assert counts == {("b", 1): 1, ("a", 1 + 16): 2, ("a", 1): 1}
    assert filter_audit.audit(filter_audit.filter_outcomes(docs.limit(0), labels)).count() == 0
