"""Personal data: plain rules against Python's, and learned spans on texts held out (all data are made up for the test)."""

import random
import re

import pytest

from portmeter.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ODD = [
    None, "", "é😀 a@b.c%d@e.f_g@h-i.j. x@y @z.w", "1.2.3.4.5.6.7.8.9 999.1.1.1 0255.0.0.01 1.2.3.256", "+1 (234) 567-8901) +12 +1234567 +1+2345678-9",
    "4111 1111-1111 1111 4111111111111112 4111  1111 1111 1111 11114111 1111 1111 1111", "a" * 300_000, "1" * 100_000, "+1(" + "(" * 50_000,
    "a@b" + ".c" * 30_000, "1.1.1.1 " * 3000, "4111111111111111 " * 700,
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": lambda: True, "ip": lambda: all(int(x) < 256 for x in m[0].split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15,
            }[kind]():
                yield f"{kind}:{m.start()}:{m.end()}"


def test_rules_equal_plain_patterns(spark):
    rng = random.Random(11)
    noise = ["".join(rng.choice("0123456789 .+-()@a%") for _ in range(400)) for _ in range(60)]
    docs = spark.createDataFrame([(i % 7, t, "old") for i, t in enumerate(ODD + noise)], "doc_id long, text string, spans string")
    got = personal_data.find(docs, personal_data.SpanModel(None, {})).collect()
    assert len(got) == len(ODD) + len(noise)
    for r in got:
        # The plain e-mail pattern takes quadratic time in one long word, so that text's answer is stated.
        want = [] if len(r.text or "") == 300_000 else list(plain_spans(r.text or ""))
        assert r.rule_spans == r.spans == ",".join(want)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in want) for k in PLAIN]


@pytest.fixture(scope="module")
def calls(spark):
    """Made-up notes with phone numbers and, as often, order numbers of the same length."""
    rng = random.Random(2)

    def note(i):
        a, b, c = rng.randint(200, 999), rng.randint(200, 999), rng.randint(1000, 9999)
        return f"note {i}: please call me on +1 ({a}) {b}-{c} today" if i % 2 else f"note {i}: the parts {a} {b} {c} were sold out"

    return spark.createDataFrame([(i, note(i)) for i in range(400)], "doc_id long, text string")


def test_learned_spans_on_held_out_texts(spark, calls):
    model = personal_data.fit(calls)
    held_out = ["please call me on (312) 555-1234 today", "the parts 312 555 1234 were sold out", "call me on +1 (312) 555-1234", "nothing here"]
    got = personal_data.find(spark.createDataFrame(list(enumerate(held_out)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.spans for r in got] == ["phone:18:32", "", "phone:11:28", ""]
    assert [r.n_phone for r in got] == [0, 0, 1, 0]


def test_few_examples_in_many_texts_are_learned_from(spark, calls):
    others = spark.range(1000, 400_000).selectExpr("id AS doc_id", "'nothing' AS text")
    model = personal_data.fit(calls.where("doc_id < 40").union(others))
    held_out = spark.createDataFrame([(1, "please call me on (312) 555-1234 today")], "doc_id long, text string")
    assert personal_data.find(held_out, model).first().spans == "phone:18:32"


def test_nothing_to_learn_from(spark, calls):
    for docs in (calls.limit(0), calls.where("doc_id % 2 = 1"), spark.createDataFrame([(None, None)], "doc_id long, text string")):
        model = personal_data.fit(docs)
        assert model.trees is None and personal_data.find(docs, model).count() == docs.count()
