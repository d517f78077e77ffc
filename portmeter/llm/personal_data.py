"""Spans of personal data: e-mail and IP addresses, card and phone numbers.

Plain rules find what is written in its usual form.  Beside them, wide patterns
propose whatever might be personal data in another form ("jo at mail dot org",
a phone number without country code).  Boosted trees judge the proposals.  They
learn from the rules: proposals that a rule confirms are the examples, and the
marks that the rule itself goes by are left out of what the trees see, so they
learn the rest of the format and the words around it.

Everything is SQL expressions on the row of the text itself, the fitted trees
included, so texts are never shuffled and never leave the JVM.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portmeter.llm.storage import written

KINDS = ["email", "ip", "card", "phone"]

# Possessive quantifiers and look-behinds keep the search linear in texts of any length.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?+[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
AT = r"(?:@| ?[\[({] ?(?:at|AT|@) ?[\])}] ?| (?:at|AT) )"
DOT = r"(?:\.| ?[\[({] ?(?:dot|DOT|\.) ?[\])}] ?| (?:dot|DOT) )"
PROPOSALS = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{AT}[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)++",
    "ip": rf"(?<![0-9.])[0-9]{{1,3}}+(?:{DOT}[0-9]{{1,3}}+){{3}}+(?!\.?[0-9])",
    "card": r"(?<![0-9])(?<![0-9][ .-])[0-9](?:[ ./_-]{0,3}[0-9]){12,18}(?![ .-]?[0-9])",
    "phone": r"(?<![0-9A-Za-z.,-])(?:(?:\+|00)[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![ .-]?[0-9])",
}
#: Words that often stand before personal data, in the larger European languages.
CUES = {
    "email": "mail|contact|write|kontakt|correo|courriel",
    "ip": r"\bip\b|address|server|host|adresse|servidor",
    "card": "card|visa|credit|karte|carte|tarjeta",
    "phone": r"phone|\btel|call|mobile|\bfax|telefon|téléphone|teléfono",
}
COUNTRY_CODE = r"^(?:\+|00)[0-9]{1,3}[ .-]?(?=[(0-9])"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CONTEXT = 40


def _running_starts(sizes: Column, run: int = 256) -> Column:
    """The sum of all earlier elements for each element of ``sizes``.

    Sums are built within runs of elements and then over the runs, since
    appending to one long array would copy it each time.
    """

    def summed(items: Column, size) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<bigint>").alias("starts"))
        return F.aggregate(items, start, lambda a, x: F.struct(
            (a["total"] + size(x)).alias("total"), F.concat(a["starts"], F.array(a["total"])).alias("starts")
        ))

    def in_runs(sizes: Column) -> Column:
        firsts = F.when(F.size(sizes) > 0, F.sequence(F.lit(1), F.size(sizes), F.lit(run))).otherwise(F.array().cast("array<int>"))
        return F.transform(firsts, lambda first: summed(F.slice(sizes, first, run), lambda x: x))

    runs = in_runs(sizes)
    return F.flatten(F.zip_with(runs, summed(runs, lambda r: r["total"])["starts"], lambda r, before: F.transform(r["starts"], lambda s: s + before)))


def _with_matches(df: DataFrame, text: str, patterns: dict[str, str], prefix: str) -> DataFrame:
    """Add an array per kind with start, end (in code points, end exclusive), match, and the text around it."""
    for kind, pattern in patterns.items():
        # One column at a time, so that each text is searched once for its matches and once for what lies between.
        df = df.withColumns({"_hits": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), "_between": F.split(text, pattern)})
        df = df.withColumn("_lengths", F.zip_with("_hits", F.slice("_between", 1, F.size("_hits")), lambda h, b: (F.length(b) + F.length(h)).cast("long")))
        df = df.withColumn("_starts", _running_starts(F.col("_lengths")))
        around = F.arrays_zip(
            F.col("_hits").alias("hit"), F.col("_starts").alias("at"), F.slice("_between", 1, F.size("_hits")).alias("before"),
            F.slice("_between", 2, F.size("_hits")).alias("after"),
        )
        df = df.withColumn(prefix + kind, F.transform(around, lambda m: F.struct(
            (m["at"] + F.length(m["before"])).alias("start"),
            (m["at"] + F.length(m["before"]) + F.length(m["hit"])).alias("end"),
            m["hit"].alias("hit"),
            F.substring(m["before"], -CONTEXT, CONTEXT).alias("before"),
            F.substring(m["after"], 1, 1).alias("after"),
        ))).drop("_hits", "_between", "_lengths", "_starts")
    return df


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _holds(kind: str, hit: Column) -> Column:
    """Whether a match of the kind's rule is valid."""
    if kind == "ip":
        return hit.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.length(_digits(hit)).between(16, 19) & F.call_function("luhn_check", _digits(hit))
    if kind == "phone":
        return F.length(_digits(hit)).between(8, 15)
    return F.lit(True)


def _features(kind: str, m: Column) -> Column:
    """What the trees see of a proposal: its format without the marks its rule needs, and its surroundings."""
    hit = F.regexp_replace(m["hit"], COUNTRY_CODE, "") if kind == "phone" else m["hit"]
    if kind in ("email", "ip"):
        hit = F.regexp_replace(F.regexp_replace(hit, AT, "@"), DOT, ".")
    groups = F.split(hit, "[^0-9A-Za-z]+")
    valid = _holds(kind, hit) if kind == "ip" else F.call_function("luhn_check", _digits(hit)) if kind == "card" else F.lit(True)
    numbers = [
        F.lit(KINDS.index(kind)),
        F.length(_digits(hit)),
        F.length(F.regexp_replace(hit, "[^A-Za-z]", "")),
        F.size(groups),
        F.length(F.element_at(groups, -1)),
        F.length(F.element_at(groups, 1)),
        valid.cast("int"),
        F.lower(m["before"]).rlike(CUES[kind]).cast("int"),
        m["before"].rlike("[^ \\n(]$").cast("int"),
        m["after"].rlike("[0-9A-Za-z_%/=]").cast("int"),
    ]
    return F.array(*[F.coalesce(x.cast("double"), F.lit(0.0)) for x in numbers])


def _confirmed(kind: str, hit: Column) -> Column:
    """Whether the kind's own rule finds this proposal."""
    return hit.rlike(RULES[kind].replace(r"\G|", "^|")) & _holds(kind, hit)


def _proposals(df: DataFrame, text: str) -> DataFrame:
    """Add ``_proposed``: every proposal with kind, span, features, and whether a rule confirms it."""
    df = _with_matches(df, text, PROPOSALS, "_wide_")

    def proposed(kind: str) -> Column:
        return F.transform(f"_wide_{kind}", lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), F.lit(KINDS.index(kind)).alias("kind"),
            _confirmed(kind, m["hit"]).alias("confirmed"), _features(kind, m).alias("features"),
        ))

    return df.withColumn("_proposed", F.concat(*map(proposed, KINDS))).drop(*[f"_wide_{kind}" for kind in KINDS])


def _tree(lines: list[str], features: Column) -> Column:
    """A printed regression tree as an expression; takes its lines off the front of ``lines``."""
    line = lines.pop(0)
    if found := re.match(r"Predict: (.+)", line):
        return F.lit(float(found[1]))
    index, limit = re.match(r"If \(feature (\d+) <= (.+)\)", line).groups()
    low = _tree(lines, features)
    lines.pop(0)
    return F.when(features[int(index)] <= float(limit), low).otherwise(_tree(lines, features))


class SpanModel:
    """Boosted trees over proposals, and per kind the score from which a proposal counts as personal data."""

    def __init__(self, trees: GBTClassificationModel | None, limits: dict[str, float]):
        self.trees, self.limits = trees, limits

    def score(self, features: Column) -> Column:
        """The trees' probability that a rule would confirm such a proposal."""
        margin = F.lit(0.0)
        for tree, weight in zip(self.trees.trees, self.trees.treeWeights):
            lines = [line.strip() for line in tree.toDebugString.splitlines()[1:] if line.strip()]
            margin += _tree(lines, features) * weight
        return 1 / (1 + F.exp(-2 * margin))

    def accepts(self, proposal: Column) -> Column:
        limit = F.element_at(F.array(*[F.lit(float(self.limits.get(kind, math.inf))) for kind in KINDS]), proposal["kind"] + 1)
        return self.score(proposal["features"]) >= limit


def fit(docs: DataFrame, certainty: float = 0.9) -> SpanModel:
    """Learn from all documents which proposals are personal data.

    A quarter of the documents, chosen by hash, calibrates.  Rules confirm only part of what is
    personal, so a score is divided by the mean score of confirmed proposals of
    its kind; proposals count from a quotient of ``certainty`` on.  Without
    confirmed and unconfirmed examples nothing is learned, and a kind without
    confirmed examples gets no further spans.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("_key"))
    # Plain explode would first filter on the array's size, for which Spark evaluates every pattern again.
    rows = _proposals(texts, "text").select("_key", F.explode_outer("_proposed").alias("p")).where("p is not null")
    rows = written(rows.select("_key", "p.kind", F.col("p.confirmed").cast("double").alias("label"), "p.features"), "span_examples")
    calibrates = F.pmod(F.shiftright("_key", 20), F.lit(4)) == 0
    seen = {row.label for row in rows.where(~calibrates).select("label").distinct().collect()}
    if len(seen) < 2:
        return SpanModel(None, {})
    examples = rows.where(~calibrates).select("label", array_to_vector("features").alias("features"))
    model = SpanModel(GBTClassifier(maxIter=20, maxDepth=4, seed=7).fit(examples), {})
    means = rows.where(calibrates & (F.col("label") == 1)).groupBy("kind").agg(F.avg(model.score(F.col("features"))).alias("mean"))
    model.limits = {KINDS[row.kind]: certainty * row.mean for row in means.collect()}
    return model


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add the spans of personal data to every row of ``docs`` (null text: empty).

    n_email, n_ip, n_card, n_phone count what the rules find; rule_spans and
    spans list ``kind:start:end`` in code points, by kind and start, of the rules'
    spans and of all spans.  A proposal joins them if the model accepts it and it
    overlaps no span of the rules and no earlier proposal.  Columns of these names are
    replaced; all other columns and repeated rows stay.
    """
    found = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    found = _with_matches(found, "_text", RULES, "_rule_")
    shape = "array<struct<kind:int,start:bigint,end:bigint>>"

    def valid(kind: str) -> Column:
        return F.transform(F.filter(f"_rule_{kind}", lambda m: _holds(kind, m["hit"])), lambda m: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), m["end"].alias("end")
        ))

    def count(kind: str) -> Column:
        return F.size(F.filter("_rules", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    found = found.withColumn("_rules", F.concat(*map(valid, KINDS)).cast(shape)).drop(*[f"_rule_{kind}" for kind in KINDS])
    if model.trees is None:
        found = found.withColumn("_more", F.array().cast(shape))
    else:
        found = _proposals(found, "_text")
        fresh = F.filter("_proposed", lambda p: ~p["confirmed"] & model.accepts(p))
        found = found.withColumn("_more", F.transform(fresh, lambda p: F.struct(p["kind"], p["start"], p["end"])).cast(shape)).drop("_proposed")
        found = found.withColumn("_more", _apart(F.col("_rules"), F.col("_more")))
    counts = {f"n_{kind}": count(kind) for kind in KINDS}
    found = found.withColumns(counts | {"rule_spans": _joined(F.col("_rules")), "spans": _joined(F.concat("_rules", "_more"))})
    return found.drop("_text", "_rules", "_more")


def _apart(rules: Column, more: Column) -> Column:
    """The spans of ``more`` that overlap none of ``rules`` and none of ``more`` before them."""

    def place(spans: Column, added: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(added).alias("added"), s["end"].alias("end"), s["kind"].alias("kind")))

    # In order of start, a span overlaps an earlier one if it starts before the furthest end so far.
    spans = F.array_sort(F.concat(place(rules, False), place(more, True)))
    nothing = F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")
    start = F.struct(F.lit(0).cast("long").alias("reach"), nothing.alias("kept"))

    def step(state: Column, s: Column) -> Column:
        clear = s["added"] & (s["start"] >= state["reach"]) & ~F.exists(rules, lambda r: (r["start"] < s["end"]) & (r["end"] > s["start"]))
        span = F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
        return F.struct(
            F.when(clear | ~s["added"], F.greatest(state["reach"], s["end"])).otherwise(state["reach"]).alias("reach"),
            F.when(clear, F.concat(state["kept"], F.array(span))).otherwise(state["kept"]).alias("kept"),
        )

    return F.when(F.size(more) > 0, F.aggregate(spans, start, step)["kept"]).otherwise(nothing)
