"""Sampling a corpus so that its tokens follow target shares.

Token totals are kept per cell (a source, language and topic).  Iterative
proportional fitting scales the cells until the totals of every source, every
language and every topic reach their targets, which leaves the corpus as close
to its own mix as the targets allow.  A token budget then sets how often each
document of a cell is taken: a part of them once, or all of them several times.
All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portmeter.llm.storage import written


def n_words(text: Column) -> Column:
    """Tokens of a text, counted as its words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def topic_of(text: Column) -> Column:
    """A coarse topic from what a text is made of: tables, figures, notes of a few lines, or prose."""
    length = F.length(text)
    without = lambda letters: length - F.length(F.translate(text, letters, ""))
    return (
        F.when(text.isNull() | (length == 0), "none")
        .when(without("|\t") * 100 > length, "table")
        .when(without("0123456789") * 20 > length, "figures")
        .when(length < 500, "note")
        .otherwise("prose")
    )


def with_margins(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``_source``, ``_lang``, ``_topic`` and ``_tokens``."""
    text = F.col("text")
    values = (F.col("source"), F.col("lang"), topic_of(text), n_words(text))
    return docs.withColumns(dict(zip(("_source", "_lang", "_topic", "_tokens"), values)))


def rake(cells: DataFrame, exponents: dict[str, float], tolerance: float = 1e-4, most_sweeps: int = 30) -> DataFrame:
    """``cells`` (margins and ``tokens``) with the ``weight`` of each cell: its fitted share of all tokens for each token it has.

    The target share of a margin's value is its share of the tokens to the
    margin's exponent, scaled to add up to 1: at 1 the mix stays, at 0 all
    values weigh the same.  Sweeps end when every margin is within
    ``tolerance`` of its targets, or after ``most_sweeps`` where they
    contradict each other.
    """
    own = {m: Window.partitionBy(m) for m in exponents}
    cells = cells.where("tokens > 0")
    power = {m: F.pow(F.sum("tokens").over(own[m]).cast("double"), F.lit(e)) for m, e in exponents.items()}
    part = {f"{m}_part": F.col("tokens") / F.sum("tokens").over(own[m]) for m in exponents}
    cells = written(cells.withColumns({f"{m}_power": p for m, p in power.items()} | part), "mixing_cells")
    scale = cells.agg(F.sum("tokens"), *[F.sum(F.col(f"{m}_power") * F.col(f"{m}_part")) for m in exponents]).first()
    shares = {m: F.col(f"{m}_power") / F.lit(scale[i]) for i, m in enumerate(exponents, 1)}
    fitted = cells.withColumn("fitted", F.col("tokens") / F.lit(scale[0]))
    for _ in range(most_sweeps if scale[0] else 0):
        for m in exponents:
            fitted = fitted.withColumn("fitted", F.col("fitted") * shares[m] / F.sum("fitted").over(own[m]))
        fitted = written(fitted, "mixing_cells")
        off = fitted.select(*[F.abs(F.sum("fitted").over(own[m]) / shares[m] - 1).alias(m) for m in exponents])
        if max(off.agg(*[F.max(m) for m in exponents]).first()) < tolerance:
            break
    return fitted.select(*exponents, "tokens", (F.col("fitted") / F.col("tokens")).alias("weight"))


def sample_to_mix(docs: DataFrame, exponents: tuple[float, float, float] = (0.8, 0.8, 1.0), seed: int = 0, budget: int | None = None) -> DataFrame:
    """``docs`` with ``topic``, ``n_tokens``, the ``probability`` of keeping a document, whether it is ``kept``, and its ``copies``.

    ``exponents`` temper the shares of sources, languages and topics.  The copies
    of all documents have about ``budget`` tokens, by default as many as ``docs``.
    A document that is due 2.3 times has two copies, and a third with a
    probability of 0.3.  So a small source gains by repetition, and takes from
    the others no more than its share of the budget.  A hash of
    ``doc_id`` and ``seed`` decides, so a rerun keeps the same documents and
    repeated rows share their fate.  Null sources and languages are values of
    their own.  Documents without tokens weigh nothing and are kept once.  Columns
    of the five names are replaced.
    """
    names = ["_source", "_lang", "_topic"]
    docs = with_margins(docs)
    cells = docs.groupBy(*names).agg(F.sum("_tokens").alias("tokens"))
    cells = rake(cells, dict(zip(names, exponents)))
    tokens = cells.agg(F.sum("tokens")).first()[0] if budget is None else budget
    rates = cells.select(*[F.col(m).alias(f"_of{m}") for m in names], (F.col("weight") * F.lit(float(tokens or 0))).alias("_rate"))
    same = [F.col(m).eqNullSafe(F.col(f"_of{m}")) for m in names]
    rate = F.when(F.col("_tokens") > 0, F.col("_rate")).otherwise(1.0)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    copies = (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")
    found = {"topic": F.col("_topic"), "n_tokens": F.col("_tokens"), "probability": F.least(rate, F.lit(1.0)), "kept": copies > 0, "copies": copies}
    out = docs.join(rates, same, "left").withColumns(found)
    return out.drop(*names, "_tokens", *[f"_of{m}" for m in names], "_rate")
