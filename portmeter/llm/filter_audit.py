"""What each quality filter removes, alone and after any others, from one count of the documents.

Every document passes or fails each filter, so a part of the corpus is fully
described by a small table of counts: a tensor with one axis of length two per
filter.  Whatever a filter order does is a contraction of that tensor, picking
on each axis the documents that pass, those that fail, or all.  The corpus is
read once, however many orders are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
COUNTED = ["n", "good", "toxic"]
RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_filters(text) -> dict[str, F.Column]:
    """Whether a text fails: A few words, B repetitive words, C many capitals, D code or table signs; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    n_words = F.size(words)
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * n_words,
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def filter_outcomes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part (their source), by the filters A to E they fail, and by label.

    ``fails`` holds one bit per filter, A the lowest.  E fails every copy of a
    text but its first document, that with the smallest doc_id (one without an
    id comes before all others; of repeated rows one is the first).  A document
    counts as good or toxic if any of its labels says so.  Copies are combined
    before they are shuffled, so a text that fills much of the corpus is no
    heavier than any other.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("_good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("_toxic"),
    )
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_filters(F.col("text")).values())]
    judged = docs.select(
        F.col("doc_id").alias("_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)).alias("_text"),
        sum(bits[1:], bits[0]).alias("fails"),
    )
    known = judged.join(marks, "_id", "left").na.fill(False, ["_good", "_toxic"])
    copies = known.groupBy("_text", "part", "fails", "_good", "_toxic").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.coalesce("_id", F.lit(-(2**63)))).alias("_first")
    )
    order = Window.partitionBy("_text").orderBy("_first", "part", "_good", "_toxic")
    firsts = copies.withColumn("_firsts", (F.row_number().over(order) == 1).cast("long"))
    split = F.array(
        F.struct(F.col("fails"), F.col("_firsts").alias("n")),
        F.struct((F.col("fails") + 16).alias("fails"), (F.col("n") - F.col("_firsts")).alias("n")),
    )
    counted = firsts.select("part", "_good", "_toxic", F.explode(split).alias("c"))
    return counted.groupBy("part", F.col("c.fails").alias("fails")).agg(
        F.sum("c.n").alias("n"),
        F.sum(F.when(F.col("_good"), F.col("c.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("_toxic"), F.col("c.n")).otherwise(0)).alias("toxic"),
    )


def contract(counts: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Documents that meet each row of ``choices``: (parts, ..., 2, 2, ...) and (rows, filters, 2) give (parts, ..., rows)."""
    n = choices.shape[1]
    axes = [20 + i for i in range(n)]
    picks = [x for i in range(n) for x in (choices[:, i], [19, axes[i]])]
    return np.einsum(counts, [0, 1, *axes], *picks, [0, 1, 19])


def audit_counts(counts: np.ndarray, names: str) -> dict[str, np.ndarray]:
    """The audit's columns for tensors of shape (parts, 3, 2, ...), each of shape (parts, orders, steps)."""
    n = len(names)
    orders = list(permutations(range(n)))

    def chosen(before, here, others=ALL) -> np.ndarray:
        """Contractions with ``before`` on the axes of earlier filters, ``here`` on the step's own, ``others`` on the rest."""
        rows = [[before if f in o[:s] else here if f == o[s] else others for f in range(n)] for o in orders for s in range(n)]
        return contract(counts, np.array(rows)).reshape(len(counts), len(COUNTED), len(orders), n)

    removed = chosen(PASS, FAIL)
    own = np.array(orders)
    shapley = np.zeros((len(counts), n), np.int64)
    np.add.at(shapley, (slice(None), own), removed[:, 0])
    return {
        "kept": chosen(PASS, PASS)[:, 0],
        "removed": removed[:, 0],
        "redundant": chosen(ALL, FAIL)[:, 0] - removed[:, 0],
        "unique_fails": chosen(PASS, FAIL, PASS)[:, 0],
        "good_lost": removed[:, 1],
        "toxic_lost": removed[:, 2],
        "shapley": shapley[:, own],
    }


def audit(outcomes: DataFrame, names: str = "ABCDE") -> DataFrame:
    """Effects of every order of the filters ``names`` on every part, one row per part, order and step.

    ``outcomes`` is :func:`filter_outcomes` or any table like it: part, fails
    (bit i set: fails filter i), n, good, toxic.  Combinations that are absent
    count 0; a table without rows has no parts and gives no rows.
    """
    cells = 2 ** len(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = ["".join(o) for o in permutations(names)]
        for batch in batches:
            for row in batch.to_pylist():
                flat = np.zeros((len(COUNTED), cells), np.int64)
                for cell in row["cells"]:
                    flat[:, cell["fails"]] = [cell[c] for c in COUNTED]
                # The highest bit is the first axis of the reshaped tensor, so the axes are turned round.
                tensor = flat.reshape(len(COUNTED), *[2] * len(names)).transpose(0, *range(len(names), 0, -1))
                found = audit_counts(tensor[None], names)
                size = len(orders) * len(names)
                yield pa.RecordBatch.from_pydict({
                    "part": [row["part"]] * size,
                    "filter_order": np.repeat(orders, len(names)),
                    "step": pa.array(np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders))),
                    **{name: values.reshape(-1) for name, values in found.items()},
                })

    tables = outcomes.groupBy("part").agg(F.collect_list(F.struct("fails", *COUNTED)).alias("cells"))
    return tables.mapInArrow(run, RESULT)
