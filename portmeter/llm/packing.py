"""Packing documents into as few fixed-length token sequences as possible.

Only a piece's length matters for where it fits, and there are at most as many
lengths as a sequence has tokens.  So the corpus is reduced to a histogram of
lengths, which stays small at any corpus size.  Bin completion finds how to
fill a sequence around its longest piece, and each filling is used as often as
the histogram allows.  The pieces then look up their places in parallel.
"""

from __future__ import annotations

import logging
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portmeter.llm.storage import written
from portmeter.llm.tokens import encoder, with_end
from portmeter.llm.words import short_batches

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SHARDS = 64
log = logging.getLogger(__name__)


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Spans of at most ``capacity`` token ids that cover every document (``PIECES`` rows).

    Each document is its text's ids and ``end_id``.  Only longer ones are cut,
    and then the first piece takes what the full pieces leave.  A null text is
    an empty one.  Repeated rows give repeated pieces; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in short_batches(batches):
            ids, counts = with_end(*encoder(tokenizer).encode(b["text"]), end_id)
            raw = memoryview(ids.astype("<u4")).cast("B")
            pieces = -(-counts // capacity)
            doc = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = (counts - (pieces - 1) * capacity)[doc] + piece * capacity
            start = np.where(piece == 0, 0, end - capacity)
            at = (np.cumsum(counts) - counts)[doc]
            sums = [zlib.crc32(raw[i:j]) for i, j in zip((4 * (at + start)).tolist(), (4 * (at + end)).tolist())]
            columns = [b["doc_id"].take(pa.array(doc)), *map(pa.array, (piece.astype(np.int32), start, end - start)), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def completions(counts: np.ndarray, room: int, width: int) -> list[list[int]]:
    """Up to ``width`` undominated fillings of ``room`` tokens from the lengths in stock, least waste first.

    A filling dominates another if it can be had by putting longer pieces in
    place of some, so each filling ends with the longest piece that still fits.
    """
    stock = np.flatnonzero(counts)
    found: list[tuple[int, list[int]]] = []

    def longest(most: int, taken: list[int]) -> int:
        at = int(np.searchsorted(stock, most, "right")) - 1
        while at >= 0 and counts[stock[at]] <= taken.count(stock[at]):
            at -= 1
        return int(stock[at]) if at >= 0 else 0

    for lead in stock[stock <= room][::-1][: 4 * width].tolist():
        filling, left = [lead], room - lead
        while left and (x := longest(left, filling)):
            # Two pieces that fill the rest exactly beat the longest one alone.
            if x < left:
                a = stock[(stock <= left - 1) & (stock >= left // 2)]
                a = a[np.isin(left - a, stock)]
                pair = next(((int(v), left - int(v)) for v in a[::-1] if all(counts[w] > filling.count(w) + (v == left - v) for w in (v, left - v))), None)
                if pair:
                    filling, left = [*filling, *pair], 0
                    break
            filling.append(x)
            left -= x
        found.append((left, filling))
        if sum(not waste for waste, _ in found) >= width:
            break
    return [filling for _, filling in sorted(found, key=lambda x: x[0])[:width]] or [[]]


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """(times, lengths in a sequence): the longest piece first, then always the longest that fits."""
    return _fill(counts, capacity, lambda left, room: completions(left, room, 1)[0])


def _fill(counts: np.ndarray, capacity: int, choose) -> list[tuple[int, list[int]]]:
    left, plan = counts.copy(), []
    while left.any():
        lead = int(np.flatnonzero(left)[-1])
        left[lead] -= 1
        filling = [lead, *choose(left, capacity - lead)]
        left[lead] += 1
        need = np.bincount(filling, minlength=len(left))
        times = int((left[need > 0] // need[need > 0]).min())
        left -= times * need
        plan.append((times, filling))
    return plan


def fewest_sequences(counts: np.ndarray, capacity: int) -> int:
    """A lower bound of the sequences needed: for all tokens, and for the pieces of which no two fit together."""
    return max(-(-int(counts @ np.arange(len(counts))) // capacity), int(counts[capacity // 2 + 1 :].sum()))


def complete_bins(counts: np.ndarray, capacity: int, width: int = 4, nodes: int = 2000) -> list[tuple[int, list[int]]]:
    """Fill sequences around the longest piece left, by branch and bound over the undominated fillings.

    ``counts[n]`` is the number of pieces of ``n`` tokens.  The best-fit plan is
    the first incumbent.  A branch is left when its waste shows that it can't
    need fewer sequences than the incumbent; the search ends at the lower bound
    or after ``nodes`` fillings.  The log gives the number of sequences beside the
    bound, as a warning where it is higher and fewer might do.  Returns (times
    used, lengths in a sequence).
    """
    total = int(counts @ np.arange(len(counts)))
    bound = fewest_sequences(counts, capacity)
    best = best_fit(counts, capacity)
    size = sum(times for times, _ in best)
    stack = [(counts.copy(), [], 0, 0)]
    while stack and size > bound and nodes > 0:
        left, plan, used, waste = stack.pop()
        nodes -= 1
        if not left.any():
            if used < size:
                best, size = plan, used
            continue
        if -(-(total + waste) // capacity) >= size:
            continue
        lead = int(np.flatnonzero(left)[-1])
        left[lead] -= 1
        for filling in reversed(completions(left, capacity - lead, width)):
            filling = [lead, *filling]
            after = left.copy()
            after[lead] += 1
            need = np.bincount(filling, minlength=len(after))
            times = int((after[need > 0] // need[need > 0]).min())
            stack.append((after - times * need, [*plan, (times, filling)], used + times, waste + times * (capacity - sum(filling))))
    log.log(logging.WARNING if size > bound else logging.INFO, "%d sequences planned, lower bound %d", size, bound)
    return best


def slots(plan: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """Where the pieces of each length go: runs of places, numbered within a length from ``first``."""
    rows, base, taken = [], 0, {}
    for times, filling in plan:
        offset = 0
        for length, each in sorted(pd.Series(filling).value_counts().items(), reverse=True):
            first = taken.get(length, 0)
            rows.append((length, first, base, each, offset))
            taken[length] = first + times * each
            offset += each * length
        base += times
    return pd.DataFrame(rows, columns=["length", "first", "base", "each", "offset"], dtype="int64").sort_values(["length", "first"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (any rows with a ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Pieces of one length are numbered over hash shards, so that a length shared
    by much of the corpus doesn't meet in one task.  The histogram and the
    fillings are bounded by ``capacity``, not by the corpus.
    """
    names = pieces.columns
    shard = F.pmod(F.xxhash64(*names), F.lit(SHARDS)).cast("int")
    pieces = pieces.withColumn("_shard", shard)
    per_shard = pieces.groupBy("length", "_shard").count().collect()  # at most capacity x SHARDS rows
    sizes = pd.DataFrame(per_shard, columns=["length", "_shard", "count"]).astype("int64").sort_values(["length", "_shard"])
    counts = np.bincount(sizes["length"], sizes["count"], capacity + 1).astype(np.int64)
    places = slots(complete_bins(counts, capacity)) if len(sizes) else slots([])
    ahead = np.zeros((capacity + 1, SHARDS), np.int64)
    ahead[sizes["length"], sizes["_shard"]] = sizes.groupby("length")["count"].cumsum() - sizes["count"]
    wide = int(counts.max(initial=0)) + 1
    keys = (places["length"] * wide + places["first"]).to_numpy()
    length, first, base, each, offset = places.to_numpy().T if len(places) else np.zeros((5, 0), np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            size = b["length"].to_numpy()
            rank = b["_rank"].to_numpy() - 1 + ahead[size, b["_shard"].to_numpy()]
            at = np.searchsorted(keys, size * wide + rank, "right") - 1
            nth = rank - first[at]
            columns = [*(b[c] for c in names), pa.array(base[at] + nth // each[at]), pa.array(offset[at] + nth % each[at] * size)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    order = Window.partitionBy("length", "_shard").orderBy(*names)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(names).schema)
    ranked = pieces.withColumn("_rank", F.row_number().over(order))
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Every document's pieces with the sequence and the offset that hold them; sequences have no gaps."""
    return pack(written(cut_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)
