"""Exact Jaccard join of texts on word shingles.

Two sets of similar size that overlap in 80 % differ in few shingles.  Cut the
universe of shingles into more segments than that, and by the pigeonhole
principle some segment holds the same shingles of both sets; so sets that share
a segment's hash are the only candidates.  Sizes are grouped in bands, each with
its own number of segments.  What a set emits is allocated by cost, cheapest
first, until its segments outnumber the possible differences:

0. segments that hold a shingle which isn't common in the corpus;
1. the same of twice as many segments;
2. every shingle that isn't common, by itself;
3. all segments, for texts made of common passages or with many near copies;
4. fewer, larger segments with their one-deletion neighbourhoods, each of which
   can only be hidden by two differences;
5. every shingle by itself.

At each step the segments count from the start of the universe, and those beyond
the possible differences are left out.  A pair is certain to meet at the first
step that suffices for either set.
Each set also has a sketch of 512 bits, in which every shingle flips one.  Sketches
never differ in more bits than the sets do in shingles, so most candidates that only
share a passage are ruled out within the join.  Such a sketch says little of longer texts,
so these have one of 2,048 bits as well, and one that is as wide as they need.  The
others are compared exactly, on whole sets of 64-bit shingle hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portmeter.llm.components import connected_components, joined_components
from portmeter.llm.storage import written
from portmeter.llm.words import chunks, drop_tables, hashes, mix, word_spans

SKETCH = [f"bits{i}" for i in range(8)]
#: Numbers in the second sketch, which texts of more than LONG shingles have.
MORE, LONG = 32, 256
SETS = "doc_id long, row long, n_shingles long, h1 long, h2 long, " + ", ".join(f"{c} long" for c in SKETCH) + ", more array<long>, wide binary"
#: Smallest set sizes of the bands; no two different sets below 4 shingles are similar enough.
BANDS = np.unique(np.concatenate([[1, 4], np.ceil(4 * 1.8 ** np.arange(1, 60)).astype(np.int64)]))
_SALTS = [np.uint64(x) for x in (0x2545F4914F6CDD1D, 0x9E6C63D0876A9A99, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


class Shingles:
    """Distinct shingle hashes of a run of texts, in ascending order within each text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, words: int):
        starts, ends = word_spans(data, bounds)
        first = np.searchsorted(starts, bounds)
        n = np.diff(first)
        word = hashes(data, starts, ends, lower=True)
        count = np.where(n >= words, n - words + 1, np.minimum(n, 1))
        doc = np.repeat(np.arange(len(n)), count)
        at = np.repeat(first[:-1] - (np.cumsum(count) - count), count) + np.arange(len(doc))
        value, size = np.zeros(len(doc), np.uint64), np.minimum(n, words)[doc].astype(np.uint64)
        for k in range(words):
            inside = size > k
            value[inside] = mix(value[inside] + word[at[inside] + k])
        value = mix(value + size)
        order = np.lexsort((value, doc))
        value, doc = value[order], doc[order]
        new = np.ones(len(doc), bool)
        new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
        self.value, self.doc = value[new], doc[new]
        self.size = np.bincount(self.doc, minlength=len(n))

    def total(self, numbers: np.ndarray) -> np.ndarray:
        """Sum of 64-bit numbers, one per shingle, over each text."""
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers, dtype=np.uint64)])
        ends = np.cumsum(self.size)
        return running[ends] - running[ends - self.size]

    def sketch(self, numbers: int = len(SKETCH), least: int = -1) -> np.ndarray:
        """A row of numbers for each text of more than ``least``, in whose bits each shingle has flipped one."""
        width, long = 64 * numbers, self.size > least
        mine = long[self.doc]
        at = (np.cumsum(long) - 1)[self.doc[mine]] * width + (self.value[mine] >> np.uint64(20)).astype(np.int64) % width
        odd = np.bincount(at, minlength=int(long.sum()) * width) & 1
        return np.packbits(odd.astype(bool).reshape(-1, width), axis=1).view(np.int64)

    def long_sketches(self) -> pa.Array:
        """Sketches of MORE numbers for texts of more than LONG shingles, null for others."""
        long = self.size > LONG
        ends = np.concatenate([[0], np.cumsum(long * MORE)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(self.sketch(MORE, LONG).ravel()), mask=pa.array(~long))

    def wide_sketches(self, least: int = LONG) -> list[bytes | None]:
        """The same with two to four bits for each shingle, for texts of more than ``least``."""
        width = np.where(self.size > least, 2 ** np.ceil(np.log2(np.maximum(2 * self.size, 8))).astype(np.int64), 0)
        ends = np.cumsum(width)
        long = width[self.doc] > 0
        doc = self.doc[long]
        at = (ends - width)[doc] + ((self.value[long] >> np.uint64(20)).astype(np.int64) & (width[doc] - 1))
        raw = np.packbits((np.bincount(at, minlength=ends[-1] if len(ends) else 0) & 1).astype(bool)).tobytes()
        return [raw[(e - w) // 8 : e // 8] if w else None for e, w in zip(ends.tolist(), width.tolist())]


def segment_keys(value: np.ndarray, doc: np.ndarray, size: np.ndarray, band: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of all segments that the texts emit in their ``band``; ``common``: whether a shingle is frequent."""
    top = BANDS[band + 1] - 1
    differences = (size + np.minimum(top, size * 5 // 4)) // 9
    texts, keys = [], []
    step, left = 0, np.ones(len(size), bool)
    while left.any():
        mine = left[doc]
        v, d = value[mine], doc[mine]
        segments = np.maximum(top // (4, 2, 1, 4, 7, 1)[step], top // 9 + 2).astype(np.uint64)
        place = v if step in (2, 5) else (v >> np.uint64(32)) * segments[d] >> np.uint64(32)
        new = np.ones(len(d), bool)
        new[1:] = (place[1:] != place[:-1]) | (d[1:] != d[:-1])
        start = np.flatnonzero(new)
        salt = mix(place[start] + band[d[start]].astype(np.uint64) * _SALTS[0] + mix(np.full(1, step, np.uint64)))
        part = mix(v ^ _SALTS[2])
        sums, n = np.add.reduceat(part, start), np.diff(np.append(start, len(d)))
        holds = np.ones(len(start), bool) if step > 2 else ~np.logical_and.reduceat(common[mine], start)
        hidden_by = holds * np.where((n > 1) & (step == 4), 2, 1)
        units = np.bincount(d[start], hidden_by, len(size)).astype(np.int64)
        before = np.cumsum(hidden_by) - hidden_by - (np.cumsum(units) - units)[d[start]]
        holds &= before <= differences[d[start]]  # the first ones that outnumber the differences suffice
        texts.append(d[start[holds]])
        keys.append(mix(sums[holds] + salt[holds]))
        if step == 4:
            segment = np.repeat(np.arange(len(start)), n)
            several = (n > 1)[segment] & holds[segment]
            texts.append(d[several])
            keys.append(mix(sums[segment[several]] - part[several] + salt[segment[several]]))
        left &= (units <= differences) & (step < 5)
        step += 1
    return np.concatenate([np.zeros(0, np.int64), *texts]), np.concatenate([np.zeros(0, np.uint64), *keys])


def _similar(both: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * both >= percent * (a + b - both)


def similar_texts(docs: DataFrame, words: int = 5, sample: int = 10_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Texts are lower-cased (A-Z) and split at ASCII white space.  A text's set is
    its distinct ``words``-word shingles; a shorter text is one shingle, and a
    null text or one without words has none and is linked with nothing.  Two
    texts link when their sets' Jaccard similarity is at least 0.8.
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Repeated
    rows are kept; rows without ``doc_id`` take part but never name a component.

    Shingles common in a hash sample of about ``sample`` texts only steer which
    keys are emitted; the result doesn't depend on them.
    """
    return _grouped(docs, words, sample).select("doc_id", "n_shingles", F.coalesce("least.doc_id", "doc_id").alias("component_id"))


def _row() -> Column:
    """A key that only rows with the same ``doc_id`` and text share."""
    return F.xxhash64("doc_id", "text")


def _grouped(docs: DataFrame, words: int = 5, sample: int = 10_000) -> DataFrame:
    """``doc_id``, ``row`` and ``n_shingles`` of every row of ``docs``, and the ``least`` (``doc_id``, ``row``) of its group.

    Sets are told apart by their hash ``h1`` throughout, so ids may be missing or
    shared by different texts.  ``least`` is null for texts without words.
    """
    texts = docs.select(F.col("doc_id").cast("long"), _row().alias("row"), "text")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_tables()
        for b in batches:
            done = 0
            for data, bounds in chunks(b["text"]):
                s = Shingles(data, bounds, words)
                h = [pa.array(s.total(mix(s.value ^ _SALTS[k])).view(np.int64)) for k in (0, 1)]
                bits = [pa.array(x) for x in np.ascontiguousarray(s.sketch().T)]
                yield pa.RecordBatch.from_arrays([*(b[c].slice(done, len(s.size)) for c in ("doc_id", "row")), pa.array(s.size), *h, *bits, s.long_sketches(), pa.array(s.wide_sketches(), pa.binary())], ["doc_id", "row", "n_shingles", "h1", "h2", *SKETCH, "more", "wide"])
                done += len(s.size)

    sets = written(texts.mapInArrow(summarise, SETS), "shingle_sets")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("least")
    classes = written(sets.where("n_shingles > 0").groupBy("h1", "h2", "n_shingles").agg(least, *[F.max(c).alias(c) for c in (*SKETCH, "more")]), "shingle_classes")
    common = _common_shingles(texts, words, sample / max(1, sets.count()))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_tables()
        seen = np.zeros(0, np.uint64)  # copies within a task emit once
        for b in batches:
            for data, bounds in chunks(b["text"]):
                s = Shingles(data, bounds, words)
                h1 = s.total(mix(s.value ^ _SALTS[0]))
                fresh = np.zeros(len(h1), bool)
                fresh[np.unique(h1, return_index=True)[1]] = True
                fresh &= ~np.isin(h1, seen) & (s.size >= BANDS[1])
                seen = np.concatenate([seen, h1[fresh]])
                at = np.minimum(np.searchsorted(common, s.value), max(len(common) - 1, 0))
                often = common[at] == s.value if len(common) else np.zeros(len(s.value), bool)
                band = np.searchsorted(BANDS, s.size, "right") - 1
                for up in (0, 1):  # a set also meets larger ones of the next band
                    chosen = fresh if not up else fresh & (s.size * 5 >= BANDS[band + 1] * 4)
                    number = np.cumsum(chosen) - 1
                    mine = chosen[s.doc]
                    text, key = segment_keys(s.value[mine], number[s.doc[mine]], s.size[chosen], band[chosen] + up, often[mine])
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(h1[chosen][text].view(np.int64))], ["key", "h"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From rows in order of key: the sets with the key of an earlier, different one, and that key's first set."""
        last_key, last_h, last_first = None, None, None
        for b in batches:
            key, h = b["key"].to_numpy(), b["h"].to_numpy()
            if not len(key):
                continue
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            new[0] = key[0] != last_key
            start = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            first = np.where(start >= 0, h[start], last_first if last_first is not None else 0)
            again = np.ones(len(key), bool)
            again[1:] = h[1:] != h[:-1]
            again[0] = h[0] != last_h
            out = ~new & again & (h != first)
            last_key, last_h, last_first = key[-1], h[-1], first[-1]
            yield pa.RecordBatch.from_arrays([pa.array(x[out]) for x in (h, first)], ["h", "first"])

    keys = texts.mapInArrow(emit, "key long, h long").repartition("key").sortWithinPartitions("key", "h")
    met = written(keys.mapInArrow(meet, "h long, first long"), "shingle_meetings")

    own = classes.select(F.col("h1").alias("node"), F.col("n_shingles").alias("size"), *SKETCH, "more")
    spelled = classes.select(F.col("h1").alias("node"), "least.doc_id")
    # First each set with the one that it meets most often.
    nearest = met.groupBy("h", "first").count().groupBy("h").agg(F.max_by("first", F.struct("count", "first")).alias("first"))
    parts = connected_components(compared(texts, sets, spelled, plausible(nearest.select(F.col("h").alias("a"), F.col("first").alias("b")), own).select("a", "b"), words))
    # Similar sets share most of their keys.  So keys with the same first set count as one, or each would bring the same pairs.
    members = met.select(F.col("first").alias("key"), F.col("h").alias("node")).union(met.select(F.col("first").alias("key"), F.col("first").alias("node")))
    members = written(members.distinct(), "shingle_members")
    # Then, where a key joins different components, one pair of texts for each that it joins with its smallest.
    mixed = written(_mixed(members, parts), "shingle_members")
    hub = mixed.groupBy("key").agg(F.min(F.struct("part", "node")).alias("hub"))
    toward = mixed.join(hub, "key").where("part != hub.part").select(F.col("node").alias("a"), F.col("hub.node").alias("b"), "part", F.col("hub.part").alias("low")).distinct()
    toward = plausible(toward, own).groupBy("part", "low").agg(F.min(F.struct("apart", "a", "b")).alias("pair"))
    tried = written(toward.select(*_ordered("pair.a", "pair.b")), "text_pairs")
    parts = joined_components(parts, compared(texts, sets, spelled, tried, words))
    # At last whatever could still join two components: their closest pair, and more of them while they stay apart.
    most, more = 1, True
    while more:
        mixed = written(_mixed(mixed.select("key", "node"), parts), "shingle_members")
        across = _across(mixed.join(own, "node")).join(tried, ["a", "b"], "left_anti")
        closest = F.row_number().over(Window.partitionBy("low", "high").orderBy("apart", "a", "b"))
        ranked = written(across.withColumn("place", closest).where(F.col("place") <= most + 1), "text_pairs")
        more = not ranked.where(F.col("place") > most).isEmpty()
        pairs = ranked.where(F.col("place") <= most).select("a", "b")
        found = compared(texts, sets, spelled, pairs, words)
        if not found.isEmpty():
            parts = joined_components(parts, found)
        tried, most = tried.union(pairs), most * 900

    linked = classes.select("h1", "h2", "n_shingles", F.col("least").alias("own")).join(parts, F.col("h1") == F.col("node"), "left")
    names = written(linked.where("component is not null").groupBy("component").agg(F.min("own").alias("least")), "component_names")
    named = linked.join(names, "component", "left").select("h1", "h2", "n_shingles", F.coalesce("least", "own").alias("least"))
    return sets.drop(*SKETCH, "more", "wide").join(named, ["h1", "h2", "n_shingles"], "left").select("doc_id", "row", "n_shingles", "least")


def _mixed(members: DataFrame, parts: DataFrame) -> DataFrame:
    """``members`` (``key``, ``node``) with their component ``part``, for keys that more than one component has."""
    placed = written(members.join(parts, "node", "left").select("key", "node", F.coalesce("component", "node").alias("part")), "shingle_parts")
    several = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("key")
    return placed.join(several, "key")


def _ordered(a: str, b: str) -> list[Column]:
    """The same columns ``a`` and ``b`` whichever way round a pair is given."""
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _across(members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that share a key, may be similar and are in different components, ``low`` and ``high``."""
    sides = [members.select("key", *[F.col(c).alias(f"{c}_{side}") for c in members.columns if c != "key"]) for side in "ab"]
    pairs = sides[0].join(sides[1], (sides[0]["key"] == sides[1]["key"]) & F.expr("part_a < part_b") & _can_be_similar())
    return pairs.select(*_ordered("node_a", "node_b"), F.col("part_a").alias("low"), F.col("part_b").alias("high"), _flipped().alias("apart")).distinct()


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: the row with the smallest ``doc_id`` of each group of similar texts stays.

    Different texts may share a ``doc_id``, and rows may have none.  Of rows that
    repeat both id and text, one stays.  Texts without words are in no group.
    """
    groups = written(_grouped(docs).select("doc_id", "row", "n_shingles", F.col("least.row").alias("stays")), "text_groups")
    key = "row"
    while key.lower() in {c.lower() for c in docs.columns}:
        key += "_"
    kept = docs.withColumn(key, _row()).join(small(groups.where("row != stays").select(F.col("row").alias(key)).distinct()), key, "left_anti")
    repeated = groups.where("n_shingles > 0 or doc_id is not null").groupBy(F.col("row").alias(key)).count().where("count > 1")
    repeated = small(repeated.select(key))
    single = kept.join(repeated, key, "left_anti")
    return single.unionByName(kept.join(repeated, key, "left_semi").dropDuplicates([key])).select(docs.columns)


def _common_shingles(texts: DataFrame, words: int, share: float, least: int = 4) -> np.ndarray:
    """Shingles of at least ``least`` different texts in a hash sample of the corpus."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for data, bounds in chunks(b["text"]):
                yield pa.RecordBatch.from_arrays([pa.array(Shingles(data, bounds, words).value.view(np.int64))], ["shingle"])

    h = F.xxhash64("text")
    chosen = texts.where(F.pmod(h, F.lit(1_000_003)) < share * 1_000_003).select("text").dropDuplicates()
    often = chosen.mapInArrow(spell, "shingle long").groupBy("shingle").count().where(F.col("count") >= least)
    return np.sort(often.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _flipped() -> Column:
    """In how many bits the sketches of sides a and b differ."""
    return sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH), F.lit(0))


def _can_be_similar() -> Column:
    """Whether the sizes and sketches of sides a and b differ by no more than similar sets of their sizes can."""
    most = F.col("size_a") + F.col("size_b")
    flipped = F.aggregate(F.zip_with("more_a", "more_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return (F.abs(F.col("size_a") - F.col("size_b")) * 9 <= most) & (_flipped() * 9 <= most) & F.coalesce(flipped * 9 <= most, F.lit(True))


def plausible(pairs: DataFrame, own: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) that their sizes and sketches don't rule out, and how many bits are ``apart``."""
    columns = pairs.columns
    for side in ("a", "b"):
        pairs = pairs.join(own.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in own.columns if c != "node"]), side)
    return pairs.where(_can_be_similar()).select(*columns, _flipped().alias("apart"))


def _close(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` that their wide sketches don't rule out."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            good = []
            for x, y, sizes in zip(b["wide_a"].to_pylist(), b["wide_b"].to_pylist(), b["sizes"].to_pylist()):
                if x and y:
                    x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
                    y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
                    good.append(int(np.bitwise_count(x ^ y).sum()) * 9 <= sizes)
                else:
                    good.append(True)
            yield b.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    wanted = small(pairs.select(F.col("a").alias("h1")).union(pairs.select("b")).distinct())
    sets = written(sets.join(wanted, "h1", "left_semi").select("h1", "n_shingles", "wide").dropDuplicates(["h1"]), "wide_sketches")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("h1").alias(side), F.col("wide").alias(f"wide_{side}"), F.col("n_shingles").alias(f"size_{side}")), side)
    return pairs.withColumn("sizes", F.col("size_a") + F.col("size_b")).mapInArrow(keep, "a long, b long")


def compared(texts: DataFrame, summaries: DataFrame, spelled: DataFrame, pairs: DataFrame, words: int, percent: int = 80) -> DataFrame:
    """Those of ``pairs`` (set hashes ``a``, ``b``) whose whole shingle sets are similar enough.

    ``spelled`` has a ``doc_id`` for each set (``node``), under which a text with it is found.
    """
    pairs = written(_close(written(pairs.distinct(), "text_pairs"), summaries), "text_pairs")
    wanted = small(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())
    # Null finds the texts without id, and those of id -1 as well, which the set's hash then rules out.
    known = F.coalesce("doc_id", F.lit(-1)).alias("id")
    ids = small(spelled.join(wanted, "node", "left_semi").select(known).distinct())

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for data, bounds in chunks(b["text"]):
                s = Shingles(data, bounds, words)
                ends, raw = np.cumsum(s.size), s.value.tobytes()
                sets = [raw[8 * (e - n) : 8 * e] for e, n in zip(ends.tolist(), s.size.tolist())]
                node = s.total(mix(s.value ^ _SALTS[0])).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(sets, pa.binary())], ["node", "shingles"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            good = []
            for x, y in zip(b["x"], b["y"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(bool(_similar(both, len(x), len(y), percent)))
            yield b.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    once = texts.select(known, "text").join(ids, "id", "left_semi").select("text")
    sets = written(once.mapInArrow(spell, "node long, shingles binary").join(wanted, "node", "left_semi"), "shingle_lists")
    repeated = small(sets.groupBy("node").count().where("count > 1").select("node"))
    sets = sets.join(repeated, "node", "left_anti").union(sets.join(repeated, "node", "left_semi").dropDuplicates(["node"]))
    x, y = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return written(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(keep, "a long, b long"), "text_links")


def small(ids: DataFrame, most: int = 4_000_000) -> DataFrame:
    """``ids`` (one long column), sent to all tasks if there are at most ``most``; else the join shuffles them."""
    ids = written(ids, "ids")
    return F.broadcast(ids) if ids.count() <= most else ids
