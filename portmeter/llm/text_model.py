"""Log probability of texts under a context-tree-weighted byte model and a word model.

The byte model predicts each byte of a word, bit by bit, from up to five bytes
before it.  Every context keeps Krichevsky-Trofimov estimates of its bits, and
context-tree weighting mixes the contexts of all depths by how well each coded
what training text showed.  Each language has a tree of its own, and a text's
probability is the mixture over the languages, so its language needn't be
known.  The word model gives a token's smoothed frequency.

Statistics cover all training text and every context in it.  The commonest
words and grams (a byte with those before it) form tables of bounded size that
every task holds.  All others get their counts and scores by a join.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmeter.llm.storage import written
from portmeter.llm.words import WordTable, chunks, hashes, word_spans, worker_table

DEPTH = 5
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[ord("A") : ord("Z") + 1] += 32
SPACE, END = 0x20, 0x00
WORD, GRAM, TEXT = 0, 1, 2
#: A text's end comes in place of a word's first byte.
END_GRAM = SPACE << 8 | END
#: A gram's language stands above its bytes.
LANGUAGE_AT = 8 * (DEPTH + 1)
#: Every task holds all contexts of at most so many bytes.  Longer ones are dealt out.
SHORT = 1
GRAMS_PER_TASK = 50_000


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the words and the space after each: the byte with those before it in its word, as one number."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    data = LOWERED[np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)] if words else np.zeros(0, np.uint8)
    place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys = data[1:].astype(np.uint64) if words else np.zeros(0, np.uint64)
    for back in range(1, DEPTH + 1):
        reach = place >= back - 1
        at = np.flatnonzero(reach)
        keys[at] |= data[at + 1 - back].astype(np.uint64) << np.uint64(8 * back)
    return keys, sizes


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, in order, and the sum of the counts of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series after a shift by 8."""
    shift = sum(np.log(x + k) for k in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def bit_node(keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For bit ``k`` of each gram's last byte, 0 being the first: the node that codes it, and the bit.

    A node's number holds the language, the byte's earlier bits and the context, nearest byte first.
    Without its last byte it is the node with one byte less of context.
    """
    byte = keys & np.uint64(0xFF)
    start = (keys >> np.uint64(LANGUAGE_AT)) << np.uint64(8) | np.uint64(1 << k) | byte >> np.uint64(8 - k)
    context = keys.byteswap() >> np.uint64(16) & np.uint64((1 << 8 * DEPTH) - 1)
    return start << np.uint64(8 * DEPTH) | context, (byte >> np.uint64(7 - k)) & np.uint64(1)


def weighted(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray | None, depths: int) -> tuple[list, tuple]:
    """Weigh nodes against those below them, for ``depths`` depths from the longest contexts upwards.

    ``nodes`` are sorted; ``split`` is the log probability with which longer contexts code what each saw,
    None if there are none.  Returns for each depth, shortest contexts first, the nodes, their
    estimates and weights; then the nodes above with the same figures as the arguments.
    """
    levels = []
    for _ in range(depths):
        coded = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)
        weight = np.ones(len(nodes))
        if split is not None:
            alone, coded = coded, np.logaddexp(coded, split) - np.log(2)
            weight = np.exp(alone - np.log(2) - coded)
        levels.append((nodes, (ones + 0.5) / (zeros + ones + 1), weight))
        up = nodes >> np.uint64(8)
        first = np.flatnonzero(np.append(True, up[1:] != up[:-1])[: len(up)])
        nodes = up[first]
        zeros, ones, split = (np.add.reduceat(x, first) if len(first) else x for x in (zeros, ones, coded))
    return levels[::-1], (nodes, zeros, ones, split)


class ContextTree:
    """Probability of a 1 at every bit node, mixed over the node's contexts of all depths."""

    def __init__(self, levels: list, above: ContextTree | None = None):
        """``levels`` are those of :func:`weighted`; ``above`` holds the shorter contexts."""
        self.above, self.levels = above, []
        self.depth, self.mixed = (above.depth, above.mixed) if above else (-1, None)
        for nodes, p, weight in levels:
            fixed, rest = 0.0, 1.0
            if self.mixed:
                at = np.searchsorted(self.mixed[0], nodes >> np.uint64(8))
                fixed, rest = self.mixed[1][at], self.mixed[2][at]
            self.levels.append((nodes, fixed + rest * p))
            self.mixed = nodes, fixed + rest * weight * p, rest * (1 - weight)
            self.depth += 1

    def ones(self, nodes: np.ndarray) -> np.ndarray:
        """Probability of a 1 at each node, or at the nearest one above that training text reached."""
        p, left = np.full(len(nodes), 0.5), np.arange(len(nodes))
        for up, (known, ones) in enumerate(reversed(self.levels), DEPTH - self.depth):
            if len(known) and len(left):
                at, hit = places(known, nodes[left] >> np.uint64(8 * up))
                p[left[hit]] = ones[at[hit]]
                left = left[~hit]
        if self.above:
            p[left] = self.above.ones(nodes[left])
        return p

    def log10_bit(self, keys: np.ndarray, k: int) -> np.ndarray:
        """Log probability, to base 10, of bit ``k`` of the last byte of each gram after what is before it."""
        nodes, bits = bit_node(keys, k)
        p = self.ones(nodes)
        return np.log10(np.where(bits == 1, p, 1 - p))

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Log probability, to base 10, of the last byte of each gram after the bytes before it."""
        return sum(self.log10_bit(keys, k) for k in range(8))


def places(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number is in the sorted ``known`` ones, and whether it is there."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def long_contexts(keys: np.ndarray, counts: np.ndarray, k: int) -> tuple[list, tuple]:
    """:func:`weighted` for bit ``k`` of distinct grams, from the longest contexts to those of ``SHORT + 1`` bytes."""
    nodes, bits = bit_node(keys, k)
    distinct, where = np.unique(nodes, return_inverse=True)
    both, ones = np.bincount(where, counts, len(distinct)), np.bincount(where, counts * bits, len(distinct))
    return weighted(distinct, both - ones, ones, None, DEPTH - SHORT)


class TextModel:
    """What training text showed: totals, counts of all words and grams (a table), and the parts that tasks hold in memory."""

    def __init__(self, docs: DataFrame, most_words: int = 200_000, most_grams: int = 600_000, most_languages: int = 8):
        """Learn from every whole ``text`` of ``docs``; null counts as empty.

        ``lang`` only groups the training texts; beyond ``most_languages``, the
        rarer ones and null share a tree.  Tasks hold the figures of the commonest words and
        grams, at most ``most_words`` and ``most_grams``; these limits change no score.
        """
        self.name = uuid.uuid4().hex
        common = docs.where("lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages - 1).collect()
        language = F.lit(len(common))
        for i, row in enumerate(common):
            language = F.when(F.col("lang") == row["lang"], i).otherwise(language)
        docs = docs.select("text", language.alias("language"))
        self.counts = written(
            docs.mapInArrow(_count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")), "text_counts"
        )
        of_words = self.counts.where(F.col("kind") == WORD).agg(F.sum("n"), F.count("*")).first()
        texts = self.counts.where(F.col("kind") == TEXT).agg(F.sum("n")).first()[0] or 0
        self.tokens = (of_words[0] or 0) + texts
        self.distinct = of_words[1] + (texts > 0)
        self.texts = texts
        self.often = max(1, -(-self.tokens // most_words))
        often = self.counts.where((F.col("kind") == WORD) & (F.col("n") >= self.often)).select("key", "n").toArrow().sort_by("key")
        keys = often["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.words, self.word_counts = keys[order], often["n"].to_numpy()[order]

        self.grams = self.counts.where(F.col("kind") == GRAM).select("key", "n")
        gram = F.col("key").bitwiseAND((1 << LANGUAGE_AT) - 1).alias("key")
        ends = self.grams.where(gram == END_GRAM).toArrow().sort_by("key")
        self.languages = ends["key"].to_numpy().view(np.uint64) >> np.uint64(LANGUAGE_AT)
        self.shares = np.log10(ends["n"].to_numpy() / max(texts, 1))
        if not len(ends):
            self.languages, self.shares = np.zeros(1, np.uint64), np.zeros(1)
        self.tasks = 1 + self.grams.count() // GRAMS_PER_TASK
        short = self._by_context(self.grams).mapInArrow(_short_contexts, "node long, zeros double, ones double, split double")
        short = short.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "split")]).toArrow().sort_by("node")
        nodes, *figures = (short[c].to_numpy() for c in short.column_names)
        #: Contexts of at most SHORT bytes, which all longer ones continue.
        self.tree = ContextTree(weighted(nodes.view(np.uint64), *figures, SHORT + 1)[0])

        together = self.grams.groupBy(gram).agg(F.sum("n").alias("n"))
        # The least power of two that leaves no more grams than the tasks may hold.
        sizes = dict(together.groupBy(F.floor(F.log2("n")).cast("int")).count().collect())
        least = next((k for k in range(63) if sum(c for size, c in sizes.items() if size >= k) <= most_grams), 63)
        held = self.gram_scores(together.where((F.col("n") >= 1 << least) | (F.col("key") == END_GRAM)).select("key")).toArrow().sort_by("key")
        self.held = held["key"].to_numpy().view(np.uint64)
        self.held_scores = np.stack([held[c].to_numpy() for c in self.score_columns], axis=1)

    @property
    def score_columns(self) -> list[str]:
        return [f"score_{x}" for x in self.languages.tolist()]

    def _by_context(self, grams: DataFrame) -> DataFrame:
        """Grams dealt out by the two bytes before the last, so that a task has all longer contexts that end in them."""
        return grams.repartition(self.tasks, F.shiftright("key", 8).bitwiseAND(0xFFFF))

    def gram_scores(self, grams: DataFrame) -> DataFrame:
        """The log10 probability of every distinct gram (``key``, without language) in each language's tree."""
        short, languages, names = self.tree, self.languages << np.uint64(LANGUAGE_AT), self.score_columns

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, counts = _gathered(batches)
            learned, wanted = counts > 0, keys[counts == 0]
            scores = np.zeros((len(languages), len(wanted)))
            if not len(wanted):
                return
            for k in range(8):
                tree = ContextTree(long_contexts(keys[learned], counts[learned], k)[0], short)
                for own, x in zip(scores, languages):
                    own += tree.log10_bit(wanted | x, k)
            yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), *map(pa.array, scores)], ["key", *names])

        both = self.grams.unionByName(grams.select("key", F.lit(0).cast("long").alias("n")))
        return self._by_context(both).mapInArrow(look, "key long, " + ", ".join(f"{c} double" for c in names))

    def score(self, docs: DataFrame, carried: list[str]) -> DataFrame:
        """For each row, its ``carried`` columns, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

        Tokens are lower-cased words and one end per text.  ``base_score`` sums
        the log10 of smoothed token frequencies; ``score`` is the byte model's
        log10 probability of the text.  Null texts are empty; repeated rows are kept.
        """
        name, known_words, known_counts, held, held_scores = self.name, self.words, self.word_counts, self.held, self.held_scores
        smoothing = self.tokens + self.distinct + 1
        end_base, end_known = np.log10((self.texts + 1) / smoothing), int(self.texts > 0)
        at, is_held = places(held, np.array([END_GRAM], np.uint64))
        end_score = self.shares + (held_scores[at[0]] if is_held[0] else self.tree.log10(np.uint64(END_GRAM) | self.languages << np.uint64(LANGUAGE_AT)))
        names = self.score_columns
        sums = ["n_tokens", "n_known", "base_score", *names]

        def make(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            """Each word's score in every language from the grams at hand, and how many of its grams are not."""
            keys, sizes = grams(words)
            at, hit = places(held, keys)
            scores = np.zeros((len(keys), len(names) + 1))
            scores[hit, :-1] = held_scores[at[hit]]
            scores[:, -1] = ~hit
            return np.add.reduceat(scores, np.cumsum(sizes) - sizes).ravel(), np.full(len(words), len(names) + 1)

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = worker_table(name, lambda: WordTable(make, np.float32))
            for b in batches:
                rows, done = b["row"].to_numpy(), 0
                for data, bounds in chunks(b["text"]):
                    starts, ends = word_spans(data, bounds)
                    keys = hashes(data, starts, ends, lower=True)
                    own = rows[done : done + len(bounds) - 1]
                    done += len(own)
                    n = np.diff(np.searchsorted(starts, bounds))
                    at, often = places(known_words, keys)
                    doc = np.repeat(np.arange(len(own)), n)
                    base = np.bincount(doc[often], np.log10((known_counts[at[often]] + 1) / smoothing), len(own)) + end_base
                    scores = table.rows(data, starts, ends, keys)[0].reshape(-1, len(names) + 1)
                    each = [np.bincount(doc, x, len(own)) + end for x, end in zip(scores.T, end_score)]
                    known = np.bincount(doc[often], minlength=len(own)) + end_known
                    text = pa.StructArray.from_arrays([pa.array(x) for x in (n + 1, known, base, *each)], sums)
                    rare = np.flatnonzero(~often)
                    partly = np.flatnonzero(scores[:, -1])
                    raw = data.tobytes() if len(partly) else b""
                    others, sizes = grams([raw[i:j] for i, j in zip(starts[partly].tolist(), ends[partly].tolist())])
                    other = ~places(held, others)[1]
                    found = [
                        (TEXT, own, np.zeros(len(own), np.int64)),
                        (WORD, own[doc[rare]], keys[rare].view(np.int64)),
                        (GRAM, own[doc[np.repeat(partly, sizes)[other]]], others[other].view(np.int64)),
                    ]
                    kind = np.repeat(np.array([k for k, *_ in found], np.int32), [len(r) for _, r, _ in found])
                    text = pa.concat_arrays([text, pa.nulls(len(kind) - len(own), text.type)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(kind), *[pa.array(np.concatenate(x)) for x in list(zip(*found))[1:]], text], ["kind", "row", "key", "text"]
                    )

        numbered = docs.withColumn("row", F.monotonically_increasing_id())
        fields = ", ".join(f"{c}: {'long' if c.startswith('n_') else 'double'}" for c in sums)
        # Read for the texts, the rarer words and the rarer grams.
        found = written(numbered.select("row", "text").mapInArrow(look, f"kind int, row long, key long, text struct<{fields}>"), "text_parts")
        of_kind = {kind: found.where(F.col("kind") == kind) for kind in (TEXT, WORD, GRAM)}
        rare = self.counts.where((F.col("kind") == WORD) & (F.col("n") < self.often)).select("key", "n")
        seen = F.coalesce("n", F.lit(0))
        words = of_kind[WORD].select("row", "key").join(rare, "key", "left")
        words = words.select("row", (seen > 0).cast("long").alias("n_known"), F.log10((seen + 1) / F.lit(float(smoothing))).alias("base_score"))
        others = of_kind[GRAM].select("row", "key")
        others = others.join(self.gram_scores(others.select("key").distinct()), "key").select("row", *names)
        parts = of_kind[TEXT].select("row", "text.*").unionByName(words, allowMissingColumns=True).unionByName(others, allowMissingColumns=True)
        summed_up = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in sums])
        top = F.array_max(F.array(*names))
        score = top + F.log10(sum((F.pow(F.lit(10.0), F.col(c) - top) for c in names), F.lit(0.0)))
        return numbered.select("row", *carried).join(summed_up, "row").select(
            *carried, "n_tokens", "n_known", F.lit(self.tokens).cast("long").alias("train_tokens"), "base_score", score.alias("score")
        )


def _gathered(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of all grams of a task."""
    parts = [(b["key"].to_numpy().view(np.uint64), b["n"].to_numpy()) for b in batches]
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _short_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task's grams add to the nodes with ``SHORT`` bytes of context."""
    keys, counts = _gathered(batches)
    for k in range(8):
        nodes, *figures = long_contexts(keys, counts, k)[1]
        yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), *[pa.array(x, pa.float64()) for x in figures]], ["node", "zeros", "ones", "split"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of word hashes, of grams and of texts, for each batch and language."""
    for b in batches:
        language = b["language"].to_numpy()
        for own in np.unique(language).tolist():
            texts = b["text"].filter(pa.array(language == own))
            found, spelled = [], {}
            for data, bounds in chunks(texts):
                starts, ends = word_spans(data, bounds)
                keys, first, counts = np.unique(hashes(data, starts, ends, lower=True), return_index=True, return_counts=True)
                found.append((keys, counts))
                raw = data.tobytes()
                spelled.update(zip(keys.tolist(), [raw[i:j] for i, j in zip(starts[first].tolist(), ends[first].tolist())]))
            words, n = summed(*map(np.concatenate, zip(*found)))
            parts = [(np.array([END_GRAM], np.uint64), np.array([len(texts)]))]
            for at in range(0, len(words), 20_000):  # blocks that fit the processor's cache
                keys, sizes = grams([spelled[k] for k in words[at : at + 20_000].tolist()])
                parts.append(summed(keys, np.repeat(n[at : at + 20_000], sizes)))
            keys, times = summed(*map(np.concatenate, zip(*parts)))
            keys |= np.uint64(own << LANGUAGE_AT)
            for kind, k, c in ((WORD, words, n), (GRAM, keys, times), (TEXT, np.zeros(1, np.uint64), np.array([len(texts)]))):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(k), kind, np.int32)), pa.array(k.view(np.int64)), pa.array(c, pa.int64())], ["kind", "key", "n"])
