"""Language identification with piece probabilities, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut it into
pieces, which the forward algorithm finds in one pass.  No piece reaches over
white space, so a text's probability is the product of its words', and each
distinct word is scored once per worker.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmeter.llm.storage import written
from portmeter.llm.words import BYTE_CODES, WordTable, chunks, mix, word_spans, worker_table

#: Longer words are scored in blocks of this many bytes; segmentations don't reach over a block's end.
BLOCK = 40
LONGEST_PIECE = 16
#: Probability of a byte that no piece of the vocabulary covers.
FLOOR = 1e-6
UNDETERMINED = "und"


class Lattice:
    """All pieces of a vocabulary that occur in given words, for summing over segmentations."""

    def __init__(self, pieces: list[bytes]):
        self.size = len(pieces)
        self.by_length = []
        for n in range(1, LONGEST_PIECE + 1):
            ids = np.array([i for i, p in enumerate(pieces) if len(p) == n], np.int64)
            keys = np.zeros(len(ids), np.uint64)
            for k in range(n):
                keys = mix(keys + BYTE_CODES[np.array([pieces[i][k] for i in ids], np.int64)])
            order = np.argsort(keys)
            self.by_length.append((keys[order], ids[order]))

    def blocks(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of the words, each after a space, cut into blocks: a row of bytes per block, its length and its word."""
        cut = [(i, b[k : k + BLOCK]) for i, w in enumerate(words) for b in [b" " + w] for k in range(0, len(b), BLOCK)]
        sizes = np.fromiter((len(b) for _, b in cut), np.int64, len(cut))
        data = np.frombuffer(b"".join(b.ljust(BLOCK, b"\0") for _, b in cut), np.uint8).reshape(-1, BLOCK)
        return data, sizes, np.fromiter((i for i, _ in cut), np.int64, len(cut))

    def edges(self, data: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, length, rows, piece ids) of the pieces that occur; an unknown byte has the id ``size``."""
        for start in range(int(sizes.max(initial=0))):
            rows = np.flatnonzero(sizes > start)
            keys = np.zeros(len(rows), np.uint64)
            for n, (known, ids) in enumerate(self.by_length, 1):
                longer = sizes[rows] >= start + n
                rows, keys = rows[longer], keys[longer]
                if not len(rows):
                    break
                keys = mix(keys + BYTE_CODES[data[rows, start + n - 1]])
                at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
                hit = known[at] == keys if len(known) else np.zeros(len(rows), bool)
                if n == 1:
                    yield start, n, rows, np.where(hit, ids[at] if len(ids) else 0, self.size)
                elif hit.any():
                    yield start, n, rows[hit], ids[at[hit]]

    def score(self, words: list[bytes], probs: np.ndarray) -> np.ndarray:
        """Log probability of each word (rows) under each column of ``probs`` (a row per piece, then unknown bytes)."""
        out = np.zeros((len(words), probs.shape[1]))
        data, sizes, word = self.blocks(words)
        for a in range(0, len(data), 20_000):
            d, s = data[a : a + 20_000], sizes[a : a + 20_000]
            ways = np.zeros((BLOCK + 1, len(d), probs.shape[1]))
            ways[0] = 1
            for start, n, rows, ids in self.edges(d, s):
                ways[start + n, rows] += ways[start, rows] * probs[ids]
            np.add.at(out, word[a : a + 20_000], np.log(ways[s, np.arange(len(d))]))
        return out

    def expected(self, words: list[bytes], counts: np.ndarray, probs: np.ndarray) -> np.ndarray:
        """Expected number of times that each piece is used, over all segmentations of words seen ``counts`` times."""
        total = np.zeros(self.size + 1)
        data, sizes, word = self.blocks(words)
        for a in range(0, len(data), 20_000):
            d, s, c = data[a : a + 20_000], sizes[a : a + 20_000], counts[word[a : a + 20_000]]
            before, after = np.zeros((BLOCK + 1, len(d))), np.zeros((BLOCK + 1, len(d)))
            before[0], after[s, np.arange(len(d))] = 1, 1
            edges = list(self.edges(d, s))
            for start, n, rows, ids in edges:
                before[start + n, rows] += before[start, rows] * probs[ids]
            for start, n, rows, ids in reversed(edges):
                after[start, rows] += after[start + n, rows] * probs[ids]
            for start, n, rows, ids in edges:
                share = before[start, rows] * probs[ids] * after[start + n, rows] / after[0, rows]
                total += np.bincount(ids, share * c[rows], self.size + 1)
        return total


def vocabulary(model_file: str) -> list[bytes]:
    """The pieces of a sentencepiece vocabulary, lower-cased, with a space for the mark of a word's start."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_file=model_file)
    kept = (m.id_to_piece(i) for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i)))
    return sorted({p.replace("▁", " ").lower().encode() for p in kept})


class LanguageModel:
    """Log shares of the languages and, per language, the probabilities of the vocabulary's pieces."""

    def __init__(self, pieces: list[bytes], languages: list[str], priors: np.ndarray, probs: np.ndarray):
        self.pieces, self.languages, self.priors, self.probs = pieces, languages, priors, probs
        self.name = uuid.uuid4().hex


def fit(docs: DataFrame, model_file: str, rows_per_language: int = 2000, rounds: int = 4) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of ``docs``.

    Shares of languages come from all rows.  Piece probabilities are fitted by
    expectation maximisation on a sample of about ``rows_per_language`` whole
    texts for each language, chosen by a hash of the text.  The counting steps run as
    Spark jobs; only a number per piece and language reaches the driver.
    """
    rows = docs.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    pieces = vocabulary(model_file)
    lattice_size = len(pieces) + 1
    probs = np.full((lattice_size, len(languages)), 1.0 / lattice_size)
    if languages:
        share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, rows_per_language / sizes[k]))])
        chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003
        word = F.explode(F.split(F.lower("text"), "[\\x20\\x09-\\x0D]+")).alias("word")
        counts = written(rows.where(chosen).select("lang", word).where("word != ''").groupBy("lang", "word").count(), "language_words")
        fitted = uuid.uuid4().hex
        for _ in range(rounds):
            now = probs

            def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                lattice, sums = worker_table(fitted, lambda: Lattice(pieces)), np.zeros((lattice_size, len(languages)))
                for b in batches:
                    lang = np.searchsorted(languages, b["lang"].to_pylist())
                    words, n = [w.encode() for w in b["word"].to_pylist()], b["count"].to_numpy()
                    for k in np.unique(lang).tolist():
                        own = np.flatnonzero(lang == k)
                        sums[:, k] += lattice.expected([words[i] for i in own.tolist()], n[own], now[:, k])
                piece, k = np.nonzero(sums)
                yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(k), pa.array(sums[piece, k])], ["piece", "k", "used"])

            used = counts.mapInArrow(expect, "piece long, k long, used double").groupBy("piece", "k").agg(F.sum("used")).collect()
            probs = np.zeros_like(probs)
            for piece, k, n in used:
                probs[piece, k] = n
            probs = (probs + 0.01) / (probs + 0.01).sum(axis=0)
            probs[-1] = FLOOR
    total = sum(sizes.values())
    return LanguageModel(pieces, languages, np.log([sizes[k] / total for k in languages]), probs)


def _scorer(model: LanguageModel) -> WordTable:
    lattice, width = Lattice(model.pieces), len(model.languages)

    def make(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        scores = lattice.score([w.decode().lower().encode() for w in words], model.probs)
        return scores.ravel(), np.full(len(words), width)

    return WordTable(make, np.float32, most=4_000_000 // max(width, 4))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and its posterior probability ``score``, from each whole ``text`` alone.

    A text that is null, empty or has no letter gets 'und' and 0, as does every
    text when no language was learned.  Columns of these names are replaced;
    all others stay.  Ties go to the first language in order of name.
    """
    names = [f.name for f in docs.schema if f.name.lower() not in ("lang_pred", "score")]
    width = len(model.languages)
    letters = "_has_letter"

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_table(model.name, lambda: _scorer(model))
        for b in batches:
            sums = [np.zeros((0, width))]
            for data, bounds in chunks(b["text"]):
                starts, ends = word_spans(data, bounds)
                scores = table.rows(data, starts, ends)[0].reshape(-1, width)
                running = np.concatenate([np.zeros((1, width)), np.cumsum(scores, axis=0, dtype=np.float64)])
                sums.append(np.diff(running[np.searchsorted(starts, bounds)], axis=0))
            logs = np.concatenate(sums) + model.priors
            best = logs.argmax(axis=1)
            score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            known = b[letters].to_numpy(zero_copy_only=False)
            lang = np.where(known, np.array(model.languages, object)[best], UNDETERMINED)
            yield pa.RecordBatch.from_arrays([*(b[c] for c in names), pa.array(lang, pa.string()), pa.array(np.where(known, score, 0.0))], [*names, "lang_pred", "score"])

    if not width:
        return docs.select(*names, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(names).schema)
    has = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    return docs.select(*names, has.alias(letters)).mapInArrow(classify, f"{fields}, lang_pred string, score double")
