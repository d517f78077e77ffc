"""Token ids of whole texts by a public tokenizer file.

Both supported kinds of byte-pair tokenizers never merge across the white
space before a word, so each distinct word is tokenised once per worker and
its ids are reused.  Texts in which that does not hold (white space outside
ASCII, or text that looks like a special token) are encoded whole.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from portmeter.llm.words import CHUNK_BYTES, WordTable, chunks, spaced_spans, word_spans, worker_table

WHOLE = r"<\||[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes batches of texts as the tokenizer would encode each whole text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keeps_space = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.spans = spaced_spans if self.keeps_space else word_spans
        self.table = WordTable(self._encode_words, np.int32)
        # Tokens tell where a word ends in a row of words: by their bytes, or by the mark of a word's last token.
        vocab = self.tokenizer.get_vocab()
        self.weight = np.zeros(max(vocab.values()) + 1, np.int64)
        for token, i in vocab.items():
            self.weight[i] = len(token) if self.keeps_space else token.endswith("</w>")

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _weight_of(self, word: str) -> int:
        """What the weights of the word's tokens add up to; 0 where it can't be told or the word must stand alone."""
        if self.keeps_space:
            return len(word.encode()) if word[0] in " \n" and word[-1] not in " \t\n\v\f\r" else 0
        return 1 if word.isalpha() else 2 if word[-1] in ",." and word[:-1].isalpha() else 0

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, and how many each has; most words go through the tokenizer in one long row."""
        words = [w.decode() for w in words]
        weights = np.fromiter(map(self._weight_of, words), np.int64, len(words))
        row = np.flatnonzero(weights)
        ids, cuts = np.zeros(0, np.int32), np.zeros(0, np.int64)
        if len(row):
            ids = self._encode([("" if self.keeps_space else " ").join([words[i] for i in row.tolist()])])[0]
            ends = np.cumsum(self.weight[ids])
            if ends[-1] == weights.sum():
                cuts = np.searchsorted(ends, np.cumsum(weights[row])) + 1
            else:  # a word that the tokenizer's normaliser takes apart: encode each by itself
                ids, row, weights = ids[:0], row[:0], np.zeros_like(weights)
        alone = np.flatnonzero(weights == 0)
        parts = self._encode([words[i] for i in alone.tolist()])
        sizes = np.zeros(len(words), np.int64)
        sizes[row], sizes[alone] = np.diff(cuts, prepend=0), list(map(len, parts))
        out = np.zeros(int(sizes.sum()), np.int32)
        joined = np.repeat(weights > 0, sizes)
        out[joined] = ids
        out[~joined] = np.concatenate([np.zeros(0, np.int32), *parts])
        return out, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = np.flatnonzero(pc.match_substring_regex(texts, WHOLE).to_numpy(zero_copy_only=False))
        ids, counts = [], []
        for data, bounds in chunks(texts, CHUNK_BYTES):
            starts, ends = self.spans(data, bounds)
            found, sizes = self.table.rows(data, starts, ends)
            before = np.concatenate([[0], np.cumsum(sizes)])
            ids.append(found)
            counts.append(np.diff(before[np.searchsorted(starts, bounds)]))
        ids = np.concatenate([np.zeros(0, np.int32), *ids])
        counts = np.concatenate([np.zeros(0, np.int64), *counts])
        if len(whole):
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in whole.tolist():
                parts[i] = self._encode([texts[i].as_py()])[0]
                counts[i] = len(parts[i])
            ids = np.concatenate(parts)
        return ids, counts


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return worker_table(path, lambda: TextEncoder(path))


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after those of each text."""
    return np.insert(ids, np.cumsum(counts), end_id).astype(np.int32, copy=False), counts + 1
