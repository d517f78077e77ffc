"""Vectorised splitting and hashing of words in batches of texts.

Most jobs here look at every word of every text.  Doing that word by word in
Python is slow, so a batch is viewed as one array of UTF-8 bytes: words are
found by comparing neighbouring bytes, and each word gets a 64-bit polynomial
hash from one running sum.  Costly per-word work (tokenising, scoring) is then
done once per distinct word.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
LOWERED_CODES = BYTE_CODES.copy()
LOWERED_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n-1 of the base (``up``) or of its inverse (``down``), modulo 2^64."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2)), BASE if kind == "up" else INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of ``texts`` and the n+1 bounds of the texts in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def _runs(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last
        first = last


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and bounds of runs of whole texts, each run about ``size`` bytes unless one text is longer."""
    data, bounds = text_bytes(texts)
    for first, last in _runs(bounds, size):
        yield data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]


def short_batches(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``, so that what is made of a batch stays small."""
    for b in batches:
        for first, last in _runs(text_bytes(b["text"])[1], size):
            yield b.slice(first, last - first)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never reaches over the bound of a text."""
    space = SPACE[data]
    full = bounds[:-1][np.diff(bounds) > 0]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[full] = True
    after[full[1:] - 1] = True
    return np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1


def spaced_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that cover each text: a word with the white space before it, or white space at the text's end."""
    cut = np.zeros(len(data) + 1, bool)
    cut[word_spans(data, bounds)[1]] = True
    cut[bounds] = True
    cuts = np.flatnonzero(cut)
    return cuts[:-1], cuts[1:]


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span; with ``lower``, A-Z count as a-z."""
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWERED_CODES if lower else BYTE_CODES)[data] * _power("up", len(data)), out=running[1:])
    return mix((running[ends] - running[starts]) * _power("down", len(data) + 1)[starts])


class WordTable:
    """Rows of numbers for distinct words, computed once per worker and word.

    ``make`` turns a list of new words (bytes) into their numbers, one after
    another, and how many each word has.  Words are found by their hashes in a sorted array, which takes a tenth of
    a dict's memory and gives it back when freed.  The table starts afresh beyond ``most`` words or ``most_bytes``;
    that never changes a result.
    """

    def __init__(self, make: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], dtype, most: int = 1_000_000, most_bytes: int = 64 << 20):
        self.make, self.dtype, self.most, self.most_bytes = make, dtype, most, most_bytes
        self._clear()

    def _clear(self) -> None:
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.sizes, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, self.dtype)

    def rows(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The words' numbers one after another, and how many each word has; ``keys``: their hashes, if at hand."""
        if len(self.at) > self.most or self.pool.nbytes > self.most_bytes:
            self._clear()
        distinct, first, where = np.unique(hashes(data, starts, ends) if keys is None else keys, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, distinct)
        near = np.minimum(place, max(len(self.keys) - 1, 0))
        is_known = self.keys[near] == distinct if len(self.keys) else np.zeros(len(distinct), bool)
        known = np.zeros(len(distinct), np.int64)
        known[is_known] = self.at[near[is_known]]
        if len(new := np.flatnonzero(~is_known)):
            raw = data.tobytes()
            made, sizes = self.make([raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            known[new] = np.arange(len(self.at), len(self.at) + len(new))
            self.keys, self.at = np.insert(self.keys, place[new], distinct[new]), np.insert(self.at, place[new], known[new])
            self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.pool = np.concatenate([self.pool, made.astype(self.dtype, copy=False)])
        row = known[where]
        sizes = self.sizes[row]
        out = np.repeat(self.starts[row] - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
        return self.pool[out], sizes


_worker_tables: dict[str, object] = {}


def worker_table[T](name: str, build: Callable[[], T]) -> T:
    """The table called ``name``, kept by this worker until it needs another, so that later tasks can use it."""
    if name not in _worker_tables:
        drop_tables()
        _worker_tables[name] = build()
    return _worker_tables[name]


def drop_tables() -> None:
    """Free what this worker keeps, before work that needs none of it, and give unused memory back to the system."""
    _worker_tables.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc keeps freed memory until asked
        trim(0)
