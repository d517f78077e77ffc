"""Tokens of each section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the whole text has.  So
the whole text is encoded once, the tokens' byte spans are laid over the
sections' spans, and a token that crosses a boundary belongs to the section
that holds most of its bytes, or to the earlier one of equals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmeter.llm.tokens import encoder
from portmeter.llm.words import chunks, word_spans

COUNTS = "doc_id long, section int, start long, end long, n_tokens long, n_crossing long"


def sections(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and start of each section: a sentence with the white space after it.

    A sentence ends with a word that ends in a full stop, question or
    exclamation mark, or with its line.  An empty text has one empty section.
    """
    start, end = word_spans(data, bounds)
    lines = np.concatenate([[0], np.cumsum(data == ord("\n"))])
    closed = np.isin(data[end[:-1] - 1], list(b".?!")) | (lines[start[1:]] > lines[end[:-1]])
    inner = start[1:][closed]
    text = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, inner, "right") - 1])
    first = start[np.minimum(np.searchsorted(start, bounds[:-1]), max(len(start) - 1, 0))] if len(start) else bounds[:-1]
    again = np.isin(inner, first)  # a text's first word opens no second section
    order = np.lexsort((inner_start := np.concatenate([bounds[:-1], inner]), text))
    keep = ~np.concatenate([np.zeros(len(bounds) - 1, bool), again])[order]
    return text[order][keep], inner_start[order][keep]


def owners(start: np.ndarray, end: np.ndarray, token_start: np.ndarray, token_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The section that holds most of each token's bytes, the earlier of equals, and whether the token crosses a bound."""
    first, last = (np.searchsorted(start, x, "right") - 1 for x in (token_start, token_end - 1))
    owner, most = first.copy(), np.minimum(end[first], token_end) - token_start
    for k in range(1, int((last - first).max(initial=0)) + 1):
        reach = np.flatnonzero(first + k <= last)
        s = first[reach] + k
        held = np.minimum(end[s], token_end[reach]) - start[s]
        better = held > most[reach]
        owner[reach[better]], most[reach[better]] = s[better], held[better]
    return owner, last > first


def section_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``COUNTS`` rows for every sentence of every ``text``: its UTF-8 byte span, its tokens, and how many of them cross its bounds.

    ``tokenizer`` must be a byte-level file, whose tokens cover each text's
    bytes exactly.  The counts of a document's sections add up to its tokens.  A
    null or empty text has one empty section.  Repeated rows give repeated
    sections; other columns are ignored.
    """

    def attribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = encoder(tokenizer)
        for b in batches:
            done = 0
            for data, bounds in chunks(b["text"]):
                n = len(bounds) - 1
                size = e.weight[e.encode(b["text"].slice(done, n))[0]]
                text, start = sections(data, bounds)
                end = np.append(start[1:], bounds[-1])
                token_end = np.cumsum(size)
                owner, crossing = owners(start, end, token_end - size, token_end)
                number = np.arange(len(text)) - np.searchsorted(text, text)
                counts = np.bincount(owner, minlength=len(text)), np.bincount(owner[crossing], minlength=len(text))
                columns = [number.astype(np.int32), start - bounds[text], end - bounds[text], *counts]
                ids = b["doc_id"].slice(done, n).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", "section", "start", "end", "n_tokens", "n_crossing"])
                done += n

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(attribute, COUNTS)
