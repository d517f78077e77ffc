"""Allow and block rules for page addresses, matched all at once.

Each rule becomes two glob patterns over host and path, one for the host itself
and one for its subdomains.  All patterns are laid end to end in a row of 64-bit
masks, one bit per pattern character.  A Shift-And automaton then moves every
pattern on by one character with a few bit operations, for a whole batch of
addresses at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmeter.llm.words import text_bytes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str  # allow or block
    prefix: str  # a host and the start of a path, such as example.org/en/


class GlobMasks:
    """Bit masks of glob patterns that must match an address from its start.

    ``*`` stands for any characters but a slash; a pattern may be followed by anything.
    """

    def __init__(self, patterns: list[bytes]):
        # A pattern's bits: one before its first letter, then one per letter.
        size = sum(len(p) - p.count(b"*") + 1 for p in patterns)
        self.words = -(-size // 64) or 1
        self.letter = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        self.final = []
        bit = 0

        def put(row: np.ndarray, at: int) -> None:
            row[at // 64] |= np.uint64(1) << np.uint64(at % 64)

        for p in patterns:
            put(self.start, bit)
            for k, c in enumerate(p):
                if c == ord("*"):
                    for other in range(256):
                        if other != ord("/"):
                            put(self.stay[other], bit)
                else:
                    bit += 1
                    put(self.letter[c], bit)
            self.final.append(bit)
            bit += 1

    def matches(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For every text (rows) and pattern, whether the text starts with it."""
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        state = np.tile(self.start, (len(sizes), 1))
        ended = np.zeros_like(state)
        final = np.zeros(self.words, np.uint64)
        for at in self.final:
            final[at // 64] |= np.uint64(1) << np.uint64(at % 64)
        begin = bounds[:-1][order]
        for k in range(int(sizes.max(initial=0))):
            n = int(np.searchsorted(-sizes[order], -k, "left"))  # texts longer than k
            now = state[:n]
            if not now.any():
                break
            c = data[begin[:n] + k]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.letter[c]) | (now & self.stay[c])
            ended[:n] |= state[:n] & final
        out = np.zeros((len(sizes), len(self.final)), bool)
        for i, at in enumerate(self.final):
            out[order, i] = (ended[:, at // 64] >> np.uint64(at % 64)) & np.uint64(1) > 0
        return out


def judge(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    The host runs from the first ``://`` to a slash, question mark or hash, in
    lower case; the path goes on to a question mark or hash.  A null url, or one
    without ``://``, has neither.  A rule fits its host and all subdomains where
    the path starts with the rule's path.  The longest fitting rule decides,
    the earlier of equally long ones; with none, ``rule`` is null and
    ``verdict`` is ``default``.  Columns of these names are replaced.
    """
    ranked = sorted(rules, key=lambda r: -len(r.prefix))
    masks = GlobMasks([start + r.prefix.encode() for r in ranked for start in (b"", b"*.")])

    @F.pandas_udf("int")
    def first_fit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for b in batches:
            fits = masks.matches(*text_bytes(pa.array(b, pa.large_string()))).reshape(len(b), -1, 2).any(axis=2)
            yield pd.Series(np.where(fits.any(axis=1), fits.argmax(axis=1) + 1, 0))

    part = "(?s)^.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce("url", F.lit(""))
    out = pages.withColumns({"host": F.translate(F.regexp_extract(address, part, 1), UPPER, LOWER), "path": F.regexp_extract(address, part, 2)})
    out = out.withColumn("_fit", first_fit(F.concat("host", "path")) if ranked else F.lit(0))
    names, verdicts = F.array(*[F.lit(r.prefix) for r in ranked]), F.array(*[F.lit(v) for v in (default, *(r.verdict for r in ranked))])
    rule = F.get(names.cast("array<string>"), F.col("_fit") - 1)
    return out.withColumns({"rule": rule, "verdict": F.get(verdicts, F.col("_fit"))}).drop("_fit")
