"""Words of a text as 64-bit hashes, computed for the whole text at once.

A word is a longest run of characters other than ASCII white space. The hash
of any stretch of bytes is the difference of two running sums of a polynomial,
divided by the power at the stretch's start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
AS_IS = np.arange(1, 257, dtype=np.uint64)
LOWER = AS_IS.copy()
LOWER[65:91] = AS_IS[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Powers:
    """Powers of the base and of its inverse, extended when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(2 * len(self.up), n + 1)
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)]) for b in (BASE, INVERSE))
        return self.up, self.down


POWERS = Powers()


def scramble(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every start and end."""
    up, down = POWERS.upto(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str, lower: bool = False) -> np.ndarray:
    """Hash of every word of a text in order; ``lower`` folds A-Z to a-z first."""
    raw = np.frombuffer(text.encode(), np.uint8)
    edge = np.flatnonzero(np.diff(np.r_[True, IS_SPACE[raw], True]))
    return stretches((LOWER if lower else AS_IS)[raw], edge[::2], edge[1::2])


def frequent_tokens(docs: DataFrame, tokens_of: Callable[[str | None], np.ndarray], share: float = 0.001,
                    buffer: int = 2_000_000) -> np.ndarray:
    """Tokens found in more than about ``share`` of all documents (text), ascending.

    ``tokens_of`` gives a text's distinct tokens. Tasks count over every
    document and pass on what is frequent among a few thousand of them at a
    time, so at most (mean number of tokens / share) tokens remain, whatever
    the size of the corpus. A token near the limit may be missed: callers use
    the result to spread work, not to decide anything.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: list[np.ndarray] = []

        def frequent_here() -> pa.RecordBatch:
            tokens, n = np.unique(np.concatenate(sets), return_counts=True)
            often = n > max(2, share * len(sets))
            return pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(n[often])], ["token", "n"])

        held = 0
        for batch in batches:
            for text in batch.column(0):
                sets.append(tokens_of(text.as_py()))
                held += len(sets[-1])
                if held > buffer:
                    yield frequent_here()
                    sets, held = [], 0
        if sets:
            yield frequent_here()

    found = docs.select("text").mapInArrow(counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    rows = found.where(F.col("n") > share * docs.count()).select("token").collect()
    return np.sort(np.array([r[0] for r in rows], np.int64).view(np.uint64))


def contains(sorted_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Which of ``tokens`` are in the ascending ``sorted_tokens``."""
    if not len(sorted_tokens):
        return np.zeros(len(tokens), bool)
    return sorted_tokens[np.searchsorted(sorted_tokens[:-1], tokens)] == tokens
