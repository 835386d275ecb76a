"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

Texts are handled as the UTF-8 bytes that Arrow already holds, so no Python
string is made per word. A word is a run of bytes other than the six ASCII
white-space characters, with A-Z read as a-z. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes hashed at once. The work arrays take about thirty times as much.
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _byte_codes() -> np.ndarray:
    """A random 64-bit code per byte: 0 for white space, one for both cases of a letter."""
    codes = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, np.uint64)
    codes[65:91] = codes[97:123]
    codes[_SPACE] = 0
    return codes


_CODES = _byte_codes()
_SHINGLE = np.random.default_rng(7).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


class Ragged(NamedTuple):
    """Values of several rows in one array; row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def small_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``size`` bytes (or into single rows)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> Ragged:
    """The UTF-8 bytes of a text column, or those of a binary one; nulls as empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not data.size:
        return Ragged(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
    return Ragged(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])


def powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n + 1, base)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class WordHasher:
    """Hashes the words of text columns; keeps its tables of powers between calls."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def words(self, texts: pa.Array) -> Ragged:
        """One hash per word, grouped by text. Equal words have equal hashes wherever they stand."""
        data, offsets = text_bytes(texts)
        if len(data) > len(self._up):
            self._up, self._down = powers(_BASE, len(data)), powers(_INVERSE, len(data))
        filled = ~_SPACE[data]
        begins = filled.copy()
        begins[1:] &= ~filled[:-1]
        first = offsets[:-1][offsets[:-1] < len(data)]
        begins[first] |= filled[first]
        starts = np.flatnonzero(begins)
        if not len(starts):
            return Ragged(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
        sums = np.add.reduceat(_CODES[data] * self._up[: len(data)], starts)
        return Ragged(mix64(sums * self._down[starts]), np.searchsorted(starts, offsets))


def shingles(words: Ragged, size: int) -> Ragged:
    """Hashes of every ``size`` consecutive words of each row, in order and with repeats.

    A row of fewer words, but not none, gives one hash of its whole sequence.
    """
    values, offsets = words
    counts = np.diff(offsets)
    ends = np.repeat(offsets[1:], counts)
    at = np.arange(len(values))
    sums = np.zeros(len(values), np.uint64)
    for j in range(size):
        here = values[j:] * _SHINGLE[j]
        here[at[j:] >= ends[: len(here)]] = 0
        sums[: len(here)] += here
    whole = at + size <= ends
    whole[offsets[:-1][(counts > 0) & (counts < size)]] = True
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    return Ragged(mix64(sums[whole]), np.concatenate([[0], np.cumsum(made)]))
