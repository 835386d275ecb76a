"""Stretches of a text that repeat one short sequence of words over and over.

A run is a stretch of words in which words ``period`` apart are the same. Each
power of two L has the runs with a period from L up to 2 L - 1. Texts are cut
into blocks of L words, and the squared differences between a block and every
place in the window behind it come from one convolution, computed exactly with a
number-theoretic transform. A sum of zero means that the block occurs again
there. Two blocks in a row that recur at the same distance lie in a repetition
with that period, which word comparisons then extend to both sides.

Every text is handled whole inside the task that reads it, and nothing is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickframe.llm.words import small_slices

# A run repeats its period at least so often and has at least so many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6

# 7 * 2**20 + 1 with a generator of its residues: transforms of up to 2**20 values.
PRIME, GENERATOR, LARGEST = 7_340_033, 3, 1 << 20

# Up to this block length the sums are formed directly.
DIRECT = 4


def residues(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, between -PRIME / 2 and PRIME / 2. Exact for whole numbers below 2**53."""
    return x - PRIME * np.rint(x * (1 / PRIME))


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to every exponent, as residues."""
    table = np.ones(int(exponents.max()) + 1)
    for i in range(1, len(table)):
        table[i] = table[i - 1] * base % PRIME
    return residues(table[exponents])


class Transform:
    """The number-theoretic transform of rows of ``size`` values, a power of two.

    Sizes over 64 go in two steps of smaller ones. Outputs come in an order of
    their own, which ``inverse`` undoes and ``mirror`` refers to.
    """

    def __init__(self, size: int) -> None:
        self.size, root = size, pow(GENERATOR, (PRIME - 1) // size, PRIME)
        self.outer = size if size <= 64 else min(64, size // 64)
        self.rest = size // self.outer
        steps = np.outer(np.arange(self.outer), np.arange(self.outer)) % self.outer
        part = pow(root, self.rest, PRIME)
        self.ahead = _powers(part, steps)
        self.back = residues(_powers(pow(part, -1, PRIME), steps) * pow(self.outer, -1, PRIME))
        if self.rest > 1:
            self.inner = transform(self.rest)
            turns = np.outer(np.arange(self.outer), np.arange(self.rest))
            self.turn, self.unturn = _powers(root, turns), _powers(pow(root, -1, PRIME), turns)
        one = np.zeros((2, size))
        one[0, 1 % size] = one[1, -1] = 1
        places, opposite = self.forward(one)
        order = np.argsort(places)
        self.mirror = order[np.searchsorted(places[order], opposite)]

    def forward(self, x: np.ndarray) -> np.ndarray:
        """The transform of every row; rows of half the size count as padded with zeros."""
        given = x.shape[1] // self.rest
        if self.rest == 1:
            return residues(x @ self.ahead[:given])
        mixed = residues(self.ahead[:, :given] @ x.reshape(len(x), given, self.rest))
        mixed = residues(mixed * self.turn)
        return self.inner.forward(mixed.reshape(-1, self.rest)).reshape(len(x), self.size)

    def inverse(self, x: np.ndarray) -> np.ndarray:
        """Rows from their transforms."""
        if self.rest == 1:
            return residues(x @ self.back)
        mixed = self.inner.inverse(x.reshape(-1, self.rest)).reshape(len(x), self.outer, self.rest)
        return residues(self.back @ residues(mixed * self.unturn)).reshape(len(x), self.size)


@lru_cache(maxsize=32)
def transform(size: int) -> Transform:
    return Transform(size)


def recurrences(codes: np.ndarray, length: int, first: int) -> np.ndarray:
    """Whether block i recurs ``first + k`` words after its start, for k under ``length``.

    ``codes`` has one number per word, and ``first`` is a multiple of ``length``.
    Different words may agree with a chance of one in millions.
    """
    blocks = len(codes) // length
    padded = np.concatenate([codes, np.zeros(first + 2 * length)])
    if length <= DIRECT:
        own = padded[: blocks * length]
        return np.stack([((own - padded[d : d + len(own)]) ** 2).reshape(blocks, length).sum(axis=1) == 0 for d in range(first, first + length)], axis=1)
    turn, behind = transform(2 * length), first // length
    spectra = turn.forward(padded[: (blocks + behind + 1) * length].reshape(-1, length))
    # A block of the second half of a window has its transform turned by half a circle.
    half = np.zeros((1, 2 * length))
    half[0, length] = 1
    windows = spectra[behind : behind + blocks] + turn.forward(half) * spectra[behind + 1 : behind + 1 + blocks]
    products = turn.inverse(residues(spectra[:blocks, turn.mirror] * windows))[:, :length]
    squares = np.concatenate([[0.0], np.cumsum(residues(padded * padded))])
    sums = squares[length:] - squares[:-length]
    there = sums[first : first + blocks * length].reshape(blocks, length)
    return residues(sums[: blocks * length : length, None] + there - 2 * products) == 0


def _stretches(words: np.ndarray, period: int, low: int, high: int, begin: int, end: int) -> Iterator[tuple[int, int]]:
    """Start and length of the runs of ``period`` at ``low`` to ``high``, within the text from ``begin`` to ``end``."""
    step = high - low
    while low > begin:
        start = max(begin, low - step)
        other = np.flatnonzero(words[start:low] != words[start + period : low + period])
        low, step = (start + int(other[-1]) + 1, step) if len(other) else (start, 2 * step)
        if len(other):
            break
    step = high - low
    while high < end - period:
        stop = min(end - period, high + step)
        other = np.flatnonzero(words[high:stop] != words[high + period : stop + period])
        high, step = (high + int(other[0]), step) if len(other) else (stop, 2 * step)
        if len(other):
            break
    breaks = [low - 1, *(low + np.flatnonzero(words[low:high] != words[low + period : high + period])), high]
    for a, b in zip(breaks[:-1], breaks[1:], strict=True):
        length = int(b - a - 1 + period)
        if length >= max(LEAST_WORDS, LEAST_REPEATS * period):
            yield int(a + 1), length


def find_runs(words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in texts that follow each other, longest text first.

    ``words`` has a whole number per word, the same for equal words; text i ends
    before ``ends[i]``.
    """
    sizes = np.diff(ends, prepend=0)
    text_of = np.repeat(np.arange(len(ends)), sizes)
    codes = residues(np.random.default_rng(5).integers(1, PRIME, int(words.max(initial=0)) + 1).astype(float))[words]
    found: list[tuple[int, int, int]] = []
    reach = np.zeros(len(words), np.int64)  # how far the runs with shorter periods go that start here or before
    longest, least = 1, 1
    while sizes.size and sizes[0] >= max(LEAST_WORDS, LEAST_REPEATS * least):
        length = min(longest, LARGEST // 2)
        total = int(ends[np.searchsorted(-sizes, -max(LEAST_WORDS, LEAST_REPEATS * least), "right") - 1])
        new = []
        for first in range(least, 2 * least, length):
            again = recurrences(codes[:total], length, first)
            block, ahead = np.nonzero(again[:-1] & again[1:])
            period, start = ahead + first, block * length
            stop = start + 2 * length + period
            inside = stop <= total
            inside[inside] = text_of[start[inside]] == text_of[stop[inside] - 1]
            inside[inside] = reach[start[inside]] < stop[inside]
            block, period, start = block[inside], period[inside], start[inside]
            order = np.lexsort((block, period))
            block, period, text = block[order], period[order], text_of[start[order]]
            joined = (np.diff(period) == 0) & (np.diff(block) == 1) & (np.diff(text) == 0)
            edges = np.flatnonzero(np.concatenate([[True], ~joined, [True]])) if len(block) else np.zeros(1, int)
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                end = int(ends[text[a]])
                q, low, high = int(period[a]), int(block[a]) * length, (int(block[b - 1]) + 2) * length
                new += [(s, n, q) for s, n in _stretches(words, q, low, high, end - int(sizes[text[a]]), end) if reach[s] < s + n]
        for s, n, _ in new:
            reach[s] = max(reach[s], s + n)
        np.maximum.accumulate(reach, out=reach)
        found += new
        longest, least = 2 * longest, 2 * least
    return found


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column in one array, and the number of each text."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), "")))
    words, counts = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.equal(pc.binary_length(words), 0)
    if pc.any(empty).as_py():
        text = np.repeat(np.arange(len(counts)), counts)[~empty.to_numpy(zero_copy_only=False)]
        words, counts = words.filter(pc.invert(empty)), np.bincount(text, minlength=len(counts))
    return words, counts


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_slices(batch, "text"):
            words, counts = _split(part.column("text"))
            starts = np.cumsum(counts) - counts
            by_size = np.argsort(-counts, kind="stable")
            ends = np.cumsum(counts[by_size])
            numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            moved = np.repeat(starts[by_size] - (ends - counts[by_size]), counts[by_size]) + np.arange(len(numbers))
            keep = np.ones(len(numbers), bool)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in counts]
            for start, length, period in find_runs(numbers[moved], ends):
                at = by_size[np.searchsorted(ends, start, "right")]
                first = int(moved[start])
                runs[at].append((first - int(starts[at]), length, period))
                keep[first + period : first + length] = False
            left = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], np.cumsum(counts)])]
            kept = pa.LargeListArray.from_arrays(pa.array(left, pa.int64()), words.filter(pa.array(keep)))
            flat = [r for of_text in runs for r in sorted(of_text, key=lambda r: (r[0], r[2]))]
            fields = [pa.array([r[k] for r in flat], pa.int64()) for k in range(3)]
            offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                    pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string()),
                ],
                ["doc_id", "runs", "text"],
            )


def collapse_periodic_runs(documents: DataFrame) -> DataFrame:
    """Every periodic run of each document, and its text with one period left of each.

    A run is a stretch of consecutive words in which words ``period`` apart are
    identical and no smaller distance does it. It repeats the period four times
    or more, has at least six words, and no neighbouring word could join it.
    Returns one row per row of ``documents``: ``doc_id``, ``runs`` (``start`` as
    word number from 0, ``length`` and ``period`` in words, by start and then
    period) and ``text``: the words outside all runs and those in the first
    period of every run that holds them, joined by single spaces.

    Words are runs of characters other than the six ASCII white-space ones and
    keep their case. A null or empty text has no runs and becomes the empty text.
    Ids may be null or repeat; every row is treated by itself. Other columns are
    left out.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    return documents.select("doc_id", "text").mapInArrow(_collapse, schema)
