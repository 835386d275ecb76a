"""Vectors as short codes: each part of a vector by the nearest entry of a small codebook.

The codebooks come from rounds of k-means in whole numbers, so every run and
every partitioning gives the same ones. A part keeps a short list of its closest
entries with a lower bound of the distance to each, in rising order, and one
more bound for all entries that are not listed. When the entries move, the
bounds loosen by as much, and most parts are still provably nearest to their
entry. The others are decided by exact distances, first among the listed entries
and only if need be among all. After every round the lists become as long as the
parts made use of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import cut_lineage

PARTS, ENTRIES, ROUNDS = 8, 16, 6

# A component becomes the whole number below so many times its value.
SCALE = 4096

# Components from here on would overflow the sums of squares.
TOO_LARGE = 32_768.0

# Factor by which computed distances are widened against rounding.
SLACK = 1e-6

# Share of the parts whose use of the lists decides their next length.
SERVED = 0.99


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances; ``entries`` are the same for all parts or listed for each."""
    return ((parts[:, None, :] - entries) ** 2).sum(axis=2)


def _below(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(float)) * (1 - SLACK)


def _above(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(float)) * (1 + SLACK)


class NearestEntries:
    """The closest codebook entries of many equally long vector parts.

    ``near[:, 0]`` is each part's nearest entry and ``bounds[:, 0]`` is at least
    the distance to it. The other bounds are at most the distances to the other
    listed entries and, in the last column, to all entries not listed.
    """

    def __init__(self, parts: np.ndarray, entries: np.ndarray, listed: int) -> None:
        self.parts, self.entries = parts, entries
        self.near = np.zeros((len(parts), listed), np.uint8)
        self.bounds = np.zeros((len(parts), listed + 1))
        self._search(np.arange(len(parts)))

    @classmethod
    def moved(cls, parts: np.ndarray, before: np.ndarray, entries: np.ndarray, near: np.ndarray, bounds: np.ndarray, listed: int) -> tuple[NearestEntries, np.ndarray]:
        """The state after the entries moved, and how many parts had 0, 1, ... further entries within reach."""
        self = cls.__new__(cls)
        self.parts, self.entries = parts, entries
        shifts = _above(((entries - before) ** 2).sum(axis=1))
        bounds = bounds.astype(float)
        bounds[:, 0] = (bounds[:, 0] + shifts[near[:, 0]]) * (1 + SLACK)
        bounds[:, 1:-1] = (bounds[:, 1:-1] - shifts[near[:, 1:]]) * (1 - SLACK)
        bounds[:, -1] = (bounds[:, -1] - shifts.max(initial=0)) * (1 - SLACK)
        self.near, self.bounds = _resized(near, np.maximum(bounds, 0), listed)

        unsure = np.flatnonzero(self.bounds[:, 0] >= self.bounds[:, 1:].min(axis=1))
        own = squared_distances(parts[unsure], entries[self.near[unsure, :1]])[:, 0]
        self.bounds[unsure, 0] = _above(own)
        within = (self.bounds[unsure, :1] >= self.bounds[unsure, 1:]).sum(axis=1)
        reached = np.bincount(within, minlength=len(entries) + 1)
        reached[0] += len(parts) - len(unsure)
        unsure = unsure[within > 0]

        ids = self.near[unsure]
        exact = squared_distances(parts[unsure], entries[ids])
        order = np.lexsort((ids, exact), axis=1)
        ids, exact = np.take_along_axis(ids, order, axis=1), np.take_along_axis(exact, order, axis=1)
        self.near[unsure], self.bounds[unsure, 1:-1], self.bounds[unsure, 0] = ids, _below(exact[:, 1:]), _above(exact[:, 0])
        self._search(unsure[self.bounds[unsure, 0] >= self.bounds[unsure, -1]])
        return self, reached

    def _search(self, rows: np.ndarray) -> None:
        """Decide the given parts by their distances to all entries; ties go to the first one."""
        exact = squared_distances(self.parts[rows], self.entries)
        order = np.argsort(exact, axis=1, kind="stable")
        exact, listed = np.take_along_axis(exact, order, axis=1), self.near.shape[1]
        self.near[rows] = order[:, :listed]
        self.bounds[rows, 0], self.bounds[rows, 1:listed] = _above(exact[:, 0]), _below(exact[:, 1:listed])
        self.bounds[rows, listed] = _below(exact[:, listed]) if listed < exact.shape[1] else np.inf


def _resized(near: np.ndarray, bounds: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray]:
    """Lists of another length: dropped entries fall under the last bound, new places repeat the last entry."""
    now = near.shape[1]
    if listed < now:
        return near[:, :listed].copy(), np.column_stack([bounds[:, :listed], bounds[:, listed:].min(axis=1)])
    more = [bounds[:, -2:-1] if now > 1 else np.zeros((len(bounds), 1))] * (listed - now)
    return np.column_stack([near, *[near[:, -1:]] * (listed - now)]), np.column_stack([bounds[:, :-1], *more, bounds[:, -1:]])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch: all keys, and all vectors as one array of whole numbers."""
    for batch in batches:
        if n := len(batch):
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            vectors = np.floor(flat * SCALE).astype(np.int32)
            one = pa.array([0, n], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(one, batch.column("key")), pa.array([vectors.tobytes()])],
                ["keys", "vectors"],
            )


def _assign(entries: np.ndarray, before: np.ndarray | None, listed: list[int]):
    """Find the nearest entries of every block and sum up the parts of each entry.

    ``entries`` is indexed by part, entry and component. ``sums`` holds per part
    and entry the number of parts and then the sum of each component.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                vectors = np.frombuffer(row.column("vectors")[0].as_buffer(), np.int32).reshape(-1, PARTS, entries.shape[2]).astype(np.int64)
                lists, bounds, sums, reached = [], [], [], []
                if before is not None:
                    # The lists of all parts stand next to each other, and so do their bounds.
                    lengths = np.frombuffer(row.column("listed")[0].as_buffer(), np.int32)
                    ends = np.cumsum(lengths)
                    old = np.frombuffer(row.column("near")[0].as_buffer(), np.uint8).reshape(len(vectors), -1)
                    old_bounds = np.frombuffer(row.column("bounds")[0].as_buffer(), np.float32).reshape(len(vectors), -1)
                for p in range(PARTS):
                    parts = vectors[:, p]
                    if before is None:
                        state, used = NearestEntries(parts, entries[p], listed[p]), np.zeros(entries.shape[1] + 1, np.int64)
                    else:
                        a, b = ends[p] - lengths[p], ends[p]
                        state, used = NearestEntries.moved(parts, before[p], entries[p], old[:, a:b], old_bounds[:, a + p : b + p + 1], listed[p])
                    total = np.zeros((entries.shape[1], 1 + parts.shape[1]), np.int64)
                    np.add.at(total, state.near[:, 0], np.column_stack([np.ones(len(parts), np.int64), parts]))
                    lists.append(state.near)
                    bounds.append(state.bounds)
                    sums.append(total.ravel())
                    reached.append(used)
                made = [np.column_stack(lists), np.column_stack(bounds).astype(np.float32), np.concatenate(sums), np.concatenate(reached)]
                yield pa.RecordBatch.from_arrays(
                    [
                        row.column("keys"),
                        row.column("vectors"),
                        pa.array([np.array(listed, np.int32).tobytes()]),
                        pa.array([made[0].tobytes()]),
                        pa.array([made[1].tobytes()]),
                        pa.array([made[2]], pa.list_(pa.int64())),
                        pa.array([made[3]], pa.list_(pa.int64())),
                    ],
                    ["keys", "vectors", "listed", "near", "bounds", "sums", "reached"],
                )

    return run


def _coded(entries: np.ndarray):
    """A code and an exact error for every vector of the assigned blocks."""
    digits = np.array([f"{i:02x}" for i in range(256)], "S2")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                vectors = np.frombuffer(row.column("vectors")[0].as_buffer(), np.int32).reshape(-1, PARTS, entries.shape[2]).astype(np.int64)
                starts = np.cumsum([0, *np.frombuffer(row.column("listed")[0].as_buffer(), np.int32)])[:PARTS]
                codes = np.frombuffer(row.column("near")[0].as_buffer(), np.uint8).reshape(len(vectors), -1)[:, starts]
                error = ((vectors - entries[np.arange(PARTS), codes]) ** 2).sum(axis=(1, 2))
                text = np.ascontiguousarray(digits[codes]).view(f"S{2 * PARTS}").ravel().astype(str)
                yield pa.RecordBatch.from_arrays([row.column("keys").flatten(), pa.array(text, pa.string()), pa.array(error)], ["key", "code", "error"])

    return run


def _totals(blocks: DataFrame, column: str) -> np.ndarray:
    """The sum of an array column over all blocks, place by place."""
    places = blocks.select(F.posexplode(column).alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
    rows = sorted(places.collect())
    return np.array([r.n for r in rows], np.int64)


def _next_length(reached: np.ndarray, listed: int, entries: int) -> int:
    """A list long enough for nearly all parts; one place more than now if the last bound was often not enough."""
    served = np.cumsum(reached) >= SERVED * reached.sum()
    return int(min(max(2, 1 + np.argmax(served)), listed + 1, entries))


def compress_vectors(vectors: DataFrame, vector: str = "embedding", also: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to.

    A vector's components become whole numbers, ``floor(4096 * x)``, and are cut
    into eight parts of equal length. Each part position has a codebook of
    sixteen entries, at first the parts of the vectors with the smallest
    ``vec_id``. Six times all parts go to the nearest entry (the first one of
    equally near ones), and every entry with parts moves to their mean, rounded
    down. The first result has ``vec_id``, the columns named in ``also``,
    ``code`` (two hex digits per part) and ``error``, the squared distance
    between a vector and the entries of its code. The second is an array by
    part, entry and component.

    Left out are rows without ``vec_id``; null vectors; vectors with null or
    non-finite components or ones of 32,768 and more in size; and vectors whose
    length is not that of most others (the shortest of equally frequent ones) or
    no multiple of eight. Repeated rows count and return as often as they occur.
    With fewer than sixteen vectors, the codebooks have fewer entries. Without
    any, both results are empty.

    The blocks of vectors stay where they were read; only sums per entry
    reach the driver. Each round is stored on the executors' disks and follows
    from the one before partition by partition, so what a lost executor held is
    computed again.
    """
    spark = vectors.sparkSession
    key = F.struct("vec_id", *also).alias("key")
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < TOO_LARGE))
    usable = vectors.where("vec_id is not null").select(key, F.col(vector).cast("array<double>").alias("vector")).where(sound)
    lengths = usable.groupBy(F.size("vector").alias("width")).count().where(f"width > 0 and width % {PARTS} = 0")
    width = (lengths.orderBy(F.desc("count"), "width").first() or [0])[0]
    usable = usable.where(F.size("vector") == width)
    keys = usable.schema["key"].dataType.simpleString()
    coded = f"key {keys}, code string, error bigint"
    first = usable.orderBy("key.vec_id", "vector").limit(ENTRIES).collect()
    if not first:
        return spark.createDataFrame([], coded).select("key.*", "code", "error"), np.zeros((PARTS, 0, 0), np.int64)

    start = np.floor(np.array([r.vector for r in first]) * SCALE).astype(np.int64)
    entries = start.reshape(len(first), PARTS, -1).transpose(1, 0, 2).copy()
    schema = f"keys array<{keys}>, vectors binary, listed binary, near binary, bounds binary, sums array<bigint>, reached array<bigint>"
    blocks = usable.mapInArrow(_pack, f"keys array<{keys}>, vectors binary")
    listed, before = [min(len(first), max(2, ENTRIES // 4))] * PARTS, None
    for _ in range(ROUNDS):
        assigned = blocks.mapInArrow(_assign(entries, before, listed), schema).persist(StorageLevel.DISK_ONLY)
        sums = _totals(assigned, "sums").reshape(*entries.shape[:2], -1)
        if before is not None:
            reached = _totals(assigned, "reached").reshape(PARTS, -1)
            listed = [_next_length(r, n, len(first)) for r, n in zip(reached, listed, strict=True)]
            blocks.unpersist()
        count = sums[:, :, :1]
        blocks, before = assigned, entries
        entries = np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), entries)
    codes = cut_lineage(blocks.mapInArrow(_assign(entries, before, listed), schema).mapInArrow(_coded(entries), coded).select("key.*", "code", "error"))
    blocks.unpersist()
    return codes, entries
