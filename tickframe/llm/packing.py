"""Packing tokenized documents into rows of a fixed length.

Each task tokenizes its documents, cuts those longer than a row into full rows
and a rest, and packs the rests by best-fit decreasing: longest first, each into
the fullest row that still holds it. A segment tree over the free space of the
open rows finds that row. Nothing is dropped and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tokenizer import Tokenizer

# Rests that a task packs together; only the last rows of each such set have gaps to speak of.
PACKED_AT_ONCE = 8192

PACKED = (
    "shard int, row int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_starts array<long>"
)


class FreeSpace:
    """Open rows by free space, in a segment tree that counts them per range of spaces."""

    def __init__(self, most: int) -> None:
        self._half = 1 << most.bit_length()
        self._count = [0] * (2 * self._half)
        self._rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, space: int, by: int) -> None:
        node = self._half + space
        while node:
            self._count[node] += by
            node >>= 1

    def put(self, space: int, row: int) -> None:
        """Open ``row`` with ``space`` left."""
        self._rows[space].append(row)
        self._change(space, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the least sufficient space and its row, or None."""
        node = self._half + need
        while not self._count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._half:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        space = node - self._half
        self._change(space, -1)
        return space, self._rows[space].pop()


def best_fit_decreasing(lengths: list[int], room: int) -> list[list[int]]:
    """Deal pieces, given by their lengths, into rows of ``room``; returns the pieces of each row."""
    free, rows = FreeSpace(room), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        space, row = free.take(lengths[piece]) or (room, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        free.put(space - lengths[piece], row)
    return rows


class _Shard:
    """The packed rows of one task."""

    def __init__(self, room: int, tokenizer: Tokenizer) -> None:
        self.room, self.tokenizer, self.made = room, tokenizer, 0

    def rows(self, layout: list[list[tuple[int, int, np.ndarray]]]) -> pa.RecordBatch:
        """Write segments ``(document, start in the document, ids)`` row by row."""
        ids = np.full((len(layout), self.room), self.tokenizer.end, self.tokenizer.dtype)
        positions = np.zeros((len(layout), self.room), "<u4")
        lengths = []
        for k, segments in enumerate(layout):
            ends = np.cumsum([0, *(len(s[2]) for s in segments)])
            for (_, _, piece), a, b in zip(segments, ends[:-1], ends[1:], strict=True):
                ids[k, a:b] = piece
                positions[k, a:b] = np.arange(b - a)
            lengths.append(ends.astype(np.int32))
        first, self.made = self.made, self.made + len(layout)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(layout), TaskContext.get().partitionId(), np.int32)),
                pa.array(np.arange(first, self.made, dtype=np.int32)),
                pa.array([r.tobytes() for r in ids], pa.binary()),
                pa.array([r.tobytes() for r in positions], pa.binary()),
                pa.array(lengths, pa.list_(pa.int32())),
                pa.array([[s[0] for s in row] for row in layout], pa.list_(pa.int64())),
                pa.array([[s[1] for s in row] for row in layout], pa.list_(pa.int64())),
            ],
            ["shard", "row", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_starts"],
        )


def pack_documents(documents: DataFrame, vocabulary_file: str, room: int = 2048) -> DataFrame:
    """Packed token rows of all documents.

    Each output row is one line of a shard's id matrix: ``input_ids`` are
    ``room`` little-endian ids (two bytes each, or four for a vocabulary over
    65,535), ``position_ids`` (four bytes each) start again at 0 with every
    segment, and ``cu_seqlens`` holds the running segment ends from 0. Segment i
    belongs to document ``doc_ids[i]`` and starts at that document's token
    ``doc_starts[i]``. A document ends with the end token, which also fills the
    gap after the last segment. A null or empty text is an end token alone.
    No documents give no rows.
    """
    with open(vocabulary_file, "rb") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(vocabulary.value)
        shard, full, rests = _Shard(room, tokenizer), [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(tokenizer.encode(text.as_py() or ""), tokenizer.dtype.type(tokenizer.end))
                for at in range(0, len(ids), room):
                    piece = (doc_id, at, ids[at : at + room])
                    if len(piece[2]) == room:
                        full.append([piece])
                    else:
                        rests.append(piece)
                if len(full) >= 512:
                    yield shard.rows(full)
                    full = []
                if len(rests) >= PACKED_AT_ONCE:
                    yield from packed(shard, rests)
                    rests = []
        if full:
            yield shard.rows(full)
        yield from packed(shard, rests)

    def packed(shard: _Shard, rests: list[tuple[int, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        layout = [[rests[i] for i in row] for row in best_fit_decreasing([len(r[2]) for r in rests], room)]
        for at in range(0, len(layout), 512):
            yield shard.rows(layout[at : at + 512])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PACKED)


def unpack_documents(packed: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of every document in packed rows.

    A document that was packed several times comes back once. Null texts come
    back empty.
    """
    with open(vocabulary_file, "rb") as file:
        vocabulary = packed.sparkSession.sparkContext.broadcast(file.read())

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dtype = Tokenizer(vocabulary.value).dtype
        for batch in batches:
            found = [
                (doc, start, np.frombuffer(row.input_ids, dtype)[a:b].tobytes())
                for row in batch.itertuples()
                for doc, start, a, b in zip(row.doc_ids, row.doc_starts, row.cu_seqlens[:-1], row.cu_seqlens[1:], strict=True)
            ]
            yield pd.DataFrame(found, columns=["doc_id", "start", "ids"])

    @F.pandas_udf("string")
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = Tokenizer(vocabulary.value)
        for series in parts:
            yield series.map(lambda pieces: tokenizer.decode(np.frombuffer(b"".join(pieces), tokenizer.dtype)[:-1]))

    pieces = packed.mapInPandas(segments, "doc_id long, start long, ids binary").dropDuplicates(["doc_id", "start"])
    ordered = F.array_sort(F.collect_list(F.struct("start", "ids")))["ids"]
    return pieces.groupBy("doc_id").agg(ordered.alias("ids")).select("doc_id", decode("ids").alias("text"))
