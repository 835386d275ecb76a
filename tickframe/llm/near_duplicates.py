"""Near duplicates among documents, found with circulant MinHash.

A document is the set of its five-word shingles. Two random permutations serve
for all signature coordinates: the first scatters the shingles over the circle
of 32-bit numbers, the second one, shifted by one place more for each further
coordinate, ranks them; a coordinate is the smallest rank in the set. Documents
that agree in all coordinates of some band become candidates, and the full sets
of shingles decide.

How a large group stays cheap: exact copies of a set are represented by one
document. A band's bucket contributes a link from each member to its smallest
member, never all pairs. The components of these links are then searched with
the full sets, each in blocks of bounded size, for a spanning forest of the
true links. That yields the same components as all pairs would.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components
from tickframe.llm.words import Ragged, WordHasher, mix64, shingles, small_slices
from tickframe.operators.joins import bounded_broadcast
from tickframe.session import cut_lineage

SHINGLE_WORDS = 5

# Signature coordinates, and the most of them in one band.
COORDINATES, BAND_ROWS = 180, 6

# Chance that a pair just at the limit agrees in no band.
MISSED = 1e-6

# Shingles of one block of a candidate group; a task compares two blocks.
BLOCK_SHINGLES = 500_000

_BAND = np.random.default_rng(11).integers(1, 1 << 63, BAND_ROWS, np.uint64) | np.uint64(1)


def band_rows(percent: int) -> int:
    """The most coordinates per band with which pairs of ``percent`` similarity are still found: 6 for 85, 5 for 80."""
    return next((n for n in range(BAND_ROWS, 1, -1) if (1 - (percent / 100) ** n) ** (COORDINATES // n) <= MISSED), 1)


def distinct_shingles(hasher: WordHasher, texts: pa.Array) -> Ragged:
    """The sorted set of shingle hashes of every text."""
    values, offsets = shingles(hasher.words(texts), SHINGLE_WORDS)
    sets = [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return Ragged(np.concatenate([*sets, values[:0]]), np.cumsum([0, *map(len, sets)]))


def signature(shingle_set: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` circulant MinHash coordinates of a non-empty set."""
    first = (shingle_set * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    lowest = np.full(size, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(first), 1024):
        ranks = first[at : at + 1024] + shifts
        ranks *= np.uint32(0x85EBCA6B)
        ranks ^= ranks >> np.uint32(15)
        ranks *= np.uint32(0xC2B2AE35)
        ranks ^= ranks >> np.uint32(16)
        np.minimum(lowest, ranks.min(axis=1), out=lowest)
    return lowest


def _sketch(rows: int):
    """Size, identity and band hashes of every document's set, with ``rows`` coordinates per band."""
    n_bands = COORDINATES // rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in small_slices(batch, "text"):
                values, offsets = distinct_shingles(hasher, part.column("text"))
                sizes, filled = np.diff(offsets), np.flatnonzero(np.diff(offsets))
                key = np.zeros((len(sizes), 2), np.uint64)
                bands = np.zeros((len(sizes), n_bands), np.uint64)
                if len(filled):
                    for k, salt in enumerate((0x5851F42D4C957F2D, 0x14057B7EF767814F)):
                        key[filled, k] = np.add.reduceat(mix64(values ^ np.uint64(salt)), offsets[filled])
                    signatures = np.stack([signature(values[offsets[i] : offsets[i + 1]], n_bands * rows) for i in filled])
                    joint = (signatures.reshape(-1, n_bands, rows).astype(np.uint64) * _BAND[:rows]).sum(axis=2, dtype=np.uint64)
                    bands[filled] = mix64(joint + np.arange(n_bands, dtype=np.uint64))
                ends = np.arange(len(sizes) + 1, dtype=np.int32) * n_bands
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(key[:, 0].view(np.int64)),
                        pa.array(key[:, 1].view(np.int64)),
                        pa.ListArray.from_arrays(ends, bands.view(np.int64).ravel()),
                    ],
                    ["doc_id", "n_shingles", "key", "key2", "bands"],
                )

    return run


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by the bytes of its sorted shingle hashes."""
    hasher = WordHasher()
    for batch in batches:
        for part in small_slices(batch, "text"):
            values, offsets = distinct_shingles(hasher, part.column("text"))
            sets = pa.array([values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())
            yield part.drop_columns(["text"]).append_column("shingles", sets)


def forest(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one it is connected with by links of at least ``percent`` similarity.

    Grows one component after another. A set is compared with those not yet
    reached, all at once, so a large group of alike sets takes few comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    own = [tokens[e - n : e] for e, n in zip(ends, sizes, strict=True)]
    marked = np.zeros(int(tokens.max()) + 1, bool)
    root = np.arange(len(sets))
    rest = np.arange(len(sets))
    while len(rest):
        seed, rest = rest[0], rest[1:]
        edge = [seed]
        tokens = np.concatenate([own[i] for i in rest]) if len(rest) else tokens[:0]
        while edge and len(rest):
            at = edge.pop()
            marked[own[at]] = True
            starts = np.cumsum(sizes[rest]) - sizes[rest]
            shared = np.add.reduceat(marked[tokens], starts, dtype=np.int64)
            marked[own[at]] = False
            linked = 100 * shared >= percent * (sizes[at] + sizes[rest] - shared)
            if linked.any():
                root[rest[linked]] = seed
                edge.extend(rest[linked])
                tokens, rest = tokens[np.repeat(~linked, sizes[rest])], rest[~linked]
    return root


def _links(percent: int):
    """Stream groups of candidates, each sorted together, and give the links of a spanning forest."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch[["component", "pair", "doc_id", "shingles"]].itertuples(index=False))
        for _, group in groupby(rows, key=lambda r: r[:2]):
            ids, sets = zip(*((r.doc_id, np.frombuffer(r.shingles, np.uint64)) for r in group), strict=True)
            root = forest(list(sets), percent)
            far = np.flatnonzero(root != np.arange(len(root)))
            if len(far):
                ids = np.array(ids)
                yield pd.DataFrame({"a": ids[far], "b": ids[root[far]]})

    return run


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """The group of near duplicates of every document, one row per row of ``documents``.

    Documents are linked when the Jaccard similarity of their shingle sets is at
    least ``percent`` / 100. Returns ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable over links, itself included) and ``kept``
    (true for that document alone). Words are runs of non-white-space with A-Z
    in lower case; a text of one to four words is one shingle. A null text, or
    one without words, is linked with nothing. ``doc_id`` must be an integer;
    rows that repeat one must repeat the text, and rows without one are left out.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    schema = "doc_id long, n_shingles long, key long, key2 long, bands array<long>"
    sketches = cut_lineage(documents.mapInArrow(_sketch(band_rows(percent)), schema))
    filled = sketches.where("n_shingles > 0")
    copies = cut_lineage(filled.groupBy("key", "key2", "n_shingles").agg(F.min("doc_id").alias("first")))

    first = filled.join(copies.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    in_band = first.select("doc_id", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = connected_components(in_band.join(shared, "band").select("doc_id", "leader"))

    sized = first.select("doc_id", "n_shingles").join(candidates.withColumnRenamed("node", "doc_id"), "doc_id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = cut_lineage(sized.join(blocks, "component").select("doc_id", "component", "blocks", block.alias("block")))
    sets = documents.join(bounded_broadcast(dealt), "doc_id").mapInArrow(
        _full_sets, "doc_id long, component long, blocks int, block int, shingles binary"
    )
    # Every two blocks of a component meet in one task; a component of one block is one task.
    partner = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    )
    pair = F.greatest("block", "partner") * F.col("blocks") + F.least("block", "partner")
    met = sets.withColumn("partner", F.explode(partner)).select("component", pair.alias("pair"), "doc_id", "shingles")
    links = (
        met.repartition("component", "pair")
        .sortWithinPartitions("component", "pair", "doc_id")
        .mapInPandas(_links(percent), "a long, b long")
    )
    groups = connected_components(links).withColumnRenamed("node", "first")

    return (
        sketches.join(copies, ["key", "key2", "n_shingles"], "left")
        .join(groups, "first", "left")
        .withColumn("component_id", F.coalesce("component", "first", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )
