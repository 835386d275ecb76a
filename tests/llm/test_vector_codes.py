"""Vector codes against plain k-means in whole numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tickframe.llm.vector_codes import ENTRIES, PARTS, ROUNDS, NearestEntries, compress_vectors, squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows):
    """Codes, errors and codebooks when every part is compared with every entry in each round."""
    vectors = np.floor(np.array([r[1] for r in sorted(rows)]) * 4096).astype(np.int64).reshape(len(rows), PARTS, -1)
    entries = vectors[:ENTRIES].copy()
    for _ in range(ROUNDS):
        nearest = np.stack([squared_distances(vectors[:, p], entries[:, p]).argmin(axis=1) for p in range(PARTS)], axis=1)
        for p in range(PARTS):
            for k in range(len(entries)):
                own = vectors[nearest[:, p] == k, p]
                if len(own):
                    entries[k, p] = own.sum(axis=0) // len(own)
    squares = np.stack([squared_distances(vectors[:, p], entries[:, p]) for p in range(PARTS)], axis=1)
    codes = ["".join(f"{i:02x}" for i in row) for row in squares.argmin(axis=2)]
    return codes, squares.min(axis=2).sum(axis=1).tolist(), entries.transpose(1, 0, 2)


def test_codes_equal_plain_k_means_with_ties_and_copies(spark):
    rng = np.random.default_rng(2)
    grid = rng.integers(-3, 4, (600, 16)) / 8  # few values, so that many distances are equal
    rows = [(i, [float(x) for x in grid[i % 500]], None if i % 3 else i % 7) for i in range(600)]
    odd = [(900, None, 1), (901, [None] * 16, 1), (902, [float("nan")] * 16, 1), (903, [float("inf")] * 16, 1), (904, [1.0] * 7, 1), (905, [], 1), (None, [0.5] * 16, 1)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5).withColumn("code", F.lit("x"))
    found, entries = compress_vectors(table, also=("label",))
    codes, errors, expected = plain_codes(rows)
    assert [tuple(r) for r in found.orderBy("vec_id").collect()] == [(i, r[2], c, e) for i, (r, c, e) in enumerate(zip(rows, codes, errors, strict=True))]
    assert (entries == expected).all()


def test_few_or_no_vectors(spark):
    found, entries = compress_vectors(spark.createDataFrame([(7, [0.25] * 8, 1), (9, [0.5] * 8, 1)], SCHEMA))
    assert sorted(map(tuple, found.collect())) == [(7, "00" * 8, 0), (9, "01" * 8, 0)]
    assert entries.shape == (8, 2, 1)
    found, entries = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["vec_id", "code", "error"] and found.count() == 0 and entries.size == 0


def test_bounds_hold_while_entries_move_and_lists_change_length():
    rng = np.random.default_rng(4)
    parts, entries = rng.integers(-2000, 2000, (3000, 4)), rng.integers(-2000, 2000, (16, 4))
    state = NearestEntries(parts, entries, 4)
    for listed in (4, 2, 3, 6, 5):
        moved = entries + rng.integers(-90, 90, entries.shape)
        state, reached = NearestEntries.moved(parts, entries, moved, state.near, state.bounds, listed)
        entries, exact = moved, squared_distances(parts, moved)
        assert (state.near[:, 0] == exact.argmin(axis=1)).all() and reached.sum() == len(parts)
        distances = np.sqrt(exact)
        rows = np.arange(len(parts))[:, None]
        assert (state.bounds[:, 0] >= distances.min(axis=1)).all()
        assert (state.bounds[:, 1:-1] <= distances[rows, state.near[:, 1:]]).all()
        distances[rows, state.near] = np.inf
        assert (state.bounds[:, -1] <= distances.min(axis=1)).all()
