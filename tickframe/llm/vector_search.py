"""Nearest neighbours by inner product with collision-counting hashing.

Vectors are scaled to at most unit length and given one more coordinate that
completes them to it; the largest inner product with a query is then the
smallest distance. Every block of vectors keeps one sorted array per random
projection. A query opens a window around its own projection in each array and
widens all windows step by step; no table is built for a wider step. A vector
that has fallen into enough windows is verified with its exact inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 40

# Vectors and queries of one task.
BLOCK_VECTORS, BLOCK_QUERIES = 10_000, 5_000


class SortedProjections:
    """A block of vectors under random projections, each in sorted order."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 3) -> None:
        self.vectors, self.longest = vectors, longest
        unit = vectors / longest
        rest = np.sqrt(np.maximum(0.0, 1.0 - (unit * unit).sum(axis=1)))
        self.lines = np.random.default_rng(seed).standard_normal((PROJECTIONS, vectors.shape[1] + 1))
        places = self.lines @ np.column_stack([unit, rest]).T
        self.order = np.argsort(places, axis=1, kind="stable")
        # All sorted arrays in one, each lifted above the one before, so that one search serves them all.
        self.lift = np.arange(PROJECTIONS) * 4 * np.abs(places).max(initial=1.0)
        self.places = (np.take_along_axis(places, self.order, axis=1) + self.lift[:, None]).ravel()
        self.rough = vectors.astype(np.float32)

    def search(self, query: np.ndarray, wanted: int, share: float, collisions: float) -> np.ndarray:
        """Positions of the vectors to verify: at least ``wanted`` plus ``share`` of the block.

        A vector qualifies once it lies in the windows of the given part of all
        projections. Windows grow by a quarter of their width until enough do.
        """
        n = len(self.vectors)
        enough = min(n, wanted + int(share * n))
        centre = self.lines[:, :-1] @ (query / np.sqrt(query @ query)) + self.lift
        hits = np.zeros(n, np.int64)
        begin = np.arange(PROJECTIONS) * n
        middle = (np.searchsorted(self.places, centre) - begin).clip(0, n)
        low, high, width = middle, middle, 0.5
        while True:
            below = (np.searchsorted(self.places, centre - width) - begin).clip(0, n)
            above = (np.searchsorted(self.places, centre + width, "right") - begin).clip(0, n)
            reached = [part for order, a, b, c, d in zip(self.order, below, low, high, above, strict=True) for part in (order[a:b], order[c:d])]
            hits += np.bincount(np.concatenate(reached), minlength=n)
            low, high = below, above
            found = np.flatnonzero(hits >= collisions * PROJECTIONS)
            if len(found) >= enough:
                return found
            width *= 1.25

    def best(self, at: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
        """Those of the positions ``at`` that can be among the ``k`` largest inner products."""
        if len(at) <= k:
            return at
        rough = self.rough[at] @ query.astype(np.float32)
        # Single precision is off by less than this for vectors of such lengths.
        error = 1e-5 * np.sqrt(query @ query) * self.longest
        return at[rough >= np.partition(rough, -k)[-k] - error]


def _nearest(k: int, share: float, collisions: float, longest: float):
    def run(queries: pd.DataFrame, base: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(base):
            ids, index = base["vec_id"].to_numpy(), SortedProjections(np.stack(base["vec"].to_numpy()).astype(float), longest)
            for query_id, vector in zip(queries["vec_id"], queries["vec"], strict=True):
                query = np.asarray(vector, float)
                at = index.best(index.search(query, k + 1, share, collisions), query, k + 1)
                score = (index.vectors[at] * query).sum(axis=1)
                at, score = at[ids[at] != query_id], score[ids[at] != query_id]
                best = np.lexsort((ids[at], -score))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"], dtype=float)

    return run


def nearest_vectors(
    vectors: DataFrame, is_query, k: int = 20, share: float = 0.4, collisions: float = 0.6, vector: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, itself excluded.

    ``is_query`` is a condition on the rows of ``vectors``, which hold ``vec_id``
    and equally long arrays. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, the inner product in double precision; ties go to the smaller
    id. Null or zero vectors and those with null or non-finite components take no
    part, nor do vectors whose length is not that of most others. Rows that
    repeat an id count once, with the smallest of their vectors in order of
    components. ``share`` of each block is verified at least; more raises recall.
    """
    whole = F.col(vector).cast("array<double>").alias("vec")
    length = F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x)
    usable = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), whole, is_query.alias("is_query")).withColumn("length", F.sqrt(length))
    usable = usable.where((F.col("length") > 0) & (F.col("length") < float("inf")))
    common = usable.groupBy(F.size("vec").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.where(F.size("vec") == (common["size"] if common else 0))
    usable = usable.groupBy("vec_id").agg(F.min(F.struct("vec", "length")).alias("v"), F.max("is_query").alias("is_query")).select("vec_id", "v.*", "is_query")
    n, n_queries, longest = usable.agg(F.count("*"), F.count_if("is_query"), F.max("length")).first()
    blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1

    def dealt(rows: DataFrame, own: str, of: int, other: str, others: int) -> DataFrame:
        """Deal rows to their own block, once for every block of the other side."""
        own_block = F.pmod(F.xxhash64("vec_id"), F.lit(of)).alias(own)
        return rows.select("vec_id", "vec", own_block, F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other))

    queries = dealt(usable.where("is_query"), "q", query_blocks, "b", blocks).groupBy("q", "b")
    base = dealt(usable, "b", blocks, "q", query_blocks).groupBy("q", "b")
    found = queries.cogroup(base).applyInPandas(_nearest(k, share, collisions, longest or 1.0), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
