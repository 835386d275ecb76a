"""Mixing sources to target shares by balanced sampling (the cube method).

Every document of a source is to be taken ``target / size of the source`` times
on average. Whole repeats are certain; the remaining fraction is a probability.
The cube method turns these probabilities into a choice that keeps two totals of
each source, its documents and its words, where they were: a few undecided
documents at a time move along a direction in which both totals stand still,
until one of them reaches 0 or 1. Only two undecided documents a source remain
for the landing, so a source misses its target by a few documents at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import cut_lineage

# Documents that one task decides at a time.
BLOCK_ROWS = 20_000

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source``, ``docs``, ``source_size`` and ``target`` for every source of ``sizes``.

    Sources in code-point order, null last, take the weights in turn. Together
    the targets are ``share`` times all sizes. No target exceeds ``most`` times
    its source's size; what is cut off goes to the others by weight. With caps
    sorted by cap per weight, the cut sources are a prefix, so running totals
    over one row per source give the result without iteration.
    """
    per_source = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    cap = F.col("source_size") * F.lit(float(most))
    by_level = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    leveled = weighted.withColumn("level", level).withColumn("own", F.when(F.col("level") * F.col("weight") <= cap, F.col("level")))
    reached = F.max("own").over(Window.partitionBy())
    target = F.least(cap, F.coalesce(reached * F.col("weight"), cap))
    return leveled.select("source", "docs", "source_size", target.alias("target"))


def balance(chance: np.ndarray, size: np.ndarray, seed: int = 0) -> np.ndarray:
    """Flight phase: move chances to 0 or 1, keeping their sum and their sum weighted by size.

    Each move goes one of two ways, drawn so that every chance keeps its
    expected value. At most two chances stay between 0 and 1.
    """
    draws = np.random.default_rng(seed).random(len(chance)).tolist()
    chance = chance.astype(float).tolist()
    size = size.astype(float).tolist()
    tiny, active = 1e-9, []
    for i in range(len(chance)):
        if not tiny < chance[i] < 1 - tiny:
            chance[i] = float(round(chance[i]))
            continue
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = active
        # Both totals stand still along this direction; equal sizes need two documents only.
        step = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(step):
            step = (1.0, -1.0, 0.0)
        moving = [(chance[k], s) for k, s in zip(active, step, strict=True) if s]
        ahead = min((1 - p) / s if s > 0 else -p / s for p, s in moving)
        back = min(p / s if s > 0 else (p - 1) / s for p, s in moving)
        reach = ahead if draws[i] * (ahead + back) < back else -back
        for k, s in zip(active, step, strict=True):
            chance[k] += reach * s
            if not tiny < chance[k] < 1 - tiny:
                chance[k] = float(round(chance[k]))
        active = [k for k in active if 0 < chance[k] < 1]
    return np.array(chance)


def _decide(land: bool):
    """Balance one group of documents in an order that depends on their ids alone."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["turn", "doc_id", "size"], ignore_index=True)
        chance = balance(rows["chance"].to_numpy(), rows["size"].to_numpy(), seed=abs(int(rows["turn"][0])))
        if land:
            left = np.flatnonzero((chance > 0) & (chance < 1))
            wanted = float((chance[left] * rows["size"].to_numpy()[left]).sum())
            for k in left[np.argsort(-rows["size"].to_numpy()[left], kind="stable")]:
                size = float(rows["size"][k])
                chance[k] = float(wanted >= size / 2)
                wanted -= chance[k] * size
        return rows.assign(chance=chance)

    return run


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often the mix takes each document: one row per row of ``documents``.

    Returns ``doc_id``, ``source``, ``size`` (words of the text, 0 for null),
    ``source_size``, ``target`` (of the source, in words), ``copies`` and
    ``taken`` (``copies * size``). ``most`` bounds the copies. Documents are
    dealt to blocks by id, so a hot source spreads over many tasks and a rerun
    agrees whatever the file layout. A null source is a source of its own. A
    source without any words has target 0 and its documents are not taken. No
    documents give no rows.
    """
    sizes = cut_lineage(
        documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    )
    targets = source_targets(sizes, weights, share, most)
    per_doc = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumnRenamed("source", "of")
    dealt = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("doc_id").cast("string"), "source", "size", "source_size", "target", F.floor(per_doc).alias("whole"), (per_doc - F.floor(per_doc)).alias("chance"),
        F.xxhash64("doc_id").alias("turn"),
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.ceil(F.col("docs") / BLOCK_ROWS)).alias("block"),
    )
    flown = cut_lineage(dealt.groupBy("source", "block").applyInPandas(_decide(land=False), dealt.schema))
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    landed = flown.where(undecided).groupBy("source").applyInPandas(_decide(land=True), dealt.schema)
    # Ids travelled as text, since pandas would turn long ids beside a null into floats.
    return flown.where(~undecided).union(landed).select(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType), "source", "size", "source_size", "target",
        (F.col("whole") + F.col("chance")).cast("int").alias("copies"),
        ((F.col("whole") + F.col("chance")).cast("long") * F.col("size")).alias("taken"),
    )
