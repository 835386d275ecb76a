"""Tickers whose returns move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A task correlates two blocks of tickers, so every series is copied once per block.
# There are as many blocks as keep all cores busy, and more only where one would not fit into memory.
BLOCK_TICKERS, BLOCKS, MOST_TICKERS = 500, 16, 12_000
# Tickers of the first block that are correlated with the second one at a time.
SLICE_TICKERS = 250


def block_count(tickers: int) -> int:
    """Blocks that ``tickers`` are dealt to."""
    return max(1, min(BLOCKS, -(-tickers // BLOCK_TICKERS)), -(-tickers // MOST_TICKERS))


def correlations(x: np.ndarray, y: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation and shared days of every row of ``x`` with every row of ``y``.

    Days are columns, and NaN marks a missing one. The correlation is NaN with
    under ``least`` shared days or where either side is constant over them.
    """
    has_x, has_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    days, sum_x, sum_y = has_x @ has_y.T, x @ has_y.T, has_x @ y.T
    square_x, square_y = days * ((x * x) @ has_y.T), days * (has_x @ (y * y).T)
    spread_x, spread_y = square_x - sum_x**2, square_y - sum_y**2
    usable = (days >= least) & (spread_x > 1e-10 * square_x) & (spread_y > 1e-10 * square_y)
    found = np.full(days.shape, np.nan)
    together = days * (x @ y.T) - sum_x * sum_y
    found[usable] = together[usable] / np.sqrt(spread_x[usable] * spread_y[usable])
    return found.round(9), days


def _matrix(series: pd.DataFrame, first: int, days: int) -> np.ndarray:
    """One row per ticker and one column per calendar day."""
    table = np.full((len(series), days), np.nan)
    for row, at, ret in zip(table, series["days"], series["rets"], strict=True):
        row[np.asarray(at) - first] = ret
    return table


def _highest(peers: np.ndarray, r: np.ndarray, days: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Peers, correlations and shared days of the ``k`` highest correlations in each row; of equal ones the first."""
    top = np.argsort(-r, axis=1, kind="stable")[:, :k]
    return tuple(np.take_along_axis(np.broadcast_to(v, r.shape), top, axis=1) for v in (peers, r, days))


def _peer_table(names: np.ndarray, peers: np.ndarray, r: np.ndarray, days: np.ndarray) -> pd.DataFrame:
    table = {"ticker": np.repeat(names, r.shape[1]), "peer": peers.ravel(), "days": days.ravel().astype(int), "correlation": r.ravel()}
    return pd.DataFrame(table).dropna()


def closest_peers(returns: DataFrame, k: int = 5, least: int = 120) -> DataFrame:
    """The ``k`` tickers with the highest correlation of ``ret`` for every ticker.

    ``returns`` has one row per ``date`` and ``ticker``. Ties go to the peer
    that sorts first. Every pair of tickers is compared once, block by block,
    and each pair of blocks hands on only ``k`` peers per ticker.
    """
    known = returns.where("ret is not null").select("ticker", F.unix_date("date").alias("day"), "ret")
    first, last, tickers = known.agg(F.min("day"), F.max("day"), F.count_distinct("ticker")).first()
    blocks = block_count(tickers)
    series = known.groupBy("ticker").agg(F.collect_list(F.struct("day", "ret")).alias("s"))
    block = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    dealt = series.select("ticker", F.col("s.day").alias("days"), F.col("s.ret").alias("rets"), block.alias("block"))
    partner = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = dealt.withColumn("partner", partner).withColumns({"a": F.least("block", "partner"), "b": F.greatest("block", "partner")})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ticker")
        left, right = rows[rows["block"] == rows["a"]], rows[rows["block"] == rows["b"]]
        own, other = left["ticker"].to_numpy(), right["ticker"].to_numpy()
        if not len(own) or not len(other):
            return pd.DataFrame(columns=["ticker", "peer", "days", "correlation"])
        y = _matrix(right, first, last - first + 1)
        traded = ~np.isnan(y).all(axis=0)
        y, best, back = y[:, traded], [], None
        for start in range(0, len(own), SLICE_TICKERS):
            names = own[start : start + SLICE_TICKERS]
            found, days = correlations(_matrix(left.iloc[start : start + SLICE_TICKERS], first, last - first + 1)[:, traded], y, least)
            found[names[:, None] == other[None, :]] = np.nan
            best.append(_peer_table(names, *_highest(other[None, :], found, days, k)))
            # Within one block, both directions are in the same square.
            if rows["a"].iloc[0] != rows["b"].iloc[0]:
                new = _highest(names[None, :], found.T, days.T, k)
                back = new if back is None else _highest(*(np.hstack(p) for p in zip(back, new, strict=True)), k)
        return pd.concat(best if back is None else [*best, _peer_table(other, *back)])

    pairs = met.groupBy("a", "b").applyInPandas(compare, "ticker string, peer string, days long, correlation double")
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("ticker", "peer", "rank", "days", "correlation")
