"""Next-day models, input drift, correlated tickers and the check of stored tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tickframe.operators import datasets, drift, peers
from tickframe.sources import storage


def test_drift_matches_a_plain_count(spark):
    rng = np.random.default_rng(4)
    train = np.concatenate([rng.normal(size=1500), np.zeros(400), [7.0] * 3]).round(2)
    test = rng.normal(0.4, size=300).round(2)
    rows = [(dt.date(2023, 1, 1), "train", float(v)) for v in train]
    rows += [(dt.date(2024, 1 + i % 2, 5), "test", float(v)) for i, v in enumerate(test)]
    frame = spark.createDataFrame(rows, "date date, split string, x double")
    found = {r.month.month: r for r in drift.monthly_drift(frame, ["x"]).collect()}

    ordered = np.sort(train)
    cuts = [ordered[math.ceil(i * len(train) / 10) - 1] for i in range(1, 10)]
    shares = lambda v: np.maximum(np.bincount(np.searchsorted(cuts, v), minlength=10) / len(v), 0) + 0.0
    for month in (1, 2):
        m, t = shares(test[month - 1 :: 2]), shares(train)
        m[m == 0], t[t == 0] = 0.0001, 0.0001
        assert found[month].rows == 150 and found[month].drift == pytest.approx(((m - t) * np.log(m / t)).sum())


def test_peers_match_pandas(spark, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK_TICKERS", 4)
    monkeypatch.setattr(peers, "SLICE_TICKERS", 2)
    rng = np.random.default_rng(2)
    common = rng.normal(size=200)
    table = pd.DataFrame({f"T{i}": common * (i % 4) + rng.normal(size=200) for i in range(11)})
    table["TWIN"], table["FLAT"] = table["T3"] * 2, 0.25
    table = table.mask(rng.random(table.shape) < 0.1)
    table.loc[:100, "T5"] = np.nan
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(200)]
    rows = [(d, t, None if np.isnan(v) else float(v)) for t in table for d, v in zip(days, table[t], strict=True)]
    found = peers.closest_peers(spark.createDataFrame(rows, "date date, ticker string, ret double")).collect()

    expected = table.drop(columns=["FLAT", "T5"]).corr(min_periods=120)
    for ticker in expected:
        best = expected[ticker].drop(ticker).dropna().sort_values(ascending=False).head(5)
        own = sorted((r for r in found if r.ticker == ticker), key=lambda r: r.rank)
        assert [r.peer for r in own] == list(best.index)
        assert [r.correlation for r in own] == pytest.approx(list(best), abs=1e-8)
    assert {r.ticker for r in found} == set(expected)


def test_copies_of_a_series_do_not_grow_with_the_tickers():
    # Every series is sent once per block.
    assert peers.block_count(0) == 1 and peers.block_count(1_001) == 3
    assert peers.block_count(30_000) == peers.block_count(180_000) == 16


def test_stored_tables_are_checked_before_use(spark, scratch_dir):
    spark.range(3).withColumnRenamed("id", "a").write.parquet(f"{scratch_dir}/t")
    assert storage.read_stage(spark, f"{scratch_dir}/t", ["a"]).count() == 3
    with pytest.raises(ValueError, match="t lacks the columns b, c"):
        storage.read_stage(spark, f"{scratch_dir}/t", ["a", "b", "c"])
    with pytest.raises(FileNotFoundError, match="absent"):
        storage.read_stage(spark, f"{scratch_dir}/absent", ["a"])


def feature_rows(spark, later=0.0):
    """Three years of made-up features; ``later`` shifts the last year's inputs."""
    rng, rows = np.random.default_rng(8), []
    for i in range(540):
        day = dt.date(2021 + i // 180, 1, 1) + dt.timedelta(days=i % 180 * 2)
        x = rng.normal(size=len(datasets.MODEL_INPUTS)) + (later if day.year == 2023 else 0)
        rows.append((day, "A", day + dt.timedelta(days=2), float(rng.normal()), int(i % 3), *map(float, x)))
    names = ", ".join(f"{c} double" for c in datasets.MODEL_INPUTS)
    return spark.createDataFrame(rows, f"date date, ticker string, next_date date, next_ret double, label int, {names}")
