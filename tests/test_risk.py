"""Risk reports on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tickframe.plans import risk

DAY = [dt.date(2024, 1, d) for d in range(1, 31)]


def test_drawdown_takes_the_earliest_trough_and_latest_peak(spark):
    series = {"A": [10, 12, 9, 13, 10], "B": [1, 2, 3], "C": [4, 4, 2, 0, 4, 2], "D": [5]}
    rows = [(DAY[i], t, float(p)) for t, prices in series.items() for i, p in enumerate(prices)]
    found = {r[0]: tuple(r)[1:] for r in risk.largest_drawdowns(spark.createDataFrame(rows, "date date, ticker string, adj_close double")).collect()}
    assert found == {"A": (0.25, DAY[1], DAY[2]), "B": (0.0, None, None), "C": (0.5, DAY[1], DAY[2]), "D": (0.0, None, None)}


def test_sector_returns_count_each_ticker_once(spark):
    rows = [(DAY[0], "A", 10.0), (DAY[1], "A", 0.0), (DAY[2], "A", 11.0), (DAY[0], "B-X", 10.0), (DAY[2], "B-X", 13.0), (DAY[2], "C", 1.0)]
    prices = spark.createDataFrame(rows, "date date, ticker string, adj_close double")
    listed = [(2, "A", "Oil", None), (1, "a ", "Tech ", None), (0, "A", "Old", DAY[0]), (3, "B.X", "Tech", None), (4, "C", None, None)]
    listings = spark.createDataFrame(listed, "listing_id long, symbol string, sector string, date_removed date")
    (row,) = risk.sector_returns(prices, listings).collect()
    assert (row.date, row.sector, row.tickers) == (DAY[2], "Tech", 2) and row.ret == pytest.approx(0.2)


def test_volume_spikes_need_twenty_volumes_and_the_latest_delivery(spark):
    at = dt.datetime(2024, 2, 1)
    rows = [(DAY[i], "A", 100.0, 1, at) for i in range(25)] + [(DAY[22], "A", 900.0, 2, at), (DAY[5], "A", 900.0, 2, at), (DAY[26], "A", None, 2, at)]
    bars = spark.createDataFrame(rows, "date date, ticker string, volume double, download_id long, fetched_at timestamp")
    assert [(r.date, r.volume, r.mean_20) for r in risk.spikes(bars).collect()] == [(DAY[22], 900.0, pytest.approx((18 * 100 + 2 * 900) / 20))]


def test_beta_of_a_ticker_that_moves_with_the_benchmark(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in range(70)]
    level = [100.0 + (d * d) % 17 for d in range(70)]
    prices = [(d, "A", 3 * x) for d, x in zip(days, level, strict=True)] + [(days[0], "B", 1.0), (days[1], "B", 0.0)]
    benchmark = spark.createDataFrame(list(zip(days, level, strict=True)), "date date, level double")
    found = risk.betas(spark.createDataFrame(prices, "date date, ticker string, adj_close double"), benchmark).orderBy("ticker", "date").collect()
    assert [r.beta for r in found] == [None] * 60 + [pytest.approx(1.0)] * 10 + [None]
