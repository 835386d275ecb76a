"""Adjustment of prices, gaps in the history and functions over series, on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tickframe.operators import corporate_actions, quality, series

DAY = [dt.date(2024, 1, d) for d in range(1, 31)]
BARS = "date date, ticker string, close double, adj_close double, download_id long, fetched_at timestamp"
ACTIONS = "action_id long, ticker string, ex_date date, kind string, value double, reported_at timestamp"


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12)


@pytest.fixture()
def actions(spark):
    rows = [
        (1, "A", DAY[10], "split", 3.0, at(1)), (2, "A", DAY[10], "split", 2.0, at(2)), (3, "A", DAY[5], "dividend", 0.1, at(1)),
        (4, "A", DAY[6], "dividend", None, at(1)), (5, "A", DAY[7], "split", float("nan"), at(1)),
    ]
    return spark.createDataFrame(rows, ACTIONS)


def test_prices_come_to_one_basis(spark, actions):
    rows = [(DAY[1], "A", 100.0, 90.0, 1, at(8)), (DAY[1], "A", 99.0, None, 0, at(4)), (DAY[7], "A", 50.0, 50.0, 2, at(20)), (DAY[1], "B", 7.0, None, 1, at(8))]
    found = {(r.ticker, r.date): (r.adj_close, r.rebased_close) for r in corporate_actions.rebased_prices(spark.createDataFrame(rows, BARS), actions).collect()}
    assert found == {("A", DAY[1]): (90.0, pytest.approx(45.0)), ("A", DAY[7]): (50.0, 50.0), ("B", DAY[1]): (None, 7.0)}


def test_weeks_on_one_split_basis(spark, actions):
    nan = float("nan")
    rows = [
        # Fetched before the split of day 11: prices halve and the volume doubles.
        ("A", DAY[0], None, 12.0, 8.0, 10.0, 5.0, 1, at(4)), ("A", DAY[1], 9.0, 14.0, nan, 0.0, 0.0, 1, at(4)), ("A", DAY[1], 9.0, 14.0, nan, 0.0, 0.0, 1, at(4)),
        # An older delivery of the first day, and the next week as fetched after the split.
        ("A", DAY[0], 99.0, 99.0, 1.0, 99.0, 99.0, 0, at(2)), ("A", DAY[7], 3.0, 4.0, 2.0, 3.5, None, 2, at(20)), ("A", DAY[8], 5.0, 6.0, 1.0, 5.5, None, 2, at(20)),
        ("B", DAY[6], 1.0, None, None, None, 7.0, 1, at(8)), ("B", DAY[7], None, None, None, 2.0, 7.0, 1, at(8)), ("C", DAY[7], 1.0, 1.0, 1.0, None, 7.0, 1, at(8)),
    ]
    bars = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, volume double, download_id long, fetched_at timestamp")
    found = {tuple(r) for r in corporate_actions.weekly_bars(bars, actions).collect()}
    assert found == {("A", DAY[0], 4.5, 7.0, 4.0, 5.0, 10.0, 1), ("A", DAY[7], 3.0, 6.0, 1.0, 5.5, None, 2), ("B", DAY[7], None, None, None, 2.0, 7.0, 1)}


def test_audit_finds_wrong_adjustments(spark, actions):
    rows = [
        (DAY[1], "A", 100.0, 90.0, 1, at(8)), (DAY[1], "A", 50.0, 45.0, 2, at(20)), (DAY[1], "A", 50.0, 45.0, 2, at(20)),
        (DAY[2], "A", 100.0, 100.0, 1, at(8)), (DAY[2], "A", 100.0, 90.0, 2, at(20)), (DAY[2], "B", 0.0, 5.0, 1, at(8)),
    ]
    found = corporate_actions.adjustment_conflicts(spark.createDataFrame(rows, BARS), actions)
    assert {tuple(r) for r in found.collect()} == {(DAY[2], "A", 1, "dividend", 100.0, 90.0), (DAY[2], "A", 2, "split", 100.0, 50.0)}


def test_members_of_the_day_and_of_today(spark):
    prices = spark.createDataFrame([(DAY[k], t, p) for t in "AB" for k, p in enumerate([1.0, 2.0, 4.0])], "date date, ticker string, rebased_close double")
    listings = spark.createDataFrame([("A", None, DAY[2]), ("B", DAY[2], None), ("B", DAY[2], None)], "ticker string, date_added date, date_removed date")
    found = corporate_actions.membership_returns(prices, listings).orderBy("date").collect()
    assert [tuple(r) for r in found] == [(DAY[1], 1, 1.0, 1, 1.0), (DAY[2], 1, 1.0, 1, 1.0)]


def test_gaps_lie_between_a_tickers_prices(spark):
    rows = [(DAY[k], "X", 1.0) for k in (0, 1, 2, 4, 7)] + [(DAY[k], "A", 1.0) for k in (1, 7)]
    prices = spark.createDataFrame(rows, "date date, ticker string, adj_close double")
    gaps = quality.price_gaps(prices, spark.createDataFrame([("A",), ("B",)], "ticker string"))
    assert {tuple(r) for r in gaps.collect()} == {("A", DAY[2], DAY[7], 2), ("B", DAY[0], DAY[8], 5)}
    assert quality.backfill_requests(gaps.union(gaps), most=1).count() == 4
    assert quality.price_gaps(prices.limit(0), spark.createDataFrame([("A",)], "ticker string")).count() == 0


def test_series_functions(spark):
    assert series.streaks(pd.Series([5, 6, 7, 7, 6, 5])) == {"streak": [0, 1, 2, 0, -1, -2], "since_high": [0, 0, 0, 0, 1, 2]}
    prices = spark.createDataFrame([(DAY[2], "A", 3.0), (DAY[0], "A", 1.0), (DAY[1], "B", 5.0)], "date date, ticker string, adj_close double")
    found = series.apply_to_series(prices, lambda p: p.cumsum(), "total double")
    assert {tuple(r) for r in found.collect()} == {(DAY[0], "A", 1.0), (DAY[2], "A", 4.0), (DAY[1], "B", 5.0)}
    with pytest.raises(Exception, match="0 values for the"):
        series.apply_to_series(prices, lambda p: p[:0], "total double").collect()
