"""Indicator formulas on small hand-built series, boundaries included."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest

from tickframe.operators import indicators

D0 = dt.date(2024, 1, 1)


def series(spark, prices, ticker="AAA", start=0):
    rows = [(D0 + dt.timedelta(days=start + i), ticker, None if p is None else float(p)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "date date, ticker string, adj_close double")


def column(df, name, ticker=None):
    pdf = df.toPandas().sort_values(["ticker", "date"])
    if ticker:
        pdf = pdf[pdf["ticker"] == ticker]
    return [None if pd.isna(v) else v for v in pdf[name]]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v is not None and v == pytest.approx(e, abs=tol)


GOLDEN_PRICES = [100, 102, 101, 101, 104, 103, 107, 106]


def test_golden_short_windows(spark):
    df = series(spark, GOLDEN_PRICES)
    out = indicators.simple_returns(df, (1, 2))
    out = indicators.rolling_volatility(out, (3,))
    out = indicators.rsi(out, 3)
    out = indicators.macd(out, (2, 4, 3))
    out = indicators.ema(out, 4)
    approx(column(out, "ret_1d"), [None, 0.02, -0.009804, 0.0, 0.029703, -0.009615, 0.038835, -0.009346])
    approx(column(out, "ret_2d"), [None, None, 0.01, -0.009804, 0.029703, 0.019802, 0.028846, 0.029126])
    approx(column(out, "vol_3d"), [None, None, None, 0.015190, 0.020572, 0.020497, 0.025745, 0.027895])
    approx(column(out, "ema_4"), [100.0, 100.8, 100.88, 100.928, 102.1568, 102.49408, 104.296448, 104.977869])
    approx(column(out, "macd"), [0.0, 0.533333, 0.231111, 0.109037, 0.855546, 0.510035, 1.371590, 0.911477])
    approx(column(out, "macd_signal"), [0.0, 0.266667, 0.248889, 0.178963, 0.517254, 0.513645, 0.942618, 0.927047])
    approx(column(out, "rsi_3"), [None, None, None, 66.666667, 75.0, 75.0, 87.5, 66.666667])


def test_zero_prices_give_null_returns(spark):
    out = indicators.simple_returns(series(spark, [0, 1, 0, 0]), (1,))
    approx(column(out, "ret_1d"), [None, None, -1.0, None])


def test_rsi_rising_falling_flat(spark):
    rising = series(spark, [1, 2, 3, 4, 5], "UP")
    falling = series(spark, [5, 4, 3, 2, 1], "DN")
    flat = series(spark, [3, 3, 3, 3, 3], "FL")
    out = indicators.rsi(rising.unionByName(falling).unionByName(flat), 3)
    assert column(out, "rsi_3", "UP")[-1] == 100.0
    assert column(out, "rsi_3", "DN")[-1] == 0.0
    assert column(out, "rsi_3", "FL")[-1] is None


def test_gain_loss_null_on_first_row(spark):
    out = indicators.gain_loss(series(spark, [10, 12, 11]))
    assert column(out, "gain") == [None, 2.0, 0.0]
    assert column(out, "loss") == [None, 0.0, 1.0]


def test_rolling_stats_need_full_window(spark):
    out = indicators.rolling_stats(series(spark, [1, 2, 3, 4]), 3)
    approx(column(out, "mean_3"), [None, None, 2.0, 3.0])
    approx(column(out, "std_3"), [None, None, 1.0, 1.0])


def test_tickers_do_not_affect_each_other(spark):
    rng = np.random.default_rng(7)
    a = list(100 + rng.normal(size=200).cumsum())
    b = list(50 + rng.normal(size=150).cumsum())
    both = series(spark, a, "A").unionByName(series(spark, b, "B", start=30))
    joint = indicators.engineer_features(both).toPandas().set_index(["ticker", "date"]).sort_index()
    alone = indicators.engineer_features(series(spark, a, "A")).toPandas().set_index(["ticker", "date"]).sort_index()
    pd.testing.assert_frame_equal(joint.loc[["A"]], alone, check_exact=False, rtol=1e-12)


def test_appending_rows_keeps_earlier_indicators(spark):
    rng = np.random.default_rng(3)
    prices = list(100 + rng.normal(size=300).cumsum())
    short = indicators.engineer_features(series(spark, prices[:200])).toPandas().sort_values("date")
    long = indicators.engineer_features(series(spark, prices)).toPandas().sort_values("date").head(200)
    pd.testing.assert_frame_equal(short.reset_index(drop=True), long.reset_index(drop=True), check_exact=False, rtol=1e-12)


def test_rsi_stays_in_range(spark):
    rng = np.random.default_rng(11)
    out = indicators.rsi(series(spark, list(50 + rng.normal(size=400).cumsum())), 14)
    values = [v for v in column(out, "rsi_14") if v is not None]
    assert values and min(values) >= 0.0 and max(values) <= 100.0


def test_result_ignores_input_order_and_partitioning(spark):
    rng = np.random.default_rng(5)
    df = series(spark, list(100 + rng.normal(size=250).cumsum()))
    base = indicators.engineer_features(df).toPandas().sort_values("date").reset_index(drop=True)
    shuffled = df.orderBy(df.adj_close).repartition(5)
    other = indicators.engineer_features(shuffled).toPandas().sort_values("date").reset_index(drop=True)
    pd.testing.assert_frame_equal(base, other)


def gappy_series(spark, seed, n, ticker):
    """Prices on irregular dates: runs of days, then gaps of up to five years."""
    rng = np.random.default_rng(seed)
    steps = np.where(rng.random(n) < 0.02, rng.integers(200, 1800, n), 1)
    days = np.cumsum(steps)
    prices = 100 + rng.normal(size=n).cumsum()
    rows = [(D0 + dt.timedelta(days=int(d)), ticker, float(p)) for d, p in zip(days, prices)]
    return spark.createDataFrame(rows, "date date, ticker string, adj_close double")


def frame(df, keys=("ticker", "date")):
    return df.toPandas().sort_values(list(keys)).reset_index(drop=True)


def test_window_operators_match_pandas(spark):
    df = gappy_series(spark, 9, 260, "A").unionByName(gappy_series(spark, 10, 90, "B"))
    pdf = frame(df)
    grouped = pdf.groupby("ticker")["adj_close"]
    returns = frame(indicators.simple_returns(df, (1, 20, 120)))
    for h in (1, 20, 120):
        expected = pdf["adj_close"] / grouped.shift(h) - 1
        np.testing.assert_allclose(returns[f"ret_{h}d"], expected, rtol=1e-12)
    stats = frame(indicators.rolling_stats(df, 20))
    np.testing.assert_allclose(stats["mean_20"], grouped.transform(lambda s: s.rolling(20).mean()), rtol=1e-9)
    np.testing.assert_allclose(stats["std_20"], grouped.transform(lambda s: s.rolling(20).std()), rtol=1e-9)
    ret1 = pdf["adj_close"] / grouped.shift(1) - 1
    vol = frame(indicators.rolling_volatility(df, (10, 60)))
    for n in (10, 60):
        expected = ret1.groupby(pdf["ticker"]).transform(lambda s: s.rolling(n).std())
        np.testing.assert_allclose(vol[f"vol_{n}d"], expected, rtol=1e-9)
    change = frame(indicators.price_change(df))
    np.testing.assert_allclose(change["change"], pdf["adj_close"] - grouped.shift(1), rtol=1e-12)


def test_feature_table_equals_the_single_indicators(spark):
    rng = np.random.default_rng(8)
    prices = [*(100 + rng.normal(size=150).cumsum()), 0.0, 0.0, *[7.0] * 70, *(2.0 ** np.arange(25)), *(50 + rng.normal(size=30).cumsum())]
    df = series(spark, prices).unionByName(series(spark, prices[:9], "B"))
    table = indicators.engineer_features(df)
    assert "Window" not in table._jdf.queryExecution().executedPlan().toString()
    single = indicators.macd(indicators.rsi(indicators.rolling_volatility(indicators.simple_returns(df)), 14))
    expected = frame(single.select(*indicators.FEATURE_COLUMNS))
    pd.testing.assert_frame_equal(frame(table), expected, check_exact=False, rtol=1e-9, atol=1e-14)


def test_continued_features_are_computed_on_arrow_tables(spark):
    prices = spark.createDataFrame([(dt.date(2024, 1, 2), "A", 1.0, D0), (dt.date(2024, 1, 1), "A", 2.0, D0)], "date date, ticker string, adj_close double, since date")
    found = indicators.continued_features(prices)
    # No conversion to pandas and back for every ticker.
    assert "FlatMapGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.adj_close, r.ret_1d, r.ret_2d) for r in found.collect()] == [(2.0, None, None), (1.0, -0.5, None)]
