"""Price panel operators: deduplication, symbols, reshaping and price fallbacks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from tickframe.functions.arith import lookback_bounds
from tickframe.functions.symbols import normalize_symbol
from tickframe.operators import panel
from tickframe.sources.tables import BAR_STRUCT

D = dt.date(2024, 3, 1)
T0 = dt.datetime(2024, 3, 2, 12, 0, 0)


def bars(spark, rows):
    schema = (
        "date date, ticker string, open double, high double, low double, close double, adj_close double, "
        "volume double, download_id long, fetched_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


def bar(ticker, adj, download_id, hours, date=D, close=None):
    return (date, ticker, 1.0, 1.0, 1.0, close if close is not None else adj, adj, 10.0, download_id, T0 + dt.timedelta(hours=hours))


def test_latest_download_decides(spark):
    df = bars(
        spark,
        [
            bar("AAA", 10.0, 1, 0),
            bar("AAA", 11.0, 2, 5),
            bar("AAA", 12.0, 3, 5),  # same fetch time, higher id wins
            bar("AAA", 12.0, 3, 5),  # an exact repeat changes nothing
            bar("BBB", 20.0, 1, 0),
            bar("BBB", None, 2, 9),  # the latest delivery has no price
            bar("bbb ", 30.0, 1, 0),  # tickers are compared exactly
        ],
    )
    out = {(r.ticker): r.adj_close for r in panel.latest_prices(df).collect()}
    assert out == {"AAA": 12.0, "bbb ": 30.0}


def test_normalize_symbols(spark):
    df = spark.createDataFrame([("BRK.B",), ("A.B.C",), ("XYZ",), (" abc.b ",)], "symbol string")
    assert [r[0] for r in df.select(normalize_symbol("symbol")).collect()] == ["BRK-B", "A-B-C", "XYZ", "ABC-B"]


def test_universe_filter_keeps_each_bar_once(spark):
    listings = spark.createDataFrame(
        [(1, "aaa", None), (2, "AAA ", None), (3, "BBB", dt.date(2020, 1, 1))],
        "listing_id long, symbol string, date_removed date",
    )
    df = bars(spark, [bar("AAA", 1.0, 1, 0), bar("AAA", 1.0, 1, 0), bar("BBB", 2.0, 1, 0), bar("^ZQX", 3.0, 1, 0)])
    out = panel.universe_filter(df, listings)
    assert sorted(r.ticker for r in out.collect()) == ["AAA", "AAA"]


def test_wide_to_long_keeps_nulls_as_nulls(spark):
    schema = T.StructType(
        [T.StructField("date", T.DateType()), T.StructField("aaa", BAR_STRUCT), T.StructField("bbb", BAR_STRUCT)]
    )
    rows = [(D, (1.0, 1.0, 1.0, 1.0, 1.0, 1.0), None), (D + dt.timedelta(days=1), (1.0, None, 1.0, 1.0, 1.0, 1.0), (2.0,) * 6)]
    long = panel.wide_to_long(spark.createDataFrame(rows, schema))
    got = {(r.date, r.ticker): r for r in long.collect()}
    assert len(got) == 4
    assert got[(D, "^BBB")].adj_close is None and got[(D, "^BBB")].open is None
    assert got[(D + dt.timedelta(days=1), "^AAA")].high is None
    assert panel.drop_empty_rows(long).count() == 3


def test_price_fallback_and_errors(spark):
    only_close = spark.createDataFrame([(D, 5.0), (D, None)], "date date, close double")
    out = panel.single_series_prices(only_close).collect()
    assert [(r.ticker, r.adj_close) for r in out] == [("SINGLE", 5.0)]
    neither = spark.createDataFrame([(D, 1.0)], "date date, open double")
    with pytest.raises(ValueError):
        panel.single_series_prices(neither)
    both = spark.createDataFrame([(D, 5.0, None)], "date date, close double, adj_close double")
    assert panel.single_series_prices(both).count() == 0


def test_lookback_bounds():
    start, end = lookback_bounds(dt.date(2025, 1, 1), 5)
    assert (end - start).days == 1830 and end == dt.date(2025, 1, 1)


def test_union_by_name_keeps_duplicates(spark):
    a = spark.createDataFrame([(D, "A", 1.0), (D, "A", 1.0)], "date date, ticker string, close double")
    b = spark.createDataFrame([(D, 2.0)], "date date, close double")
    out = panel.union_batches({"x": a, "y": b}).collect()
    assert len(out) == 3 and {r.source for r in out} == {"x", "y"}
    assert [r.ticker for r in out if r.source == "y"] == [None]
