"""Stateful jobs: upserts, incremental refreshes and streams reach the batch result."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest

from tickframe.operators import indicators, panel, quality
from tickframe.plans import inputs
from tickframe.sources import storage
from tickframe.sources.tables import BARS_SCHEMA
from tickframe.streaming import prices as streams

KEY = ["date", "ticker"]


def as_frame(df, cols):
    return df.select(*cols).toPandas().sort_values(KEY).reset_index(drop=True)


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def compare_with_full_job(out, bars, listings, as_of=inputs.AS_OF, days=inputs.LOOKBACK_DAYS):
    full = indicators.engineer_features(inputs.member_prices(bars, listings, as_of, days))
    pd.testing.assert_frame_equal(
        as_frame(out, indicators.FEATURE_COLUMNS), as_frame(full, indicators.FEATURE_COLUMNS), check_exact=False, rtol=1e-12
    )


def split_bar_files(spark, small_tables, folder, parts=3):
    """Write the bar table as several files, rows shuffled out of fetch and date order."""
    bars = spark.read.parquet(f"{small_tables}/bars.parquet").toPandas()
    bars = bars.sample(frac=1.0, random_state=1)
    os.makedirs(folder, exist_ok=True)
    chunks = [bars.iloc[i::parts] for i in range(parts)]
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, BARS_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def test_streaming_panel_survives_restart(spark, small_tables, scratch_dir):
    source = split_bar_files(spark, small_tables, f"{scratch_dir}/incoming")
    store, ckpt = f"{scratch_dir}/panel", f"{scratch_dir}/ckpt"
    stream = streams.read_bar_stream(spark, source, recursive=True)
    streams.start_price_panel(spark, stream, store, ckpt).awaitTermination()
    # Restart from the same checkpoint: nothing is replayed twice or lost.
    streams.start_price_panel(spark, stream, store, ckpt).awaitTermination()
    got = as_frame(streams.price_panel(store, spark), ["date", "ticker", "adj_close", "fetched_at", "download_id"])
    bars = inputs.bars(spark, small_tables)
    expected = as_frame(panel.latest_prices(bars, with_source=True), ["date", "ticker", "adj_close", "fetched_at", "download_id"])
    pd.testing.assert_frame_equal(got, expected)


def test_quarantine_reasons(spark):
    t = dt.datetime(2024, 1, 2)
    rows = [
        (dt.date(2024, 1, 1), "A", 1.0, 2.0, 1.0, 1.5, 1.5, 10.0, 1, t),  # passes
        (dt.date(2024, 1, 1), "B", 1.0, 1.0, 2.0, 0.0, None, -1.0, 1, t),  # several failures
        (dt.date(2024, 1, 1), "C", None, None, None, None, None, None, 1, t),  # no price
        (dt.date(2024, 1, 1), "D", 1.0, 2.0, 1.0, 3.0, 3.0, 1.0, 1, t),  # close above high
        (dt.date(2024, 1, 1), "E", float("nan"), 2.0, 1.0, 1.5, 1.5, 1.0, 1, t),  # passes as delivered
    ]
    df = spark.createDataFrame(rows, BARS_SCHEMA)
    passed, failed = quality.validate_bars(df)
    kept = {r.ticker: r.open for r in passed.collect()}
    assert kept["A"] == 1.0 and math.isnan(kept["E"]) and len(kept) == 2
    reasons = {r.ticker: r.reasons for r in failed.collect()}
    assert reasons == {
        "B": ["high_below_low", "negative", "outside_range", "zero_price"],
        "C": ["no_price"],
        "D": ["outside_range"],
    }


def test_named_tables_are_replaced(spark):
    first = storage.replace_table(spark.range(5), "numbers")
    assert first.count() == 5
    storage.replace_table(spark.createDataFrame([(dt.date(2024, 1, 2), 7)], "date date, n int"), "numbers")
    assert [tuple(r) for r in storage.current_table(spark, "numbers").collect()] == [(dt.date(2024, 1, 2), 7)]
    empty = storage.replace_table(spark.range(0), "numbers")
    assert empty.columns == ["id"] and empty.count() == 0
    with pytest.raises(FileNotFoundError, match="no stored table others"):
        storage.current_table(spark, "others")
