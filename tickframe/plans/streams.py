"""Streaming jobs run to completion over the stored bar file.

``availableNow`` processes everything present and stops, which is how a
scheduled streaming job catches up; the same jobs run continuously with a
processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.indicators import FEATURE_COLUMNS
from tickframe.plans import inputs
from tickframe.session import run_dir
from tickframe.sources.snapshots import SnapshotTable
from tickframe.sources.tables import table_path
from tickframe.streaming import prices as streams


def bar_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bar table: a folder of Parquet parts, or one Parquet file in ``tables_dir``.

    Spark's file source watches a folder, so a table kept as a single file is
    streamed from its folder with a file-name filter. All files present form one
    micro-batch: each micro-batch writes the months it touches again, and a file
    can touch them all, so one per file would cost files times table size.
    """
    path = table_path(tables_dir, "bars")
    if os.path.isfile(path):
        return streams.read_bar_stream(spark, tables_dir.rstrip("/"), file_glob=os.path.basename(path), files_per_trigger=None)
    return streams.read_bar_stream(spark, path, files_per_trigger=None)


def streaming_price_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest price per (date, ticker) maintained from a stream of bar rows."""
    root = run_dir(spark, "price_stream")
    query = streams.start_price_panel(spark, bar_stream(spark, tables_dir), f"{root}/store", f"{root}/checkpoint")
    query.awaitTermination()
    result = streams.price_panel(f"{root}/store", spark)
    if result is None:
        raise ValueError("the bar stream delivered no rows")
    return result


def streaming_feature_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member feature table kept current from a stream of bar rows."""
    root = run_dir(spark, "feature_stream")
    query = streams.start_feature_updates(
        spark,
        bar_stream(spark, tables_dir),
        inputs.listings(spark, tables_dir),
        f"{root}/store",
        f"{root}/checkpoint",
        inputs.AS_OF,
        inputs.LOOKBACK_DAYS,
    )
    query.awaitTermination()
    features = SnapshotTable(spark, f"{root}/store").read("features")
    if features is None:
        raise ValueError("the bar stream delivered no priced member rows")
    return features.select(*FEATURE_COLUMNS)
