"""The standard inputs every report starts from, read from a folder of tables.

``tables_dir`` holds one Parquet table per name (``bars.parquet``,
``listings.parquet``, ...). The default feature window ends at ``AS_OF`` and
reaches back ``LOOKBACK_DAYS`` days (five years of 365 days plus five).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.labels import movement_label
from tickframe.operators import indicators, panel
from tickframe.sources import tables

AS_OF = dt.date(2025, 1, 1)
LOOKBACK_YEARS = 5
LOOKBACK_DAYS = 365 * LOOKBACK_YEARS + 5


def bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_bars(spark, tables.table_path(tables_dir, "bars"))


def raw_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar rows exactly as delivered."""
    return tables.read_raw_bars(spark, tables.table_path(tables_dir, "bars"))


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_listings(spark, tables.table_path(tables_dir, "listings"))


def downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_downloads(spark, tables.table_path(tables_dir, "downloads"))


def index_bars_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_index_bars_wide(spark, tables.table_path(tables_dir, "index_bars_wide"))


def single_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_single_bars(spark, tables.table_path(tables_dir, "single_bars"))


def all_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decided price per (date, ticker) for every ticker, benchmark included."""
    return panel.latest_prices(bars(spark, tables_dir))


def member_prices(
    bars_df: DataFrame, listings_df: DataFrame, as_of: dt.date = AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Decided prices of current members inside the lookback window.

    The date filter reaches the Parquet scan and the membership semi-join runs
    before the deduplication, so non-members (the benchmark among them) never
    enter the shuffle.
    """
    windowed = panel.date_window(bars_df, as_of, days)
    members_only = panel.universe_filter(windowed, listings_df)
    return panel.latest_prices(members_only)


def member_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily feature table of member tickers, as the feature job stores it."""
    prices = member_prices(bars(spark, tables_dir), listings(spark, tables_dir))
    return indicators.engineer_features(prices)


def label_rows(features: DataFrame) -> DataFrame:
    """Complete feature rows with their same-day move class."""
    return indicators.complete_cases(features).withColumn("label", movement_label("ret_1d"))


def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete member feature rows with ``label`` (0 down, 1 neutral, 2 up)."""
    return label_rows(member_features(spark, tables_dir))


def first_row_or_none(df: DataFrame):
    rows = df.limit(1).collect()
    return rows[0] if rows else None


def require_rows(df: DataFrame, what: str) -> None:
    """Raise when ``df`` has no row; reads at most one row."""
    if df.limit(1).count() == 0:
        raise ValueError(f"no {what}: nothing was loaded")


__all__ = [name for name in dir() if not name.startswith("_") and name not in {"F", "dt"}]
