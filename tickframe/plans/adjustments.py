"""Reports on split and dividend adjustment, and what depends on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.symbols import normalize_symbol
from tickframe.operators import corporate_actions
from tickframe.plans import inputs
from tickframe.sources import storage
from tickframe.sources.tables import table_path


def _actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "corporate_actions"))


def rebased_price_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker's closes on one split and dividend basis, stored as the table ``rebased_prices``."""
    rebased = corporate_actions.rebased_prices(inputs.bars(spark, tables_dir), _actions(spark, tables_dir))
    return storage.replace_table(rebased, "rebased_prices")


def weekly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly open, high, low, close and volume of every ticker on one split basis."""
    return corporate_actions.weekly_bars(inputs.bars(spark, tables_dir), _actions(spark, tables_dir))


def corporate_action_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered bars that disagree with the reported splits and dividends."""
    return corporate_actions.adjustment_conflicts(inputs.bars(spark, tables_dir), _actions(spark, tables_dir))


def survivorship_bias_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily return of the index members of each day beside that of today's members."""
    prices = corporate_actions.rebased_prices(inputs.bars(spark, tables_dir), _actions(spark, tables_dir))
    listings = inputs.listings(spark, tables_dir).withColumn("ticker", normalize_symbol(F.col("symbol")))
    return corporate_actions.membership_returns(prices, listings)
