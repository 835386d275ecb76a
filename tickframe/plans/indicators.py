"""Indicator reports over the decided prices of every ticker (benchmark included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import indicators, panel, series
from tickframe.plans import inputs


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fourteen indicators for every ticker and day, no membership or date filter."""
    return indicators.engineer_features(inputs.all_prices(spark, tables_dir))


def simple_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = [f"ret_{h}d" for h in indicators.RETURN_HORIZONS]
    return indicators.simple_returns(inputs.all_prices(spark, tables_dir)).select("date", "ticker", *cols)


def price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.price_change(inputs.all_prices(spark, tables_dir)).select("date", "ticker", "change")


def gain_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.gain_loss(inputs.all_prices(spark, tables_dir)).select("date", "ticker", "gain", "loss")


def rolling_stats(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    out = indicators.rolling_stats(inputs.all_prices(spark, tables_dir), n)
    return out.select("date", "ticker", f"mean_{n}", f"std_{n}")


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = [f"vol_{n}d" for n in indicators.VOL_WINDOWS]
    return indicators.rolling_volatility(inputs.all_prices(spark, tables_dir)).select("date", "ticker", *cols)


def ema(spark: SparkSession, tables_dir: str, span: int = 26) -> DataFrame:
    return indicators.ema(inputs.all_prices(spark, tables_dir), span).select("date", "ticker", f"ema_{span}")


def macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.macd(inputs.all_prices(spark, tables_dir)).select("date", "ticker", "macd", "macd_signal")


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = indicators.RSI_WINDOW
    return indicators.rsi(inputs.all_prices(spark, tables_dir), n).select("date", "ticker", f"rsi_{n}")


def index_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and 20-row returns and 20-row volatility of each index in the wide file."""
    long = panel.wide_to_long(inputs.index_bars_wide(spark, tables_dir))
    prices = long.where(F.col("adj_close").isNotNull()).select("date", "ticker", "adj_close")
    with_ret = indicators.simple_returns(prices, (1, 20))
    with_vol = indicators.rolling_volatility(with_ret, (20,))
    return with_vol.select("date", "ticker", "adj_close", "ret_1d", "ret_20d", "vol_20d")


def ticker_series_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A function of the caller's over each ticker's prices; here runs of rises and falls and rows since the high."""
    return series.apply_to_series(inputs.all_prices(spark, tables_dir), series.streaks, "streak int, since_high int")
