"""Risk and rotation reports on the member tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.symbols import normalize_symbol
from tickframe.operators import panel
from tickframe.operators.peers import closest_peers
from tickframe.operators.indicators import full_window_agg, series_window, trailing
from tickframe.plans import inputs
from tickframe.plans.adjustments import rebased_price_panel
from tickframe.plans.panel import price_history


def largest_drawdowns(prices: DataFrame) -> DataFrame:
    """Per ticker the largest fall from an earlier price to a later one, with both dates.

    Prices of 0 are bad ticks and left out. Of equal falls the earliest trough
    counts, with the latest peak. A ticker that never falls has 0 and no dates.
    """
    so_far = series_window("ticker").rowsBetween(Window.unboundedPreceding, 0)
    peaks = prices.where("adj_close > 0").withColumn("peak", F.max(F.struct("adj_close", "date")).over(so_far))
    fall = 1 - F.col("adj_close") / F.col("peak.adj_close")
    early = -F.unix_date("date")
    worst = F.max(F.struct(fall.alias("fall"), early.alias("early"), F.col("date").alias("trough"), F.col("peak.date").alias("peak")))
    fell = F.col("worst.fall") > 0
    return peaks.groupBy("ticker").agg(worst.alias("worst")).select(
        "ticker",
        F.col("worst.fall").alias("drawdown"),
        F.when(fell, F.col("worst.peak")).alias("peak_date"),
        F.when(fell, F.col("worst.trough")).alias("trough_date"),
    )


def drawdown_by_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each member ticker."""
    return largest_drawdowns(price_history(spark, tables_dir))


def sector_returns(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Mean return of each sector's tickers per day, each ticker in the sector of its first current listing."""
    priced = prices.where("adj_close > 0")
    returns = priced.withColumn("ret", F.col("adj_close") / F.lag("adj_close").over(series_window("ticker")) - 1)
    sector = F.coalesce(F.trim(F.min_by("sector", "listing_id")), F.lit("unknown"))
    current = listings.where(F.col("date_removed").isNull()).withColumn("ticker", normalize_symbol("symbol"))
    sectors = current.groupBy("ticker").agg(sector.alias("sector"))
    return (
        returns.where(F.col("ret").isNotNull())
        .join(sectors, "ticker")
        .groupBy("date", "sector")
        .agg(F.count("*").alias("tickers"), F.avg("ret").alias("ret"))
    )


def sector_returns_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-weighted daily return of each sector of the member tickers."""
    return sector_returns(price_history(spark, tables_dir), inputs.listings(spark, tables_dir))


def betas(prices: DataFrame, benchmark: DataFrame, rows: int = 60) -> DataFrame:
    """Beta of each ticker's returns to the benchmark's over the last ``rows`` shared trading days.

    ``benchmark`` has ``date`` and ``level``. Only days on which both have a
    positive price count, so both returns always span the same days.
    """
    order = series_window("ticker")
    both = prices.where("adj_close > 0").join(benchmark.where("level > 0"), "date")
    returns = both.select(
        "date", "ticker",
        (F.col("adj_close") / F.lag("adj_close").over(order) - 1).alias("own"),
        (F.col("level") / F.lag("level").over(order) - 1).alias("market"),
    )
    frame = trailing("ticker", "date", rows)
    spread = F.var_samp("market").over(frame)
    whole = (F.count("own").over(frame) == rows) & (spread > 0)
    return returns.select("date", "ticker", F.when(whole, F.covar_samp("own", "market").over(frame) / spread).alias("beta"))


def rolling_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixty-row beta of each member ticker to the benchmark index."""
    level = F.nanvl("zqx.adj_close", F.lit(None).cast("double"))
    benchmark = inputs.index_bars_wide(spark, tables_dir).select("date", level.alias("level"))
    return betas(price_history(spark, tables_dir), benchmark)


def correlated_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five member tickers whose daily returns move most closely with each member's own."""
    members = panel.universe_filter(rebased_price_panel(spark, tables_dir), inputs.listings(spark, tables_dir))
    before = F.lag("rebased_close").over(series_window("ticker"))
    returns = members.where("rebased_close > 0").select("date", "ticker", (F.col("rebased_close") / before - 1).alias("ret"))
    return closest_peers(returns)


def spikes(bars: DataFrame, rows: int = 20, times: float = 3.0) -> DataFrame:
    """Days whose volume exceeds ``times`` the mean of the last ``rows`` volumes, that day included.

    The latest delivery of a day decides; days without a volume are left out.
    """
    latest = bars.groupBy("date", "ticker").agg(F.max(F.struct("fetched_at", "download_id", "volume"))["volume"].alias("volume"))
    mean = full_window_agg(F.avg, F.col("volume"), trailing("ticker", "date", rows), rows)
    return latest.where(F.col("volume").isNotNull()).withColumn(f"mean_{rows}", mean).where(F.col("volume") > times * F.col(f"mean_{rows}"))


def volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a member ticker trades more than three times its usual volume."""
    recent = panel.date_window(inputs.bars(spark, tables_dir), inputs.AS_OF, 365 * inputs.LOOKBACK_YEARS + 5)
    members = panel.universe_filter(recent, inputs.listings(spark, tables_dir))
    return spikes(members).select("date", "ticker", "volume", "mean_20")
