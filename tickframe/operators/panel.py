"""From raw bar downloads to a clean long price panel.

Downloads overlap, are re-fetched and retried, and a few are delivered twice,
so one (date, ticker) arrives many times with revised values. The panel keeps,
per (date, ticker), the row of the latest download: greatest ``fetched_at``,
then greatest ``download_id``. The reduction is a grouped ``max`` over a
struct whose leading fields are the ordering keys, so Spark combines rows
map-side before the shuffle: the benchmark, present in every download and so a
large share of all rows, collapses to one row per day and task before any data
moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.arith import lookback_bounds
from tickframe.functions.symbols import index_ticker, normalize_symbol
from tickframe.operators.joins import bounded_broadcast
from tickframe.sources.tables import BAR_FIELDS

KEYS = ["date", "ticker"]
ORDER = ["fetched_at", "download_id"]


def decide_latest(bars: DataFrame, keys: list[str] = KEYS, order: list[str] = ORDER) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Every other column of ``bars`` is carried along from the deciding row.
    Ties on the full ordering key can only come from exact copies, so the
    choice among them does not matter.
    """
    rest = [c for c in bars.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return bars.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest + order])


def latest_prices(bars: DataFrame, with_source: bool = False) -> DataFrame:
    """Decided adjusted close per (date, ticker); pairs whose deciding row has no price vanish.

    A later download whose ``adj_close`` is NULL overrides an earlier price:
    the latest delivery is the truth, and it says there is no price.
    """
    cols = ["date", "ticker", "adj_close"] + (ORDER if with_source else [])
    decided = decide_latest(bars.select(*KEYS, "adj_close", *ORDER))
    return decided.where(F.col("adj_close").isNotNull()).select(*cols)


def valid_prices(bars: DataFrame) -> DataFrame:
    """Rows that carry an adjusted close, duplicates and revisions all kept."""
    return bars.where(F.col("adj_close").isNotNull()).select("date", "ticker", "adj_close")


def current_members(listings: DataFrame) -> DataFrame:
    """Distinct download tickers of the current index members (no ``date_removed``)."""
    return (
        listings.where(F.col("date_removed").isNull())
        .select(normalize_symbol("symbol").alias("ticker"))
        .distinct()
    )


def normalize_symbols(listings: DataFrame) -> DataFrame:
    """``listing_id``, raw ``symbol`` and its download ``ticker`` per listing row."""
    return listings.select("listing_id", "symbol", normalize_symbol("symbol").alias("ticker"))


def universe_filter(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Bars of current members only, each input row kept once (a semi-join).

    The membership list is broadcast after a row-count check; a larger list is
    joined by shuffling.
    """
    members = bounded_broadcast(current_members(listings))
    return bars.join(members, "ticker", "left_semi").select(*bars.columns)


def lookback_filter(df: DataFrame, as_of: dt.date, years: int = 5) -> DataFrame:
    """Rows with ``as_of - (365 years + 5) days <= date < as_of``; pushed to the scan."""
    start, end = lookback_bounds(as_of, years)
    return df.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))


def date_window(df: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Rows with ``as_of - days <= date < as_of``."""
    start = as_of - dt.timedelta(days=days)
    return df.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(as_of)))


def wide_to_long(wide: DataFrame, date_col: str = "date") -> DataFrame:
    """One row per date and index column of a wide bar file.

    Uses ``stack`` over scalar fields: each struct column ``xyz`` gives ticker
    ``^XYZ`` and its six fields; a NULL struct gives six NULLs and a NULL
    field stays NULL. ``stack`` is a generator in the same stage, so no shuffle.
    """
    symbols = [c for c in wide.columns if c != date_col]
    args = []
    for s in symbols:
        args.append(index_ticker(s))
        args.extend(F.col(f"`{s}`.{f}").cast("double") for f in BAR_FIELDS)
    stacked = F.stack(F.lit(len(symbols)), *args).alias("ticker", *BAR_FIELDS)
    return wide.select(F.col(date_col).alias("date"), stacked).select("date", "ticker", *BAR_FIELDS)


def drop_empty_rows(df: DataFrame, fields: list[str] = BAR_FIELDS) -> DataFrame:
    """Drop rows whose value fields are all missing."""
    return df.dropna(how="all", subset=[f for f in fields if f in df.columns])


def single_series_prices(single: DataFrame, ticker: str = "SINGLE") -> DataFrame:
    """Long price rows of a one-ticker archive.

    The archive has no ticker column, so every row gets ``ticker``. When the
    ``adj_close`` column is absent the close stands in for it; when both are
    absent this is an error. Rows without a price are dropped; repeated rows
    and dates are kept.
    """
    return with_price_column(single).select(
        "date", F.lit(ticker).alias("ticker"), "adj_close"
    ).where(F.col("adj_close").isNotNull())


def with_price_column(df: DataFrame) -> DataFrame:
    """``df`` with an ``adj_close`` column, taken from ``close`` when absent."""
    if "adj_close" in df.columns:
        return df
    if "close" in df.columns:
        return df.withColumn("adj_close", F.col("close"))
    raise ValueError("neither an adj_close nor a close column is present")


def single_series_long(single: DataFrame, ticker: str = "SINGLE") -> DataFrame:
    """All archive rows in the long bar layout (ticker added, close as adjusted close)."""
    df = with_price_column(single).withColumn("ticker", F.lit(ticker))
    return df.select("date", "ticker", *[f for f in BAR_FIELDS if f in df.columns])


def union_batches(sources: dict[str, DataFrame]) -> DataFrame:
    """Append long bar rows of several sources by column name, every row kept.

    A column that a source lacks is NULL for its rows; ``source`` names the
    origin of each row.
    """
    out = None
    for name, df in sources.items():
        tagged = df.select(F.lit(name).alias("source"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no source to union")
    return out
