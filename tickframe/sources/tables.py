"""Readers for the stored market tables.

Bars are read with an explicit schema, so a file that lacks a column or carries
a different type fails at the scan instead of silently changing the result,
and NaN in any value field is turned into NULL right at the source: in Spark
``NaN > x`` is true and NaN sorts above every number, which would leak into
labels, ranks and comparisons downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six value fields of a daily bar, in the order vendors deliver them.
BAR_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]

BARS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        *[T.StructField(f, T.DoubleType()) for f in BAR_FIELDS],
        T.StructField("download_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

BAR_STRUCT = T.StructType([T.StructField(f, T.DoubleType()) for f in BAR_FIELDS])

DOWNLOADS_SCHEMA = T.StructType(
    [
        T.StructField("download_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("tickers", T.ArrayType(T.StringType())),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("security", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("date_added", T.DateType()),
        T.StructField("date_removed", T.DateType()),
        T.StructField("cik", T.LongType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NaN by NULL in the given floating-point columns."""
    null = F.lit(None).cast("double")
    return df.withColumns({c: F.nanvl(F.col(c), null) for c in columns if c in df.columns})


def clean_double(c: str | Column) -> Column:
    """A double column with NaN read as NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def read_raw_bars(spark: SparkSession, path: str) -> DataFrame:
    """Bar rows as delivered, one per (date, ticker, download), NaN included."""
    return spark.read.schema(BARS_SCHEMA).parquet(path)


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Bar rows, one per (date, ticker, download), with NaN as NULL."""
    return nan_to_null(read_raw_bars(spark, path), BAR_FIELDS)


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """The download log: one row per download attempt."""
    return spark.read.schema(DOWNLOADS_SCHEMA).parquet(path)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """The scraped index membership list, past members included."""
    return spark.read.schema(LISTINGS_SCHEMA).parquet(path)


def read_index_bars_wide(spark: SparkSession, path: str) -> DataFrame:
    """Wide index file: ``date`` plus one bar struct column per index symbol.

    The columns are taken from the file, since the set of indices is data.
    """
    return spark.read.parquet(path)


def read_single_bars(spark: SparkSession, path: str) -> DataFrame:
    """A one-ticker archive with flat bar columns and no ticker column.

    Columns are taken from the file so that an absent ``adj_close`` (or an
    absent ``close``) is visible to the caller; NaN becomes NULL.
    """
    df = spark.read.parquet(path)
    return nan_to_null(df, BAR_FIELDS)
