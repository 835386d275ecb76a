"""Writers and readers of the tables the jobs produce.

Every writer replaces what was at its path (``mode("overwrite")``). Tables that
other jobs read have a fixed name instead: ``replace_table`` stores a new version
beside the current one and then switches to it, so a reader finds a whole table at
any time. The feature table is stored both as Parquet and, for tools that want text, as UTF-8 CSV
with a header; the CSV reader applies an explicit schema so dates come back as
dates and empty fields as NULL.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickframe.operators.indicators import FEATURE_COLUMNS
from tickframe.session import table_dir
from tickframe.sources.snapshots import SnapshotTable

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS[2:]],
    ]
)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` the current table called ``name`` and return it read back.

    The version before stays on storage for its readers until the next run
    writes over it.
    """
    spark = df.sparkSession
    SnapshotTable(spark, table_dir(spark, name)).commit({"rows": df}, {"columns": df.schema.json()})
    return current_table(spark, name)


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """The table that the last finished run stored under ``name``."""
    store = SnapshotTable(spark, table_dir(spark, name))
    head = store.latest()
    if head is None:
        raise FileNotFoundError(f"no stored table {name}")
    rows = store.read("rows", head=head)
    return spark.createDataFrame([], T.StructType.fromJson(json.loads(head["columns"]))) if rows is None else rows


def read_stage(spark: SparkSession, path: str, required: list[str]) -> DataFrame:
    """A table that an earlier job stored; fails naming it, and every required column it lacks."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException as error:
        raise FileNotFoundError(f"no stored table at {path}") from error
    missing = [c for c in required if c not in table.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return table


def write_features_csv(df: DataFrame, path: str) -> None:
    """Feature rows as UTF-8 CSV with a header row, replacing earlier output.

    Doubles are written in full round-trip precision; NULL becomes an empty
    field.
    """
    (
        df.select(*FEATURE_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """Feature rows read back from CSV with the explicit feature schema."""
    return (
        spark.read.schema(FEATURE_SCHEMA)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )
