"""Streaming price panel and feature table.

Bar files are read with Structured Streaming as they land. The price panel
keeps, in Spark's state store keyed by (date, ticker), the deciding row seen so
far (greatest fetched_at, then download_id); each micro-batch emits the keys
it changed (update mode) and a ``foreachBatch`` sink merges them into the
stored months they belong to. The feature stream hands each micro-batch of raw rows to the
same incremental refresh the batch job uses.

Both sinks record the micro-batch id in their commit record and skip a batch
that is already committed, so a restart from the streaming checkpoint neither
loses nor double-applies a batch (and the merge rule is idempotent anyway).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators import refresh
from tickframe.sources.snapshots import SnapshotTable
from tickframe.sources.tables import BAR_FIELDS, BARS_SCHEMA, nan_to_null

# Keeps the state on local disks; the default store holds every key on the heap.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_bar_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str = "*.parquet",
    files_per_trigger: int | None = 1,
    recursive: bool = False,
) -> DataFrame:
    """Raw bar rows of the Parquet files in ``source_dir`` as a stream, NaN read as NULL.

    ``recursive`` also picks up files in subfolders (for example one folder
    per delivered batch). A micro-batch takes ``files_per_trigger`` files, or
    with None all that have arrived.
    """
    reader = (
        spark.readStream.schema(BARS_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", str(recursive).lower())
    )
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return nan_to_null(reader.parquet(source_dir), BAR_FIELDS)


def _already_committed(store: SnapshotTable, epoch: int) -> bool:
    head = store.latest()
    return head is not None and head["epoch"] is not None and int(head["epoch"]) >= epoch


def start_price_panel(
    spark: SparkSession, bars_stream: DataFrame, store_root: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the streaming price panel; state is keyed by (date, ticker)."""
    best = F.max(F.struct("fetched_at", "download_id", "adj_close")).alias("_best")
    decided = bars_stream.groupBy("date", "ticker").agg(best).select(
        "date", "ticker", "_best.adj_close", "_best.download_id", "_best.fetched_at"
    )
    store = SnapshotTable(spark, store_root)

    def sink(batch: DataFrame, epoch: int) -> None:
        if _already_committed(store, epoch):
            return
        refresh.upsert_batch(store, batch, "panel", refresh.PRICE_COLUMNS, int(epoch))

    writer = decided.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings that it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def price_panel(store_root: str, spark: SparkSession) -> DataFrame | None:
    """The committed panel: one row per (date, ticker) that has a price."""
    panel = SnapshotTable(spark, store_root).read("panel")
    if panel is None:
        return None
    return panel.where(F.col("adj_close").isNotNull()).select(
        "date", "ticker", "adj_close", "fetched_at", "download_id"
    )


def start_feature_updates(
    spark: SparkSession,
    bars_stream: DataFrame,
    listings: DataFrame,
    store_root: str,
    checkpoint_dir: str,
    as_of: dt.date,
    days: int,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming feature table: each micro-batch is merged and its tickers recomputed."""
    store = SnapshotTable(spark, store_root)

    def sink(batch: DataFrame, epoch: int) -> None:
        if _already_committed(store, epoch):
            return
        refresh.apply_arrivals(store, batch, listings, as_of, days, epoch=int(epoch))

    writer = bars_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
