"""From raw documents to packed training tokens.

``STAGES`` names the steps in order. Each takes ``(spark, docs, tables_dir)``
and returns the documents it lets through, with the columns of ``docs``; the
last one returns packed token rows. ``run`` applies them to a folder of tables
and writes each result under the shared checkpoint folder, so that a step reads
finished files and a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.decontamination import benchmark_overlap
from tickframe.llm.frames import spare_name
from tickframe.llm.mixture import mix_sources
from tickframe.llm.near_duplicates import near_duplicates
from tickframe.llm.packing import pack_documents
from tickframe.llm.quality_model import score_quality
from tickframe.llm.reports import trusted_documents, vocabulary_file
from tickframe.operators.joins import bounded_broadcast
from tickframe.session import cut_lineage, run_dir
from tickframe.sources.tables import table_path


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells all rows apart, and its name.

    Ids may repeat or be missing. The rows are stored with their numbers, so
    that every later read sees the same ones.
    """
    row, path = spare_name(docs, "row"), run_dir(spark, "rows")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), row


def _by_row(numbered: DataFrame, row: str) -> DataFrame:
    """The documents with their row number as ``doc_id``."""
    return numbered.withColumn("doc_id", F.col(row)).drop(row)


def _without(numbered: DataFrame, row: str, rejected: DataFrame) -> DataFrame:
    """The documents whose row number is not among the ``doc_id`` of ``rejected``."""
    rows = cut_lineage(rejected.select(F.col("doc_id").alias(row)))
    return numbered.join(bounded_broadcast(rows), row, "left_anti").drop(row)


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    numbered, row = _numbered(spark, docs)
    ids = bounded_broadcast(cut_lineage(trusted_documents(spark, tables_dir).distinct()))
    trusted = numbered.join(ids, "doc_id", "left_semi").select(F.col(row).alias("doc_id"))
    return _without(numbered, row, score_quality(_by_row(numbered, row), trusted).where(~F.col("kept")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 or more."""
    numbered, row = _numbered(spark, docs)
    return _without(numbered, row, near_duplicates(_by_row(numbered, row), percent=80).where(~F.col("kept")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    numbered, row = _numbered(spark, docs)
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return _without(numbered, row, benchmark_overlap(_by_row(numbered, row), benchmark).where("contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares."""
    numbered, row = _numbered(spark, docs)
    copies = spare_name(numbered, "copies")
    taken = mix_sources(_by_row(numbered, row)).where("copies > 0").select(F.col("doc_id").alias(row), F.col("copies").alias(copies))
    mixed = numbered.join(bounded_broadcast(cut_lineage(taken)), row)
    return mixed.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in rows of equal length."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixture", mix_to_weights),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed training tokens from the ``documents`` table."""
    docs, folder = spark.read.parquet(table_path(tables_dir, "documents")), run_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
