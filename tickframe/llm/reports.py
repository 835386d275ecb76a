"""Each corpus operation applied to a folder of stored tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.credentials import find_credentials, starter_findings
from tickframe.llm.decontamination import benchmark_overlap
from tickframe.llm.line_duplicates import drop_repeated_lines
from tickframe.llm.main_text import main_text
from tickframe.llm.mixture import mix_sources
from tickframe.llm.near_duplicates import near_duplicates
from tickframe.llm.packing import pack_documents
from tickframe.llm.periodic_runs import collapse_periodic_runs
from tickframe.llm.quality_model import score_quality
from tickframe.llm.repeated_passages import drop_repeated_passages
from tickframe.llm.url_filter import judge_urls
from tickframe.llm.vector_codes import compress_vectors
from tickframe.llm.vector_search import nearest_vectors
from tickframe.operators.joins import bounded_broadcast
from tickframe.session import cut_lineage
from tickframe.sources.tables import table_path

# Verdict and host/path of each entry of the crawl's address lists.
URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the address lists let each crawled page in, and by which rule."""
    pages = _read(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document and whether it is the one to keep."""
    return near_duplicates(_read(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, sources weighted 3, 1, 2 in turn."""
    return mix_sources(_read(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def vocabulary_file() -> str:
    """The byte-pair vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return pack_documents(_read(spark, tables_dir, "documents"), vocabulary_file())


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words and items of the benchmark stand in each document."""
    return benchmark_overlap(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return main_text(_read(spark, tables_dir, "pages"))


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that people labelled good and not toxic."""
    return _read(spark, tables_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is kept."""
    return score_quality(_read(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir))


def leaked_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every possible credential in the documents, judged by a forest trained on the starter findings."""
    return find_credentials(_read(spark, tables_dir, "documents"), starter_findings(spark))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one, by inner product."""
    return nearest_vectors(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def texts_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    return drop_repeated_lines(_read(spark, tables_dir, "documents"))


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Number of periodic runs per document, the longest one, and digests of all runs and of the text without repeats."""
    found = collapse_periodic_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col("longest")[c].alias(c) for c in ("start", "length", "period")),
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-part codes of all vectors with the error of each and of all with its label, and a digest of the codebooks."""
    codes, entries = compress_vectors(_read(spark, tables_dir, "embeddings"), also=("label",))
    digest = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    by_label = cut_lineage(codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    joined = codes.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("same")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def texts_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document goes because 400 bytes of it stand elsewhere too, and a digest of the rest."""
    left = drop_repeated_passages(_read(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
