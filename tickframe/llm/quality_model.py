"""Text quality as perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of four consecutive
characters. Characters are UTF-16 units, so four of them fill one 64-bit number
exactly and every script is told apart. The runs of four are counted over all
documents, with how often trusted ones hold each; their chances are computed by
joins sharded by run, in which no key meets more than 65,536 rows.

The most frequent runs, a fixed number, are sent to the texts and cover nearly
all of each. The others are joined with the documents that hold them. None of
those can be a hot key, because every more frequent run was sent. A document is
rejected when its perplexity lies beyond a high quantile of trusted documents
of its language that the model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.words import small_slices
from tickframe.operators.joins import bounded_broadcast
from tickframe.session import cut_lineage

ORDER, UNIT_BITS = 4, 16

# The most frequent runs of the corpus, whose chances are sent to every task: 12 bytes each.
SENT_RUNS = 1 << 19

# One trusted document in so many sets the thresholds and is kept from the counts.
HELD_OUT = 5

# Characters of average text that every document is credited with, so that a few odd letters do not condemn a short one.
CREDIT = 60


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every run of four characters as one number, digits read as 0, and the number of runs of each text."""
    encoded = [(text or "").encode("utf-16-le") for text in texts.to_pylist()]
    lengths = np.array([len(text) // 2 for text in encoded], np.int64)
    units = np.frombuffer(b"".join(encoded), np.uint16).astype(np.uint64)
    units[(units >= 48) & (units < 58)] = 48
    sizes = np.maximum(lengths - ORDER + 1, 0)
    if not sizes.sum():
        return units[:0].view(np.int64), sizes
    runs = np.zeros(len(units) - ORDER + 1, np.uint64)
    for k in range(ORDER):
        runs = runs << np.uint64(UNIT_BITS) | units[k : k + len(runs)]
    # A run must end in the text in which it starts.
    left = np.repeat(np.cumsum(lengths), lengths)[: len(runs)] - np.arange(len(runs))
    return runs[left >= ORDER].view(np.int64), sizes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run occurs in some texts, and how often in trusted ones."""
    for batch in batches:
        for part in small_slices(batch, "text"):
            runs, sizes = _runs(part.column("text"))
            trusted = np.repeat(part.column("trusted").to_numpy(zero_copy_only=False).astype(bool), sizes)
            for chosen, weight in ((trusted, 1), (~trusted, 0)):
                found, n = np.unique(runs[chosen], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n), pa.array(n * weight)], ["run", "everywhere", "n"])


def _discounts(counts: DataFrame) -> list[float]:
    """Kneser-Ney discounts for counts of 1, 2 and more, from how many runs occur 1 to 4 times."""
    seen = dict(counts.where("n between 1 and 4").groupBy("n").count().collect())
    n = [seen.get(k, 0) for k in range(1, 5)]
    if 0 in n:
        return [0.5, 0.75, 0.9]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]


def chances(counts: DataFrame, size: int = ORDER) -> DataFrame:
    """``run`` and ``chance``: how likely its last character follows the others.

    ``counts`` has every ``run`` of ``size`` characters to be judged and its count
    ``n`` in trusted text, which may be 0.
    """
    one, two, more = _discounts(counts)
    held = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
    context = Window.partitionBy(F.shiftrightunsigned("run", UNIT_BITS))
    total = F.sum("n").over(context)
    shares = counts.select(
        "run",
        F.when(total > 0, (F.col("n") - held) / total).otherwise(0.0).alias("own"),
        F.when(total > 0, F.sum(held).over(context) / total).otherwise(1.0).alias("back"),
    )
    if size == 1:
        return shares.select("run", (F.col("own") + F.col("back") / (1 << UNIT_BITS)).alias("chance"))
    ending = F.col("run").bitwiseAND(F.lit((1 << UNIT_BITS * (size - 1)) - 1))
    # Shorter runs count in how many different longer ones they end.
    shorter = cut_lineage(counts.groupBy(ending.alias("run")).agg(F.count_if(F.col("n") > 0).alias("n")))
    lower = chances(shorter, size - 1).toDF("ending", "lower")
    return shares.withColumn("ending", ending).join(lower, "ending").select("run", (F.col("own") + F.col("back") * F.col("lower")).alias("chance"))


class Sent(NamedTuple):
    """Runs in ascending order and the natural log of their chances."""

    runs: np.ndarray
    logs: np.ndarray


def _score(sent):
    """The loss of each text over the runs that were sent, and its other runs with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = sent.value
        for batch in batches:
            for part in small_slices(batch, "text"):
                runs, sizes = _runs(part.column("text"))
                at = np.minimum(np.searchsorted(known, runs), max(len(known) - 1, 0))
                found = known[at] == runs if len(known) else np.zeros(len(runs), bool)
                text = np.repeat(np.arange(len(sizes)), sizes)
                loss = -np.bincount(text[found], logs[at[found]], minlength=len(sizes)) if len(known) else np.zeros(len(sizes))
                others = np.concatenate([[0], np.cumsum(np.bincount(text[~found], minlength=len(sizes)))]).astype(np.int32)
                columns = {"loss": pa.array(loss), "n_runs": pa.array(sizes), "others": pa.ListArray.from_arrays(pa.array(others), pa.array(runs[~found]))}
                scored = part.drop_columns(["text"])
                for name, values in columns.items():
                    scored = scored.append_column(name, values)
                yield scored

    return run


def losses(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """The other columns of ``texts``, ``n_runs`` and ``loss``, the negative log chance of the whole ``text``.

    ``trusted`` has the ``doc_id`` of the documents whose runs are counted.
    """
    marked = texts.select("doc_id", "text").join(bounded_broadcast(trusted.withColumn("trusted", F.lit(True))), "doc_id", "left")
    counted = marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")).mapInArrow(_count, "run long, everywhere long, n long")
    counts = cut_lineage(counted.groupBy("run").agg(F.sum("everywhere").alias("everywhere"), F.sum("n").alias("n")))
    judged = cut_lineage(chances(counts.select("run", "n")).select("run", F.log("chance").alias("log")))
    frequent = counts.orderBy(F.desc("everywhere"), "run").limit(SENT_RUNS).select("run")
    table = judged.join(frequent, "run", "left_semi").toArrow().sort_by("run")
    sent = Sent(table["run"].to_numpy(), table["log"].to_numpy().astype(np.float32))

    others = [f for f in texts.schema.fields if f.name != "text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + ["loss double, n_runs long, others array<long>"])
    scored = texts.select(*(f.name for f in others), "text").mapInArrow(_score(texts.sparkSession.sparkContext.broadcast(sent)), schema)
    scored = cut_lineage(scored.withColumn("row", F.monotonically_increasing_id()))
    rest = scored.select("row", F.explode("others").alias("run")).join(judged, "run").groupBy("row").agg(F.sum("log").alias("more"))
    return scored.join(rest, "row", "left").withColumn("loss", F.col("loss") - F.coalesce("more", F.lit(0.0))).drop("row", "others", "more")


def score_quality(documents: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99, slack: float = 1.1) -> DataFrame:
    """Perplexity of every document and whether it is kept, one row per row of ``documents``.

    ``trusted_ids`` has the ``doc_id`` of trusted documents. Returns ``doc_id``,
    ``lang``, ``n_runs`` (scored characters), ``perplexity`` (per character;
    null for texts under four characters), ``threshold`` (``slack`` times the
    quantile of the language, or of all languages where it has no trusted text
    held out) and ``kept``. Null and very short texts are kept, as is everything
    when no text is trusted.
    """
    texts = documents.select("doc_id", "lang", "text")
    ids = cut_lineage(trusted_ids.select("doc_id").distinct())
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    scored = cut_lineage(losses(texts, ids.where(~held_out)))
    judged = scored.where(held_out).join(bounded_broadcast(ids), "doc_id", "left_semi").where("n_runs > 0")
    average = F.sum("loss") / F.sum("n_runs")
    means = judged.groupBy("lang").agg(average.alias("mean"))
    overall = judged.agg(average.alias("mean_all"))

    def credited(df: DataFrame) -> DataFrame:
        with_mean = df.join(means.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")), "left").drop("of").join(F.broadcast(overall))
        mean = F.coalesce("mean", "mean_all", F.lit(0.0))
        return with_mean.withColumn("perplexity", F.when(F.col("n_runs") > 0, F.exp((F.col("loss") + CREDIT * mean) / (F.col("n_runs") + CREDIT))))

    reference = credited(judged)
    limit = F.percentile_approx("perplexity", quantile, 10_000) * slack
    limits = reference.groupBy("lang").agg(limit.alias("limit")).withColumnRenamed("lang", "of")
    threshold = F.coalesce("limit", "limit_all")
    return (
        credited(scored)
        .join(limits, F.col("lang").eqNullSafe(F.col("of")), "left")
        .join(F.broadcast(reference.agg(limit.alias("limit_all"))))
        .select("doc_id", "lang", "n_runs", "perplexity", threshold.alias("threshold"), F.coalesce(F.col("perplexity") <= threshold, F.lit(True)).alias("kept"))
    )
