"""Finding benchmark passages in training documents by winnowing.

Of every few consecutive six-word hashes of a text only the smallest is kept as
a fingerprint. Any ten words that a document shares with a benchmark item then
share a fingerprint too, so a join of fingerprints misses no such passage. The
documents it finds, usually few, are compared with the items window by window,
which extends each hit to all words of the shared passage.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.joins import bounded_broadcast
from tickframe.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words are runs of digits, ASCII letters and all characters beyond ASCII. In lower-cased text, these stand between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Words of a shared passage that always counts, and of a hashed gram.
WINDOW_WORDS, GRAM_WORDS = 10, 6


def words_of(text: str) -> Column:
    """The words of a text column with A-Z in lower case; none for null."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _runs(words: Column, size: int, make) -> Column:
    """``make`` of each ``size`` consecutive words, in order; empty where there are fewer."""
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    return F.when(F.size(words) >= size, F.transform(starts, lambda i: make(F.slice(words, i, size)))).otherwise(F.array())


def _fingerprints(texts: DataFrame, keys: list[str], short: list[int]) -> DataFrame:
    """``keys`` and ``print``: winnowed gram hashes, and those of every run as long as a short item; null for a text without any.

    Grams are a column of their own: inside the next step they would be hashed anew for every window.
    """
    grams = texts.select(*keys, "words", _runs(F.col("words"), GRAM_WORDS, F.xxhash64).alias("grams"))
    winnowed = _runs(F.col("grams"), WINDOW_WORDS - GRAM_WORDS + 1, F.array_min)
    runs = (_runs(F.col("words"), n, F.xxhash64) for n in short)
    return grams.select(*keys, F.explode_outer(F.array_distinct(F.concat(winnowed, *runs))).alias("print"))


def _windows(words: Column, size: int) -> Column:
    """Start and end of each run of ``size`` words, with its text."""
    texts = _runs(words, size, lambda run: F.array_join(run, " "))
    return F.transform(texts, lambda text, i: F.struct(i.alias("start"), (i + size).alias("stop"), text.alias("window")))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stands in a benchmark, one row per row of ``documents``.

    A window is ten consecutive words of an item, or a whole item of fewer
    words. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside some
    occurrence of a window), ``n_items`` (items with an occurring window),
    ``items_sha256`` (hex digest of their ids, sorted as strings and joined by
    commas) and ``contaminated`` (``n_hit > 0``). Null texts have no words, and
    items without words match nothing. Rows that repeat a ``doc_id`` share its
    hits; a row without an id has none.
    """
    items = cut_lineage(benchmark.select("item_id", words_of("text").alias("words")).where(F.size("words") > 0))
    short = [r.n for r in items.select(F.size("words").alias("n")).where(F.col("n") < WINDOW_WORDS).distinct().collect()]
    words = F.col("words")

    wanted = _fingerprints(items, [], []).dropna().union(
        items.where(F.size(words) < WINDOW_WORDS).select(F.xxhash64(words))
    )
    texts = documents.select("doc_id", "text")
    read = texts.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of("text").alias("words"))
    prints = _fingerprints(read.withColumn("n_words", F.size("words").cast("long")), ["row", "doc_id", "n_words"], short)
    marked = prints.join(bounded_broadcast(cut_lineage(wanted.distinct().withColumn("found", F.lit(True)))), "print", "left")
    # One row per document, put together before anything is shuffled.
    judged = cut_lineage(marked.groupBy("row", "doc_id", "n_words").agg(F.max("found").alias("found")))
    suspects = cut_lineage(judged.where("found").select("doc_id").distinct())

    own = F.explode(F.when(F.size(words) >= WINDOW_WORDS, _runs(words, WINDOW_WORDS, lambda run: F.array_join(run, " "))).otherwise(F.array(F.array_join(words, " "))))
    windows = cut_lineage(items.select("item_id", own.alias("window")).distinct())
    numbered = windows.select("window").distinct().withColumn("window_id", F.xxhash64("window"))
    again = texts.join(bounded_broadcast(suspects), "doc_id").select("doc_id", words_of("text").alias("words"))
    runs = F.concat(*(_windows(words, n) for n in [WINDOW_WORDS, *short]))
    hits = cut_lineage(
        again.select("doc_id", F.inline(runs)).join(bounded_broadcast(cut_lineage(numbered)), "window").select("doc_id", "start", "stop", "window_id")
    )

    # A window adds the words beyond those that earlier ones in the document have covered.
    earlier = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("stop").over(earlier), F.lit(0)))
    added = F.greatest(F.lit(0), F.col("stop") - reached)
    covered = hits.select("doc_id", added.alias("added")).groupBy("doc_id").agg(F.sum("added").alias("n_hit"))
    found = hits.select("doc_id", "window_id").distinct().join(windows.select(F.xxhash64("window").alias("window_id"), "item_id"), "window_id")
    listed = found.select("doc_id", F.col("item_id").cast("string").alias("item")).distinct().groupBy("doc_id").agg(F.sort_array(F.collect_list("item")).alias("items"))

    lists = F.coalesce("items", F.array().cast("array<string>"))
    return (
        judged.select("doc_id", "n_words")
        .join(covered.join(listed, "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(lists).cast("long").alias("n_items"),
            F.sha2(F.array_join(lists, ","), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        )
    )
