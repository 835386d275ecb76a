"""Labelled data sets: ordering, splitting, sampling and summaries.

Row order carries meaning in a time-series split, but Spark gives no order
promise, so ``(date, ticker)`` stays on every row and every position is
computed from it. A global ``row_number`` would run in a single task; instead
positions come from two levels: a running total over the counts per date and
beginning of the ticker, plus a ``row_number`` inside each of these groups.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.labels import CLASS_NAMES, CLASSES, binary_up, class_name, movement_label
from tickframe.operators.indicators import INDICATOR_COLUMNS, series_window

# The thirteen model inputs, in order: every indicator except the same-day
# return, from which the label derives.
MODEL_INPUTS = [c for c in INDICATOR_COLUMNS if c != "ret_1d"]

TRAIN_FRACTION = 0.8
SAMPLE_CAP = 25_000
SEED = 42


def with_label(df: DataFrame, ret: str = "ret_1d") -> DataFrame:
    """Add the same-day move class ``label``."""
    return df.withColumn("label", movement_label(ret))


def next_day_rows(features: DataFrame, by: str = "ticker", order: str = "date") -> DataFrame:
    """Complete feature rows labelled by the move of the ticker's next row.

    Adds ``next_date`` and ``next_ret``, the next row's date and one-day return;
    a ticker's last row has none and is dropped.
    """
    following = series_window(by, order)
    staged = features.withColumns({"next_date": F.lead(order).over(following), "next_ret": F.lead("ret_1d").over(following)})
    complete = staged.dropna(how="any", subset=["adj_close", *INDICATOR_COLUMNS, "next_ret"])
    return complete.withColumn("label", movement_label("next_ret"))


def next_day_labels(features: DataFrame) -> DataFrame:
    """Keys, next return and next-day move class of the complete rows."""
    return next_day_rows(features).select("date", "ticker", "next_ret", "label")


def with_up_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("up", binary_up("label"))


def with_class_name(df: DataFrame) -> DataFrame:
    return df.withColumn("name", class_name("label"))


def assemble_features(df: DataFrame, inputs: list[str] = MODEL_INPUTS, out: str = "features") -> DataFrame:
    """Model inputs gathered into one ``array<double>`` column, in ``inputs`` order."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in inputs]))


def _offsets(df: DataFrame, date: str) -> DataFrame:
    """Per date and ``_start``: rows before them (``_offset``) and the grand total (``_total``).

    The table is bounded by the calendar times the two-letter beginnings of
    tickers, and is ordered in one small task.
    """
    counted = df.groupBy(date, "_start").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(date, "_start").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(date, "_start").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counted.select(
        date,
        "_start",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("_total"),
    )


def _positioned(df: DataFrame, date: str, tie: str) -> DataFrame:
    started = df.withColumn("_start", F.substring(tie, 1, 2))
    within = Window.partitionBy(date, "_start").orderBy(tie)
    return (
        started.join(_offsets(started, date), [date, "_start"])
        .withColumn("position", (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_start")
    )


def chronological_position(df: DataFrame, date: str = "date", tie: str = "ticker") -> DataFrame:
    """Add ``position``: 1-based rank by ``date`` then ``tie``, with no gaps.

    A day of the whole market is never sorted in one task: rows are ranked among
    those of their date whose ``tie`` begins with the same two characters, which
    keeps the order, and a table of counts tells how many rows come before.
    """
    return _positioned(df, date, tie).drop("_offset", "_total")


def train_rows_for(n: int, fraction: float = TRAIN_FRACTION) -> int:
    """Training rows of an ``n``-row chronological split: ``floor(fraction * n)``."""
    return int(math.floor(n * fraction))


def chronological_split(
    df: DataFrame, fraction: float = TRAIN_FRACTION, date: str = "date", tie: str = "ticker"
) -> DataFrame:
    """Add ``position`` and ``split``: the first ``floor(fraction n)`` rows train, the rest test.

    Never random; the cut may fall inside a day, ties broken by ticker.
    """
    cut = F.floor(F.col("_total") * F.lit(fraction))
    return (
        _positioned(df, date, tie)
        .withColumn("split", F.when(F.col("position") <= cut, "train").otherwise("test"))
        .drop("_offset", "_total")
    )


def uniform_key(seed: int, *cols: str):
    """A pseudo-random value in [0, 1) fixed by ``seed`` and the row's keys."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.abs(h % F.lit(1 << 52)).cast("double")) / F.lit(float(1 << 52))


def capped_sample(
    df: DataFrame, cap: int = SAMPLE_CAP, seed: int = SEED, keys: tuple[str, ...] = ("date", "ticker")
) -> DataFrame:
    """Exactly ``min(n, cap)`` distinct rows, uniformly without replacement.

    Every row gets a seeded pseudo-random key; the rows with the ``cap``
    smallest keys form the sample, so a rerun with the same seed and data
    returns the same rows. To keep the final top-k small whatever ``n`` is,
    rows are first filtered (in parallel) to keys below a bound that leaves
    about ``cap`` plus twelve standard deviations of rows; if that ever leaves
    fewer than ``cap`` rows the filter is dropped, so the result stays exact.
    """
    keyed = df.withColumn("_u", uniform_key(seed, *keys))
    n = keyed.count()
    want = min(n, cap)
    if want == 0:
        return keyed.limit(0).drop("_u")
    bound = min(1.0, (cap + 12.0 * math.sqrt(cap) + 64.0) / n)
    candidates = keyed.where(F.col("_u") < F.lit(bound)) if bound < 1.0 else keyed
    if bound < 1.0 and candidates.count() < want:
        candidates = keyed
    return candidates.orderBy("_u", *keys).limit(want).drop("_u")


def class_distribution(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows and share per class 0, 1, 2 (absent classes give 0), in one aggregate."""
    counts = df.agg(
        *[F.count_if(F.col(label) == c).alias(f"n{c}") for c in CLASSES], F.count(F.lit(1)).alias("n")
    )
    rows = F.stack(
        F.lit(len(CLASSES)),
        *[x for c in CLASSES for x in (F.lit(c), F.lit(CLASS_NAMES[c]), F.col(f"n{c}"))],
    ).alias("label", "name", "rows")
    return counts.select(rows, "n").select(
        F.col("label").cast("int"),
        "name",
        F.col("rows").cast("long"),
        F.coalesce(F.try_divide(F.col("rows"), F.col("n")), F.lit(0.0)).cast("double").alias("share"),
    )


def dataset_overview(df: DataFrame, n_inputs: int = len(MODEL_INPUTS), fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Rows, inputs, split sizes, distinct trading days and tickers, in one row."""
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("date").alias("trading_days"),
        F.count_distinct("ticker").alias("tickers"),
    )
    train = F.floor(F.col("rows") * F.lit(fraction)).cast("long")
    return stats.select(
        F.col("rows").cast("long"),
        F.lit(n_inputs).cast("int").alias("features"),
        train.alias("train_rows"),
        (F.col("rows") - train).cast("long").alias("test_rows"),
        F.col("trading_days").cast("long"),
        F.col("tickers").cast("long"),
    )


def balanced_class_weights(train: DataFrame, label: str = "label", n_classes: int = len(CLASSES)) -> DataFrame:
    """``weight = n / (n_classes * n_c)`` per class present in ``train``."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        F.col(label).cast("int").alias("label"),
        F.col("rows").cast("long"),
        (total / (F.lit(float(n_classes)) * F.col("rows"))).cast("double").alias("weight"),
    )


def with_class_weights(train: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """Attach balanced weights to each training row (the class table has at most three rows)."""
    weights = balanced_class_weights(train, label).select(F.col("label").alias(label), F.col("weight").alias(out))
    return train.join(F.broadcast(weights), label)
