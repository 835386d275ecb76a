"""Data-quality checks and accounting over raw downloads.

All of these are grouped aggregates or equi-joins. Where a join key is shared
by a large share of the rows (the benchmark is requested in every download),
the join is keyed on something rarer so no key fans out into all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.panel import KEYS, ORDER
from tickframe.sources.tables import BAR_FIELDS, clean_double

PRICE_FIELDS = ["open", "high", "low", "close", "adj_close"]


def revision_audit(bars: DataFrame) -> DataFrame:
    """(date, ticker) pairs whose adjusted close took two or more distinct values.

    ``first_adj`` is from the earliest download (fetched_at, then id),
    ``last_adj`` from the latest; ``ratio = last / first`` (NULL when first is 0).
    """
    priced = bars.where(F.col("adj_close").isNotNull())
    order = F.struct(*[F.col(c) for c in ORDER])
    stats = priced.groupBy(*KEYS).agg(
        F.count_distinct("adj_close").alias("versions"),
        F.min_by("adj_close", order).alias("first_adj"),
        F.max_by("adj_close", order).alias("last_adj"),
    )
    return stats.where(F.col("versions") >= 2).select(
        *KEYS,
        F.col("versions").cast("long"),
        "first_adj",
        "last_adj",
        F.try_divide(F.col("last_adj"), F.col("first_adj")).alias("ratio"),
    )


def history_coverage(bars: DataFrame, prices: DataFrame, warmup: int = 120) -> DataFrame:
    """Per ticker: span and size of its decided price history, raw rows and all-empty rows."""
    raw = bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.coalesce(*[F.col(c) for c in BAR_FIELDS]).isNull()).alias("all_null_rows"),
    )
    priced = prices.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("priced_rows")
    )
    joined = raw.join(priced, "ticker", "left")
    n = F.coalesce(F.col("priced_rows"), F.lit(0))
    return joined.select(
        "ticker",
        "first_date",
        "last_date",
        n.cast("long").alias("priced_rows"),
        F.greatest(n - F.lit(warmup), F.lit(0)).cast("long").alias("after_warmup"),
        F.col("raw_rows").cast("long"),
        F.col("all_null_rows").cast("long"),
    )


def batch_summary(downloads: DataFrame, bars: DataFrame) -> DataFrame:
    """Per download attempt: rows delivered, distinct pairs and tickers, repeats, missing tickers.

    Bars are reduced per (download, date, ticker) map-side first; a download's
    delivered tickers are bounded by what it requested.
    """
    per_pair = bars.groupBy("download_id", *KEYS).agg(F.count(F.lit(1)).alias("_copies"))
    per_download = per_pair.groupBy("download_id").agg(
        F.sum("_copies").alias("bar_rows"),
        F.count(F.lit(1)).alias("distinct_pairs"),
        F.count_distinct("ticker").alias("tickers_delivered"),
        F.collect_set("ticker").alias("_delivered"),
    )
    joined = downloads.join(per_download, "download_id", "left")
    rows = F.coalesce(F.col("bar_rows"), F.lit(0)).cast("long")
    pairs = F.coalesce(F.col("distinct_pairs"), F.lit(0)).cast("long")
    delivered = F.coalesce(F.col("_delivered"), F.array().cast("array<string>"))
    requested = F.coalesce(F.col("tickers"), F.array().cast("array<string>"))
    return joined.select(
        "download_id",
        "status",
        rows.alias("bar_rows"),
        pairs.alias("distinct_pairs"),
        F.coalesce(F.col("tickers_delivered"), F.lit(0)).cast("long").alias("tickers_delivered"),
        (rows - pairs).alias("repeated_rows"),
        F.array_sort(F.array_except(requested, delivered)).alias("missing_tickers"),
    )


def failed_retries(downloads: DataFrame, bars: DataFrame) -> DataFrame:
    """For each failed download, the earliest later ok download that covers its request.

    Covering means: requested later, every failed ticker in its list, and a
    date range that contains the failed one. Candidates are found by an
    equi-join on the failed download's *rarest* ticker (the one requested by
    the fewest ok downloads), so the benchmark that every download requests
    never fans out into all (failed, ok) pairs; full containment and the
    dates are then checked per candidate.
    """
    ok = downloads.where(F.col("status") == "ok").select(
        F.col("download_id").alias("ok_id"),
        F.col("requested_at").alias("ok_requested_at"),
        F.col("tickers").alias("ok_tickers"),
        F.col("start_date").alias("ok_start"),
        F.col("end_date").alias("ok_end"),
    )
    failed = downloads.where(F.col("status") == "failed").select("download_id", "requested_at", "tickers", "start_date", "end_date")
    ok_ticker_freq = ok.select(F.explode(F.array_distinct("ok_tickers")).alias("ticker")).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("freq")
    )
    failed_tickers = failed.select("download_id", F.explode(F.array_distinct("tickers")).alias("ticker"))
    rarest = (
        failed_tickers.join(ok_ticker_freq, "ticker", "left")
        .withColumn("freq", F.coalesce("freq", F.lit(0)))
        .groupBy("download_id")
        .agg(F.min_by("ticker", F.struct("freq", "ticker")).alias("probe_ticker"))
    )
    ok_by_ticker = ok.select("*", F.explode(F.array_distinct("ok_tickers")).alias("probe_ticker"))
    candidates = (
        failed.join(rarest, "download_id")
        .join(ok_by_ticker, "probe_ticker")
        .where(
            (F.col("ok_requested_at") > F.col("requested_at"))
            & (F.col("ok_start") <= F.col("start_date"))
            & (F.col("ok_end") >= F.col("end_date"))
            & (F.size(F.array_except("tickers", "ok_tickers")) == 0)
        )
    )
    first = candidates.groupBy("download_id").agg(
        F.min_by("ok_id", F.struct("ok_requested_at", "ok_id")).alias("retry_id")
    )
    delivered = bars.groupBy(F.col("download_id").alias("retry_id")).agg(F.count(F.lit(1)).alias("rows_delivered"))
    return (
        failed.select("download_id")
        .join(first, "download_id", "left")
        .join(delivered, "retry_id", "left")
        .select(
            "download_id",
            F.col("retry_id").isNotNull().alias("retried"),
            "retry_id",
            F.coalesce(F.col("rows_delivered"), F.lit(0)).cast("long").alias("rows_delivered"),
        )
    )


def price_gaps(prices: DataFrame, members: DataFrame) -> DataFrame:
    """Runs of trading days without a price between a member's first and last one.

    A trading day is one on which any ticker has a price. ``end_date`` is the
    trading day after the gap. A member without any price has one gap over all
    trading days, which ends on the day after the last one.
    """
    in_order = Window.orderBy("date")  # one row per trading day, bounded by the calendar
    calendar = prices.select("date").distinct().select(
        "date", F.row_number().over(in_order).alias("number"), F.lead("date").over(in_order).alias("following")
    )
    own = prices.join(members, "ticker", "left_semi").select("ticker", "date").join(calendar, "date")
    after = F.lead(F.struct("date", "number")).over(Window.partitionBy("ticker").orderBy("date"))
    inner = own.withColumn("after", after).where(F.col("after.number") > F.col("number") + 1)
    gaps = inner.select("ticker", F.col("following").alias("start_date"), F.col("after.date").alias("end_date"), (F.col("after.number") - F.col("number") - 1).cast("long").alias("days"))
    span = calendar.agg(F.min("date").alias("start_date"), F.date_add(F.max("date"), 1).alias("end_date"), F.count("*").alias("days")).where("days > 0")
    never = members.join(own.select("ticker").distinct(), "ticker", "left_anti").select("ticker")
    return gaps.union(never.crossJoin(F.broadcast(span)))


def backfill_requests(gaps: DataFrame, most: int = 50) -> DataFrame:
    """Downloads for the gaps: ``start_date``, ``end_date`` and at most ``most`` ``tickers`` each."""
    place = F.row_number().over(Window.partitionBy("start_date", "end_date").orderBy("ticker")) - 1
    dealt = gaps.withColumn("request", F.floor(place / most))
    return dealt.groupBy("start_date", "end_date", "request").agg(F.sort_array(F.collect_list("ticker")).alias("tickers")).drop("request")


def failure_reasons(df: DataFrame) -> F.Column:
    """Sorted distinct names of the checks a bar row fails; NaN counts as NULL."""
    c, a, h, lo = map(clean_double, ["close", "adj_close", "high", "low"])
    negative = F.lit(False)
    for f in PRICE_FIELDS + ["volume"]:
        negative = negative | F.coalesce(clean_double(f) < 0, F.lit(False))
    checks = [
        ("high_below_low", F.coalesce(h < lo, F.lit(False))),
        ("negative", negative),
        ("no_price", c.isNull() & a.isNull()),
        ("outside_range", F.coalesce((c > h) | (c < lo), F.lit(False)) & c.isNotNull() & h.isNotNull() & lo.isNotNull()),
        ("zero_price", F.coalesce(c == 0, F.lit(False)) | F.coalesce(a == 0, F.lit(False))),
    ]
    # The names above are in alphabetical order, so the kept ones come out sorted.
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def validate_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(passed, quarantined)``: rows passing every check unchanged, and failing rows with reasons."""
    checked = bars.withColumn("reasons", failure_reasons(bars))
    passed = checked.where(F.size("reasons") == 0).drop("reasons")
    failed = checked.where(F.size("reasons") > 0)
    return passed, failed
