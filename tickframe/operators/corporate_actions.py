"""Splits and dividends: prices on one basis, and deliveries that disagree with the reports.

A delivered bar reflects the splits up to the day of its download. Prices from
different downloads of one ticker therefore only fit together after the later
events are applied. A ticker has few events, so they travel as one array per
ticker and every bar is adjusted where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.joins import bounded_broadcast
from tickframe.operators.panel import KEYS, ORDER, decide_latest
from tickframe.sources.tables import nan_to_null


def ticker_events(actions: DataFrame) -> DataFrame:
    """``ticker`` and ``events``, an array of ``(ex_date, kind, value)`` in time order.

    Events are reported again with corrected values; the latest report decides.
    Reports without a positive value are left out.
    """
    usable = nan_to_null(actions, ["value"]).where("value > 0")
    latest = F.max(F.struct("reported_at", "action_id", "value"))["value"]
    decided = usable.groupBy("ticker", "ex_date", "kind").agg(latest.alias("value"))
    return decided.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("ex_date", "kind", "value"))).alias("events"))


def _utc_day(time: str) -> Column:
    return F.to_date(F.to_utc_timestamp(time, F.current_timezone()))


def _adjusted(price: Column, applies) -> Column:
    """``price`` after every event of the row for which ``applies`` holds."""
    after = F.aggregate(
        F.filter("events", applies),
        price,
        lambda p, e: F.when(e["kind"] == "split", p / e["value"]).otherwise(p * (1 - e["value"])),
    )
    return F.coalesce(after, price)


def rebased_prices(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """The close of every ticker and day on today's split and dividend basis.

    The latest delivery of a day decides. Its ``close`` is divided by the splits
    after the day of the download and reduced by the dividends after the trading
    day. ``adj_close`` is passed on as delivered.
    """
    decided = decide_latest(bars.select(*KEYS, "close", "adj_close", *ORDER)).where("close is not null")
    dated = decided.withColumn("fetched", _utc_day("fetched_at")).join(bounded_broadcast(ticker_events(actions)), "ticker", "left")
    later = lambda e: ((e["kind"] == "split") & (e["ex_date"] > F.col("fetched"))) | ((e["kind"] == "dividend") & (e["ex_date"] > F.col("date")))
    return dated.select(*KEYS, "adj_close", _adjusted(F.col("close"), later).alias("rebased_close"))


def weekly_bars(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Open, high, low, close and volume per ticker and week on today's split basis.

    The latest delivery of a day decides. Its prices are divided, and its volume
    multiplied, by the splits after the day of the download; dividends are left
    out. NaN and prices of 0 count as missing. ``week`` is a Monday, ``days`` the
    number of days with a close; weeks without a close are left out.
    """
    prices = ["open", "high", "low", "close"]
    decided = nan_to_null(decide_latest(bars.select(*KEYS, *prices, "volume", *ORDER)), [*prices, "volume"])
    dated = decided.withColumn("fetched", _utc_day("fetched_at")).join(bounded_broadcast(ticker_events(actions)), "ticker", "left")
    later = lambda e: (e["kind"] == "split") & (e["ex_date"] > F.col("fetched"))
    traded = F.aggregate(F.filter("events", later), F.col("volume"), lambda v, e: v * e["value"])
    daily = dated.select(
        *KEYS,
        *(_adjusted(F.when(F.col(c) != 0, F.col(c)), later).alias(c) for c in prices),
        F.coalesce(traded, "volume").alias("volume"),
    )

    def dated_price(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct("date", c))

    weekly = daily.groupBy("ticker", F.date_trunc("week", "date").cast("date").alias("week")).agg(
        F.min(dated_price("open"))["open"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(dated_price("close"))["close"].alias("close"),
        F.sum("volume").alias("volume"),
        F.count("close").alias("days"),
    )
    return weekly.where("days > 0")


def adjustment_conflicts(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Delivered bars that disagree with the reported events, one row per bar and ``problem``.

    ``dividend``: the adjusted close is more than a cent off the close less the
    dividends between the trading day and the download. ``split``: the close is
    more than 10% off the previous delivery of the same day, after the splits
    between the two downloads.
    """
    priced = bars.where("close > 0 and adj_close > 0").dropDuplicates(["date", "ticker", "download_id"])
    previous = F.lag(F.struct("close", "fetched")).over(Window.partitionBy(*KEYS).orderBy(*ORDER))
    dated = priced.withColumn("fetched", _utc_day("fetched_at")).withColumn("previous", previous)
    dated = dated.join(bounded_broadcast(ticker_events(actions)), "ticker", "left")

    def between(kind: str, start: Column):
        return lambda e: (e["kind"] == kind) & (e["ex_date"] > start) & (e["ex_date"] <= F.col("fetched"))

    paid = _adjusted(F.col("close"), between("dividend", F.col("date")))
    split = _adjusted(F.col("previous.close"), between("split", F.col("previous.fetched")))
    found = F.array_compact(
        F.array(
            F.when(F.abs(F.col("adj_close") - paid) > 0.01, F.struct(F.lit("dividend").alias("problem"), F.col("adj_close").alias("delivered"), paid.alias("expected"))),
            F.when(F.abs(F.col("close") - split) > 0.1 * split, F.struct(F.lit("split").alias("problem"), F.col("close").alias("delivered"), split.alias("expected"))),
        )
    )
    return dated.select(*KEYS, "download_id", F.inline(found))


def membership_returns(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Mean return per day of the index members of that day and of today's members.

    ``prices`` has ``date``, ``ticker`` and ``rebased_close``; ``listings`` has
    the download ``ticker`` of each membership with its dates. A ticker counts
    once per group and day. The difference between the two means is the
    survivorship bias of a study that uses today's members only.
    """
    order = Window.partitionBy("ticker").orderBy("date")
    ret = F.col("rebased_close") / F.lag("rebased_close").over(order) - 1
    spells = listings.groupBy("ticker").agg(F.collect_list(F.struct("date_added", "date_removed")).alias("spells"))
    known = prices.where("rebased_close > 0").withColumn("ret", ret).where("ret is not null").join(bounded_broadcast(spells), "ticker")
    then = F.exists("spells", lambda s: (s["date_added"].isNull() | (s["date_added"] <= F.col("date"))) & (s["date_removed"].isNull() | (s["date_removed"] > F.col("date"))))
    now = F.exists("spells", lambda s: s["date_removed"].isNull())
    groups = known.select("date", "ret", then.alias("was"), now.alias("is")).where("was or is")
    return groups.groupBy("date").agg(
        F.count_if("was").alias("then_tickers"),
        F.avg(F.when(F.col("was"), F.col("ret"))).alias("then_ret"),
        F.count_if("is").alias("now_tickers"),
        F.avg(F.when(F.col("is"), F.col("ret"))).alias("now_ret"),
    )
