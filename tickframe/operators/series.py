"""A caller's own function over the ordered price series of each ticker."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def apply_to_series(prices: DataFrame, function: Callable[[pd.Series], object], columns: str) -> DataFrame:
    """``date`` and ``ticker`` of every price row with the columns that ``function`` makes.

    ``function`` gets the ``adj_close`` values of one ticker in date order and
    returns a series, a table or a dict of lists of the same length, in the order
    of ``columns`` (such as ``"streak int, since_high int"``). Another length is an
    error. A ticker has one row per trading day, so its series fits a task.
    """
    made = T.StructType.fromDDL(columns)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        found = pd.DataFrame(function(rows["adj_close"]))
        if len(found) != len(rows):
            raise ValueError(f"{len(found)} values for the {len(rows)} prices of {rows['ticker'][0]}")
        found.columns = made.names
        return pd.concat([rows[["date", "ticker"]], found.reset_index(drop=True)], axis=1)

    schema = T.StructType([prices.schema["date"], prices.schema["ticker"], *made.fields])
    return prices.select("date", "ticker", "adj_close").groupBy("ticker").applyInPandas(run, schema)


def streaks(prices: pd.Series) -> dict[str, list[int]]:
    """Successive rises (or falls, below 0) up to each price, and rows since the highest one so far."""
    streak, since_high = [], []
    before = high = None
    for price in prices:
        last = streak[-1] if streak else 0
        if before is None or price == before:
            streak.append(0)
        elif price > before:
            streak.append(max(last, 0) + 1)
        else:
            streak.append(min(last, 0) - 1)
        new_high = high is None or price >= high
        since_high.append(0 if new_high else since_high[-1] + 1)
        high = price if new_high else high
        before = price
    return {"streak": streak, "since_high": since_high}
