"""Technical indicators over a long price panel ``(date, ticker, adj_close)``.

All indicators run per ticker in date order and count rows, not calendar days.

The panel holds one row per ticker and trading day, so the calendar bounds a
history: forty years of trading are ten thousand rows. Every indicator therefore
runs over whole tickers. The feature table takes all of them from one pass over
the arrays of a ticker, behind one exchange. Building a plan starts no job.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.arith import gain, loss, simple_return

RETURN_HORIZONS = (1, 2, 3, 4, 5, 20, 60, 120)
VOL_WINDOWS = (10, 20, 60)
MACD_SPANS = (12, 26, 9)
RSI_WINDOW = 14

# Column order of the stored feature table.
FEATURE_COLUMNS = (
    ["date", "ticker", "adj_close"]
    + [f"ret_{h}d" for h in RETURN_HORIZONS]
    + [f"vol_{n}d" for n in VOL_WINDOWS]
    + ["macd", "macd_signal", f"rsi_{RSI_WINDOW}"]
)
INDICATOR_COLUMNS = FEATURE_COLUMNS[3:]


def series_window(by, order: str = "date") -> Window:
    keys = [by] if isinstance(by, str) else list(by)
    return Window.partitionBy(*keys).orderBy(order)


def trailing(by, order: str, n: int) -> Window:
    """The current row and the ``n - 1`` rows before it."""
    return series_window(by, order).rowsBetween(1 - n, 0)


def full_window_agg(agg, x: Column, frame: Window, n: int) -> Column:
    """``agg(x)`` over ``frame`` when all ``n`` values of the frame are present, else NULL."""
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def _return_columns(price: str, horizons, keys, pos) -> dict[str, Column]:
    w = series_window(keys, pos)
    return {f"ret_{h}d": simple_return(price, F.lag(price, h).over(w)) for h in horizons}


def _vol_columns(ret: str, windows, keys, pos) -> dict[str, Column]:
    x = F.col(ret)
    return {f"vol_{n}d": full_window_agg(F.stddev_samp, x, trailing(keys, pos, n), n) for n in windows}


def _with_rsi(df: DataFrame, n: int, price: str, keys, pos) -> DataFrame:
    d = F.col(price) - F.lag(price, 1).over(series_window(keys, pos))
    staged = df.withColumn("_d", d).withColumns({"_gain": gain("_d"), "_loss": loss("_d")})
    frame = trailing(keys, pos, n)
    up = full_window_agg(F.avg, F.col("_gain"), frame, n)
    down = full_window_agg(F.avg, F.col("_loss"), frame, n)
    value = F.lit(100.0) * F.try_divide(up, up + down)
    return staged.withColumn(f"rsi_{n}", value).drop("_d", "_gain", "_loss")


def simple_returns(
    df: DataFrame,
    horizons=RETURN_HORIZONS,
    price: str = "adj_close",
    by: str = "ticker",
    order: str = "date",
) -> DataFrame:
    """``ret_{h}d = p[t] / p[t-h] - 1``; NULL for the first h rows and for a zero base."""
    return df.withColumns(_return_columns(price, horizons, by, order))


def price_change(df: DataFrame, price: str = "adj_close", by: str = "ticker", order: str = "date") -> DataFrame:
    """``change = p[t] - p[t-1]``; NULL on a ticker's first row."""
    return df.withColumn("change", F.col(price) - F.lag(price, 1).over(series_window(by, order)))


def gain_loss(df: DataFrame, price: str = "adj_close", by: str = "ticker", order: str = "date") -> DataFrame:
    """Gain and loss parts of the day-over-day change, NULL where the change is."""
    change = F.col(price) - F.lag(price, 1).over(series_window(by, order))
    return df.withColumn("_d", change).withColumns({"gain": gain("_d"), "loss": loss("_d")}).drop("_d")


def rolling_stats(
    df: DataFrame, n: int = 20, value: str = "adj_close", by: str = "ticker", order: str = "date"
) -> DataFrame:
    """Trailing mean and sample deviation over ``n`` rows, NULL until all ``n`` exist."""
    frame, x = trailing(by, order, n), F.col(value)
    return df.withColumns(
        {f"mean_{n}": full_window_agg(F.avg, x, frame, n), f"std_{n}": full_window_agg(F.stddev_samp, x, frame, n)}
    )


def rolling_volatility(
    df: DataFrame,
    windows=VOL_WINDOWS,
    ret: str = "ret_1d",
    price: str = "adj_close",
    by: str = "ticker",
    order: str = "date",
) -> DataFrame:
    """``vol_{n}d``: sample deviation of the last ``n`` one-day returns, not annualised.

    The one-day return is added first when ``df`` lacks it.
    """
    if ret not in df.columns:
        df = df.withColumns(_return_columns(price, (1,), by, order))
    return df.withColumns(_vol_columns(ret, windows, by, order))


def rsi(
    df: DataFrame, n: int = RSI_WINDOW, price: str = "adj_close", by: str = "ticker", order: str = "date"
) -> DataFrame:
    """Relative strength index from plain means of gains and losses over ``n`` rows.

    ``rsi = 100 U / (U + D)``: 100 with only gains, 0 with only losses, NULL
    when flat and for a ticker's first ``n`` rows.
    """
    return _with_rsi(df, n, price, by, order)


def ema_values(x: np.ndarray, span: int) -> np.ndarray:
    """``e[0] = x[0]``, ``e[t] = (1 - a) e[t-1] + a x[t]`` with ``a = 2 / (span + 1)``."""
    return pd.Series(x, dtype="float64").ewm(span=span, adjust=False).mean().to_numpy()


def _per_ticker(df: DataFrame, added: list[str], compute, value: str, by: str, order: str) -> DataFrame:
    """Add the columns that ``compute`` returns for each ticker's values in order."""
    schema = T.StructType([*df.schema.fields, *(T.StructField(c, T.DoubleType()) for c in added)])

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, kind="mergesort")
        return rows.assign(**dict(zip(added, compute(rows[value].to_numpy(dtype="float64")), strict=True)))

    return df.groupBy(by).applyInPandas(run, schema)


def ema(df: DataFrame, span: int = 26, value: str = "adj_close", by: str = "ticker", order: str = "date") -> DataFrame:
    """``ema_{span}`` of ``value`` per ticker over its whole history; no warm-up gap."""
    return _per_ticker(df, [f"ema_{span}"], lambda x: [ema_values(x, span)], value, by, order)


def macd(df: DataFrame, spans=MACD_SPANS, value: str = "adj_close", by: str = "ticker", order: str = "date") -> DataFrame:
    """``macd = EMA_fast - EMA_slow`` and ``macd_signal = EMA_signal(macd)``.

    Both start at 0 on a ticker's first row and are never NULL.
    """
    fast, slow, signal = spans

    def lines(x: np.ndarray) -> list[np.ndarray]:
        line = ema_values(x, fast) - ema_values(x, slow)
        return [line, ema_values(line, signal)]

    return _per_ticker(df, ["macd", "macd_signal"], lines, value, by, order)


def _windows(x: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` values at every place from the ``n``-th on, a row each."""
    return np.lib.stride_tricks.sliding_window_view(x, n) if len(x) >= n else np.empty((0, n))


def _after_warm_up(values: np.ndarray, rows: int) -> np.ndarray:
    """``values`` at the end of ``rows`` places, the first ones being NaN."""
    return np.concatenate([np.full(rows - len(values), np.nan), values])


def window_indicators(prices: np.ndarray) -> dict[str, np.ndarray]:
    """The indicators that depend on a bounded number of earlier rows: returns, volatility and RSI.

    ``prices`` are those of one ticker in date order. NaN stands for no value.
    """
    rows, found = len(prices), {}
    bases = np.where(prices == 0, np.nan, prices)
    for h in RETURN_HORIZONS:
        found[f"ret_{h}d"] = _after_warm_up(prices[h:] / bases[:-h] - 1.0, rows)
    for n in VOL_WINDOWS:
        windows = _windows(found["ret_1d"], n)
        # Measured from the first value, equal returns have a deviation of exactly 0.
        apart = windows - windows[:, :1]
        apart -= apart.mean(axis=1, keepdims=True)
        found[f"vol_{n}d"] = _after_warm_up(np.sqrt(np.einsum("ij,ij->i", apart, apart) / (n - 1)), rows)
    change = np.diff(prices)
    up = _windows(np.maximum(change, 0.0), RSI_WINDOW).mean(axis=1)
    down = _windows(np.maximum(-change, 0.0), RSI_WINDOW).mean(axis=1)
    moved = np.where(up + down == 0, np.nan, up + down)
    return found | {f"rsi_{RSI_WINDOW}": _after_warm_up(100.0 * (up / moved), rows)}


def _doubles(names: list[str]) -> list[T.StructField]:
    return [T.StructField(c, T.DoubleType()) for c in names]


# Days travel as numbers: pandas would make a Python object of every date.
_DAY = [T.StructField("day", T.IntegerType()), T.StructField("ticker", T.StringType())]


def _by_day(rows: pa.Table) -> pa.Table:
    return rows.take(np.argsort(rows["day"].to_numpy(), kind="stable"))


def _table(keys: pa.Table, values: dict[str, np.ndarray]) -> pa.Table:
    """The day and ticker of ``keys`` beside ``values``, whose NaN become NULL."""
    return pa.table({"day": keys["day"], "ticker": keys["ticker"], **{c: pa.array(v, from_pandas=True) for c, v in values.items()}})


def engineer_features(prices: DataFrame, price: str = "adj_close", by: str = "ticker", order: str = "date") -> DataFrame:
    """All fourteen indicators for every price row, warm-up rows included.

    ``prices`` must hold one row per (date, ticker) with a price.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", kind="mergesort", ignore_index=True)
        x = rows["adj_close"].to_numpy(dtype="float64")
        line = ema_values(x, MACD_SPANS[0]) - ema_values(x, MACD_SPANS[1])
        found = window_indicators(x) | {"macd": line, "macd_signal": ema_values(line, MACD_SPANS[2])}
        return pd.DataFrame({"day": rows["day"], "ticker": rows["ticker"], "adj_close": x, **{c: found[c] for c in INDICATOR_COLUMNS}})

    rows = prices.select(F.unix_date(order).alias("day"), F.col(by).alias("ticker"), F.col(price).cast("double").alias("adj_close"))
    made = rows.groupBy("ticker").applyInPandas(run, T.StructType([*_DAY, *_doubles(FEATURE_COLUMNS[2:])]))
    return made.select(F.date_from_unix_date("day").alias("date"), *FEATURE_COLUMNS[1:])


# Earlier rows that the window indicators of a row can reach.
REACH = max(*RETURN_HORIZONS, *VOL_WINDOWS, RSI_WINDOW)

# The running averages behind MACD; with ``macd_signal`` they are all that later rows need of earlier ones.
AVERAGE_COLUMNS = ["ema_fast", "ema_slow"]


def continued_features(prices: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """Indicators and running averages of price rows from a certain date of each ticker on.

    ``prices`` has ``date``, ``ticker``, ``adj_close`` and ``since``, the date
    from which rows are wanted, with up to ``REACH`` earlier rows before it.
    ``last`` has the running averages of the row before that date, per ticker;
    a ticker without one starts anew. The result equals the rows that a pass
    over the whole history gives.
    """
    states = [*AVERAGE_COLUMNS, "macd_signal"]
    columns = [*FEATURE_COLUMNS, *AVERAGE_COLUMNS]
    rows = prices.select(F.unix_date("date").alias("day"), "ticker", F.col("adj_close").cast("double"), F.unix_date("since").alias("since"))
    if last is None:
        rows = rows.withColumns({f"last_{c}": F.lit(None).cast("double") for c in states})
    else:
        rows = rows.join(last.select("ticker", *(F.col(c).alias(f"last_{c}") for c in states)), "ticker", "left")

    def run(group: pa.Table) -> pa.Table:
        group = _by_day(group)
        wanted = group["day"].to_numpy() >= group["since"].to_numpy()

        def average(values: np.ndarray, span: int, state: str) -> np.ndarray:
            before = group[f"last_{state}"][0].as_py()
            return ema_values(values, span) if before is None else ema_values(np.concatenate([[before], values]), span)[1:]

        prices = group["adj_close"].to_numpy()
        found, x = {c: v[wanted] for c, v in window_indicators(prices).items()}, prices[wanted]
        fast, slow = average(x, MACD_SPANS[0], "ema_fast"), average(x, MACD_SPANS[1], "ema_slow")
        found |= {"macd": fast - slow, "macd_signal": average(fast - slow, MACD_SPANS[2], "macd_signal"), "ema_fast": fast, "ema_slow": slow}
        return _table(group.filter(pa.array(wanted)), {"adj_close": x, **{c: found[c] for c in columns[3:]}})

    made = rows.groupBy("ticker").applyInArrow(run, T.StructType([*_DAY, *_doubles(columns[2:])]))
    return made.select(F.date_from_unix_date("day").alias("date"), *columns[1:])


def complete_cases(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows where the price and every indicator are present (drops the warm-up)."""
    cols = columns or ["adj_close"] + INDICATOR_COLUMNS
    return features.dropna(how="any", subset=cols)
