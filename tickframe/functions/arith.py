"""Arithmetic that behaves the same under ANSI mode and never divides by zero."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def simple_return(price: str | Column, base: str | Column) -> Column:
    """``price / base - 1``, dividing first; NULL when ``base`` is 0 or NULL."""
    return F.try_divide(_c(price), _c(base)) - F.lit(1.0)


def gain(delta: str | Column) -> Column:
    """``max(d, 0)``; NULL where the change itself is NULL."""
    d = _c(delta)
    return F.when(d.isNotNull(), F.greatest(d, F.lit(0.0)))


def loss(delta: str | Column) -> Column:
    """``max(-d, 0)``; NULL where the change itself is NULL."""
    d = _c(delta)
    return F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0)))


def lookback_bounds(as_of: dt.date, years: int) -> tuple[dt.date, dt.date]:
    """``(start, end)`` of a lookback: ``start = as_of - (365 years + 5) days``, end excluded."""
    return as_of - dt.timedelta(days=365 * years + 5), as_of
