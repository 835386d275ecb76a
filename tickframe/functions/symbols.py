"""Ticker symbol expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_symbol(symbol: str | Column) -> Column:
    """Listing symbol in the form bar downloads use.

    Surrounding white space is removed, letters are upper-cased and every ``.``
    (class shares such as ``BRK.B``) becomes ``-``: ``' abc.b '`` gives
    ``'ABC-B'``.
    """
    col = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.translate(F.upper(F.trim(col)), ".", "-")


def index_ticker(column_name: str) -> Column:
    """Download symbol of an index whose wide-file column is ``column_name``."""
    return F.lit("^" + column_name.upper())
