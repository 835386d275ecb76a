"""Small helpers for frames whose other columns must pass through."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any spelling."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
