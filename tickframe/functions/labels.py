"""Move classes and their names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class ids and names of a day's price move.
DOWN, NEUTRAL, UP = 0, 1, 2
CLASS_NAMES = {DOWN: "down", NEUTRAL: "neutral", UP: "up"}
CLASSES = [DOWN, NEUTRAL, UP]

# A move beyond +/- 1.5% in one day is "up" or "down"; both tests are strict.
MOVE_THRESHOLD = 0.015


def movement_label(ret: str | Column, threshold: float = MOVE_THRESHOLD) -> Column:
    """2 if ``ret > threshold``, 0 if ``ret < -threshold``, else 1; NULL stays NULL."""
    r = F.col(ret) if isinstance(ret, str) else ret
    return (
        F.when(r > threshold, F.lit(UP))
        .when(r < -threshold, F.lit(DOWN))
        .when(r.isNotNull(), F.lit(NEUTRAL))
        .cast("int")
    )


def binary_up(label: str | Column) -> Column:
    """1 for the up class, 0 for the rest."""
    lab = F.col(label) if isinstance(label, str) else label
    return (lab == UP).cast("int")


def class_name(label: str | Column) -> Column:
    """Lower-case name of a class id: down, neutral or up."""
    lab = F.col(label) if isinstance(label, str) else label
    mapping = F.create_map(*[x for k, v in CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(mapping, lab)
