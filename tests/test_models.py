"""Fit invariants of the classifiers and the clustering, on planted data."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from tickframe.plans.datasets import prepared


def planted(spark, n=900, seed=0):
    """Three classes along the first input, noise elsewhere (made up for the test)."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 3, n)
    x = rng.normal(size=(n, 3))
    x[:, 0] += 2.0 * (labels - 1)
    rows = [
        (dt.date(2020, 1, 1) + dt.timedelta(days=int(i // 3)), f"T{i % 3}", int(labels[i]), [float(v) for v in x[i]])
        for i in range(n)
    ]
    return spark.createDataFrame(rows, "date date, ticker string, label int, pcs array<double>"), x, labels


def test_prepared_rows_are_read_by_column(spark, small_tables):
    labels = prepared(spark, small_tables).labelled.select("label")
    assert "ReadSchema: struct<label:int>" in labels._jdf.queryExecution().executedPlan().toString()
