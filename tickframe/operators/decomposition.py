"""Standardisation and principal components.

The z-scores use the population deviation (divisor n), computed with one
aggregate; MLlib's ``StandardScaler`` would use the sample deviation. The
principal axes come from MLlib's ``PCA`` (the covariance is aggregated on the
executors; only the d x d matrix reaches the driver). MLlib takes an integer
``k`` and leaves signs arbitrary, so the fit asks for all ``d`` axes, keeps the
fewest whose cumulative variance share exceeds the target, and signs each
axis so that its largest-magnitude loading is positive. Projection is a plain
column expression (dot products with literal loadings), so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VARIANCE_TARGET = 0.95


@dataclass(frozen=True)
class Scaling:
    """Per-input mean and population deviation."""

    inputs: list[str]
    means: list[float]
    sds: list[float]


def fit_scaling(df: DataFrame, inputs: list[str]) -> Scaling:
    """Means and population deviations of ``inputs`` in one aggregate."""
    row = df.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(inputs)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(inputs)],
    ).first()
    means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(inputs))]
    sds = [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(len(inputs))]
    return Scaling(list(inputs), means, sds)


def standardized_columns(scaling: Scaling) -> list:
    """``(x - mean) / sd`` per input; a constant input gives 0."""
    cols = []
    for c, m, s in zip(scaling.inputs, scaling.means, scaling.sds):
        if s > 0.0:
            cols.append((F.col(c) - F.lit(m)) / F.lit(s))
        else:
            cols.append(F.lit(0.0))
    return cols


def standardize(df: DataFrame, inputs: list[str], scaling: Scaling | None = None, out: str = "z") -> DataFrame:
    """Add ``out``: the z-scores of ``inputs`` as ``array<double>``.

    ``scaling`` defaults to one fitted on ``df`` itself.
    """
    scaling = scaling or fit_scaling(df, inputs)
    return df.withColumn(out, F.array(*standardized_columns(scaling)))


@dataclass(frozen=True)
class Axes:
    """Kept principal axes: ``loadings[i]`` is axis ``i + 1`` over ``inputs``."""

    inputs: list[str]
    loadings: np.ndarray
    shares: np.ndarray
    all_shares: np.ndarray

    @property
    def k(self) -> int:
        return int(self.loadings.shape[0])

    @property
    def cumulative(self) -> np.ndarray:
        return np.cumsum(self.shares)


def components_needed(shares: np.ndarray, target: float = VARIANCE_TARGET) -> int:
    """Fewest leading components whose cumulative share exceeds ``target`` strictly."""
    cum = np.cumsum(shares)
    above = np.nonzero(cum > target)[0]
    return int(above[0]) + 1 if above.size else len(shares)


def orient(axes: np.ndarray) -> np.ndarray:
    """Flip each row so that its largest-magnitude entry is positive."""
    out = axes.copy()
    for i in range(out.shape[0]):
        j = int(np.argmax(np.abs(out[i])))
        if out[i, j] < 0:
            out[i] = -out[i]
    return out


def fit_pca(df: DataFrame, inputs: list[str], z: str = "z", target: float = VARIANCE_TARGET) -> Axes:
    """Principal axes of the array column ``z`` keeping more than ``target`` of the variance."""
    d = len(inputs)
    vectors = df.select(array_to_vector(F.col(z)).alias("_v"))
    model = PCA(k=d, inputCol="_v", outputCol="_pc").fit(vectors)
    pc = model.pc.toArray().T  # rows are axes, by eigenvalue descending
    shares = model.explainedVariance.toArray()
    k = components_needed(shares, target)
    return Axes(list(inputs), orient(pc[:k]), shares[:k], shares)


def project(df: DataFrame, axes: Axes, z: str = "z", out: str = "pcs") -> DataFrame:
    """Add ``out``: the scores of the ``z`` array on each kept axis, without whitening."""
    terms = []
    for row in axes.loadings:
        s = None
        for j, w in enumerate(row):
            t = F.element_at(F.col(z), j + 1) * F.lit(float(w))
            s = t if s is None else s + t
        terms.append(s)
    return df.withColumn(out, F.array(*terms))


def loadings_table(spark: SparkSession, axes: Axes) -> DataFrame:
    """One row per kept component and input with its loading."""
    rows = [
        (i + 1, name, float(axes.loadings[i, j]))
        for i in range(axes.k)
        for j, name in enumerate(axes.inputs)
    ]
    schema = T.StructType(
        [
            T.StructField("component", T.IntegerType(), False),
            T.StructField("feature", T.StringType(), False),
            T.StructField("loading", T.DoubleType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def variance_table(spark: SparkSession, axes: Axes) -> DataFrame:
    """Share of the total variance and running total per kept component."""
    cum = axes.cumulative
    rows = [(i + 1, float(axes.shares[i]), float(cum[i])) for i in range(axes.k)]
    schema = T.StructType(
        [
            T.StructField("component", T.IntegerType(), False),
            T.StructField("share", T.DoubleType(), False),
            T.StructField("cumulative", T.DoubleType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def pcs_columns(df: DataFrame, k: int, pcs: str = "pcs") -> DataFrame:
    """Spread the ``pcs`` array into ``pc_1 .. pc_k`` columns."""
    return df.withColumns({f"pc_{i + 1}": F.element_at(F.col(pcs), i + 1) for i in range(k)})
