"""Standardisation and PCA against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from tickframe.operators import decomposition


def frame(spark, matrix, names):
    rows = [tuple(float(v) for v in r) for r in matrix]
    return spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))


def test_population_deviation(spark):
    df = decomposition.standardize(frame(spark, [[1], [2], [3]], ["x"]), ["x"])
    assert [r.z[0] for r in df.collect()] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_constant_input_gives_zero(spark):
    df = decomposition.standardize(frame(spark, [[1, 5], [2, 5], [3, 5]], ["x", "c"]), ["x", "c"])
    assert [r.z[1] for r in df.collect()] == [0.0, 0.0, 0.0]


def test_golden_pca(spark):
    names = ["a", "b", "c"]
    df = decomposition.standardize(frame(spark, [[1, 2, 1], [2, 4, -1], [3, 6, -1], [4, 8, 1]], names), names)
    axes = decomposition.fit_pca(df, names)
    assert axes.k == 2
    assert list(axes.shares) == pytest.approx([2 / 3, 1 / 3])
    pcs = sorted(tuple(r.pcs) for r in decomposition.project(df, axes).collect())
    assert [p[0] for p in pcs] == pytest.approx([-1.897367, -0.632456, 0.632456, 1.897367], abs=1e-6)
    assert sorted(abs(p[1]) for p in pcs) == pytest.approx([1, 1, 1, 1])


def test_axes_match_numpy_eigh(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(500, 3))
    x = np.column_stack([base, base @ rng.normal(size=(3, 3)) + 0.05 * rng.normal(size=(500, 3))])
    names = [f"x{i}" for i in range(x.shape[1])]
    df = decomposition.standardize(frame(spark, x, names), names)
    axes = decomposition.fit_pca(df, names, target=0.95)
    z = (x - x.mean(0)) / x.std(0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    shares = vals / vals.sum()
    k = int(np.nonzero(np.cumsum(shares) > 0.95)[0][0]) + 1
    assert axes.k == k
    assert list(axes.shares) == pytest.approx(list(shares[:k]), abs=1e-9)
    expected = decomposition.orient(vecs[:, :k].T)
    assert np.allclose(axes.loadings, expected, atol=1e-6)
    assert np.allclose(axes.loadings @ axes.loadings.T, np.eye(k), atol=1e-9)
    means = np.array([r.pcs for r in decomposition.project(df, axes).collect()]).mean(0)
    assert np.allclose(means, 0, atol=1e-9)


def test_components_needed_is_strict():
    assert decomposition.components_needed(np.array([0.5, 0.45, 0.05])) == 3
    assert decomposition.components_needed(np.array([0.5, 0.46, 0.04])) == 2
