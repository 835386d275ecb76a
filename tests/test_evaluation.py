"""Evaluation aggregates against golden cases and brute-force formulas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.operators import evaluation

LABELS = [0, 0, 1, 1, 1, 1, 2, 2]
PREDICTIONS = [0, 1, 1, 1, 1, 2, 2, 0]


def labelled(spark, labels, predictions):
    rows = [(dt.date(2024, 1, 1), f"T{i}", lab, pred) for i, (lab, pred) in enumerate(zip(labels, predictions))]
    return spark.createDataFrame(rows, "date date, ticker string, label int, prediction int")


def test_confusion_and_macro_metrics(spark):
    df = labelled(spark, LABELS, PREDICTIONS)
    cm = {(r.label, r.prediction): r.rows for r in evaluation.confusion_matrix(df).collect()}
    assert [[cm[(t, p)] for p in range(3)] for t in range(3)] == [[1, 1, 0], [0, 3, 1], [1, 0, 1]]
    m = evaluation.macro_metrics(df).first()
    assert m.accuracy == pytest.approx(0.625) and m.f1 == pytest.approx(0.583333, abs=1e-6)
    report = {r.row: r for r in evaluation.classification_report(df).collect()}
    assert report["weighted avg"].f1 == pytest.approx(0.625)
    assert report["accuracy"].precision is None and report["accuracy"].support == 8


def test_absent_class_is_left_out_of_macro_means(spark):
    df = labelled(spark, [0, 0, 2, 2], [0, 0, 2, 0])
    m = evaluation.macro_metrics(df).first()
    # Classes 0 and 2 only: precisions 2/3 and 1, recalls 1 and 1/2.
    assert m.precision == pytest.approx((2 / 3 + 1) / 2) and m.recall == pytest.approx(0.75)


def test_binary_metrics(spark):
    df = labelled(spark, LABELS, PREDICTIONS)
    m = evaluation.binary_metrics((F.col("label") == 2).cast("int"), (F.col("prediction") == 2).cast("int"), df).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == pytest.approx((0.75, 0.5, 0.5, 0.5))


def scores(spark, values, positives):
    rows = [(dt.date(2024, 1, 1), f"T{i}", 0, int(p), float(s)) for i, (s, p) in enumerate(zip(values, positives))]
    return spark.createDataFrame(rows, "date date, ticker string, class int, is_class int, score double")


def test_roc_golden(spark):
    df = scores(spark, [0.9, 0.6, 0.6, 0.2], [1, 1, 0, 0])
    points = sorted((r.fpr, r.tpr) for r in evaluation.roc_curve(df, range_rows=3).collect())
    assert points == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    auc = {r.row: r.auc for r in evaluation.roc_auc(df, range_rows=3).collect()}
    assert auc["down"] == pytest.approx(0.875) and auc["neutral"] is None


def brute_auc(s, y):
    pos, neg = s[y == 1], s[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("range_rows", [2, 7, 640])
def test_auc_matches_pair_count_with_ties(spark, range_rows):
    rng = np.random.default_rng(1)
    s = np.round(rng.random(600), 2)  # rounding makes many ties
    y = (rng.random(600) < 0.3 + 0.4 * s).astype(int)
    auc = evaluation.roc_auc(scores(spark, s, y), range_rows=range_rows).first()
    assert auc.auc == pytest.approx(brute_auc(s, y), abs=1e-12)


def test_roc_drops_only_collinear_points(spark):
    rng = np.random.default_rng(2)
    s = np.round(rng.random(300), 1)
    y = (rng.random(300) < s).astype(int)
    pts = evaluation.roc_curve(scores(spark, s, y), range_rows=2).orderBy(F.desc("threshold")).collect()
    order = sorted(set(s), reverse=True)
    P, N = y.sum(), (1 - y).sum()
    full = [(0.0, 0.0)] + [
        (((s >= t) & (y == 0)).sum() / N, ((s >= t) & (y == 1)).sum() / P) for t in order
    ]
    got = [(r.fpr, r.tpr) for r in pts]
    assert got[0] == (0.0, 0.0) and got[-1] == pytest.approx((1.0, 1.0))
    assert set(got) <= set(full)
    # Every dropped point lies on the segment between its neighbours.
    kept = set(got)
    for i in range(2, len(full) - 1):
        if full[i] not in kept:
            a, b, c = np.array(full[i - 1]), np.array(full[i]), np.array(full[i + 1])
            assert np.allclose(b - a, c - b)


def test_threshold_grid_values():
    grid = evaluation.threshold_grid_values()
    assert len(grid) == 20 and grid[0] == 0.2 and grid[8] == 0.39999999999999997


def test_best_thresholds_golden(spark):
    p = [(0.5, 0.2), (0.35, 0.3), (0.3, 0.3), (0.1, 0.4), (0.1, 0.45), (0.45, 0.5)]
    rows = [(dt.date(2024, 1, 1), f"T{i}", lab, d, 1.0 - d - u, u) for i, ((d, u), lab) in enumerate(zip(p, [0, 0, 1, 1, 2, 2]))]
    df = spark.createDataFrame(rows, "date date, ticker string, label int, p_down double, p_neutral double, p_up double")
    best = evaluation.best_thresholds(evaluation.threshold_grid(df)).first()
    assert (best.up_t, best.down_t, best.f1) == (0.42499999999999993, 0.3, 1.0)


def test_threshold_grid_matches_direct_decisions(spark):
    rng = np.random.default_rng(4)
    n = 400
    p_down, p_up = rng.random(n) * 0.7, rng.random(n) * 0.7
    labels = rng.integers(0, 3, n)
    rows = [(dt.date(2024, 1, 1), f"T{i}", int(labels[i]), float(p_down[i]), 0.0, float(p_up[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "date date, ticker string, label int, p_down double, p_neutral double, p_up double")
    got = {(r.up_t, r.down_t): r.f1 for r in evaluation.threshold_grid(df).collect()}
    grid = evaluation.threshold_grid_values()
    for up_t in grid[::5]:
        for down_t in grid[::5]:
            dec = np.where(p_up > up_t, 2, np.where(p_down > down_t, 0, 1))
            f1s = []
            for c in range(3):
                tp = ((labels == c) & (dec == c)).sum()
                fp = ((labels != c) & (dec == c)).sum()
                fn = ((labels == c) & (dec != c)).sum()
                if tp + fp + fn:
                    f1s.append(2 * tp / (2 * tp + fp + fn))
            assert got[(up_t, down_t)] == pytest.approx(np.mean(f1s))


def test_all_zero_f1_falls_back(spark):
    grid = spark.createDataFrame([(0.2, 0.2, 0.0), (0.3, 0.2, 0.0)], "up_t double, down_t double, f1 double")
    best = evaluation.best_thresholds(grid).first()
    assert (best.up_t, best.down_t, best.f1) == (0.4, 0.4, 0.0)


def test_formula_scores_sum_to_one_even_for_extreme_returns(spark):
    rows = [(dt.date(2024, 1, 1), f"T{i}", 1, r) for i, r in enumerate([0.0, 0.01, -0.02, 50.0, -80.0])]
    df = spark.createDataFrame(rows, "date date, ticker string, label int, ret_5d double")
    for r in evaluation.formula_scores(df).collect():
        assert r.p_down + r.p_neutral + r.p_up == pytest.approx(1.0)
    preds = [r.prediction for r in evaluation.formula_scores(df).orderBy("ticker").collect()]
    assert preds == [1, 2, 0, 2, 0]
