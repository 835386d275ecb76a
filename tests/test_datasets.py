"""Labels, exact chronological splits, sampling and class weights."""

from __future__ import annotations

import datetime as dt

import pytest

from tickframe.functions.labels import movement_label
from tickframe.operators import datasets

D0 = dt.date(2024, 1, 1)


def keyed(spark, tickers, dates, label=1):
    rows = [(D0 + dt.timedelta(days=d), t, label) for d in range(dates) for t in tickers]
    return spark.createDataFrame(rows, "date date, ticker string, label int")


def test_label_thresholds_are_strict(spark):
    df = spark.createDataFrame([(0.015,), (-0.015,), (0.0151,), (-0.0151,), (None,)], "r double")
    assert [r[0] for r in df.select(movement_label("r")).collect()] == [1, 1, 2, 0, None]


def test_division_first_decides_the_label(spark):
    df = spark.createDataFrame([(101.5, 100.0), (98.5, 100.0)], "p double, b double")
    from tickframe.functions.arith import simple_return

    labels = [r[0] for r in df.select(movement_label(simple_return("p", "b"))).collect()]
    assert labels == [1, 0]


@pytest.mark.parametrize("dates,train,test", [(4, 9, 3), (3, 7, 2)])
def test_split_sizes(spark, dates, train, test):
    split = datasets.chronological_split(keyed(spark, ["C", "A", "B"], dates)).collect()
    got = {r.split: 0 for r in split}
    for r in split:
        got[r.split] += 1
    assert got == {"train": train, "test": test}


def test_split_cut_inside_a_day_breaks_ties_by_ticker(spark):
    split = datasets.chronological_split(keyed(spark, ["C", "A", "B"], 3)).collect()
    last_day = {r.ticker: r.split for r in split if r.date == D0 + dt.timedelta(days=2)}
    assert last_day == {"A": "train", "B": "test", "C": "test"}


def test_positions_ignore_partitioning(spark):
    df = keyed(spark, [f"T{i:02d}" for i in range(17)], 23)
    a = {(r.date, r.ticker): r.position for r in datasets.chronological_position(df).collect()}
    b = {(r.date, r.ticker): r.position for r in datasets.chronological_position(df.repartition(7)).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 17 * 23 + 1))


def test_class_weights(spark):
    rows = [(D0, f"T{i}", lab) for i, lab in enumerate([0, 0, 1, 1, 1, 1, 2, 2])]
    df = spark.createDataFrame(rows, "date date, ticker string, label int")
    got = {r.label: r.weight for r in datasets.balanced_class_weights(df).collect()}
    assert got == pytest.approx({0: 4 / 3, 1: 2 / 3, 2: 4 / 3})


def test_class_distribution_keeps_absent_classes(spark):
    rows = [(D0, "A", 1), (D0, "B", 1), (D0, "C", 2)]
    df = spark.createDataFrame(rows, "date date, ticker string, label int")
    got = {r.label: (r.name, r.rows, r.share) for r in datasets.class_distribution(df).collect()}
    assert got[0] == ("down", 0, 0.0) and got[1][1] == 2 and sum(v[2] for v in got.values()) == pytest.approx(1.0)


def test_capped_sample_is_exact_distinct_and_repeatable(spark):
    df = keyed(spark, [f"T{i:03d}" for i in range(120)], 50)
    a = datasets.capped_sample(df, cap=777).collect()
    b = datasets.capped_sample(df.repartition(9), cap=777).collect()
    keys_a = {(r.date, r.ticker) for r in a}
    assert len(a) == 777 and len(keys_a) == 777
    assert keys_a == {(r.date, r.ticker) for r in b}
    assert datasets.capped_sample(df, cap=10_000).count() == 6000


def test_capped_sample_is_roughly_uniform(spark):
    df = keyed(spark, [f"T{i:03d}" for i in range(200)], 50)
    sample = datasets.capped_sample(df, cap=2000).collect()
    per_ticker = {}
    for r in sample:
        per_ticker[r.ticker] = per_ticker.get(r.ticker, 0) + 1
    # 10 expected per ticker; a uniform draw essentially never puts 40 in one.
    assert max(per_ticker.values()) < 40 and len(per_ticker) > 150


def test_next_day_label_drops_last_row(spark):
    from tickframe.operators.indicators import INDICATOR_COLUMNS

    cols = ", ".join(f"{c} double" for c in INDICATOR_COLUMNS)
    rows = [(D0 + dt.timedelta(days=i), "A", 1.0, *([0.02 * (i - 1)] + [1.0] * (len(INDICATOR_COLUMNS) - 1))) for i in range(3)]
    df = spark.createDataFrame(rows, f"date date, ticker string, adj_close double, {cols}")
    out = sorted(datasets.next_day_labels(df).collect())
    assert [(r.next_ret, r.label) for r in out] == [(0.0, 1), (0.02, 2)]
