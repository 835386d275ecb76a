"""Steps of the corpus pipeline on documents whose ids repeat or are missing."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import drop_benchmark_passages, keep_good_text, keep_one_of_each_group, mix_to_weights

DOCS = "doc_id long, text string, lang string, source string"


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "re", "mi", "so", "lu"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture()
def tables_dir(spark, scratch_dir) -> str:
    spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, prose(3, 20))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_copies_with_one_id_or_none_are_dropped(spark, tables_dir):
    rows = [(i, prose(n), "en", "a") for n, ids in enumerate([(5, 5, 5), (None, None), (None, 7), (8,)]) for i in ids]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCS), tables_dir)
    assert sorted(r.text for r in kept.collect()) == sorted(prose(n) for n in range(4))


def test_copies_of_four_fifths_similarity_are_dropped(spark, tables_dir):
    words = prose(1, 104).split()
    # 90 and 76 of 110 shingles are shared with the first text.
    texts = [" ".join(words), " ".join([*words[:94], *prose(2, 10).split()]), " ".join([*words[24:], *prose(3, 10).split()])]
    kept = keep_one_of_each_group(spark, spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], DOCS), tables_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_rows_without_an_id_are_judged(spark, tables_dir):
    # The noise is made up for the test.
    noise = "".join(random.Random(1).choice("#$%|~^{}<>") for _ in range(300))
    rows = [(i, prose(i + 10), "en", "a") for i in range(100)] + [(None, noise, "en", "a"), (None, "so " + prose(3, 20), "en", "a")]
    docs = spark.createDataFrame(rows, DOCS)
    assert keep_good_text(spark, docs, tables_dir).where("doc_id is null").count() == 1
    kept = drop_benchmark_passages(spark, docs, tables_dir).where("doc_id is null")
    assert [r.text for r in kept.collect()] == [noise]


def test_mixture_of_rows_with_one_id_or_none_meets_its_target(spark, tables_dir):
    rows = [([None, 1][i % 2], prose(i, 10), "en", "a") for i in range(200)]
    assert abs(mix_to_weights(spark, spark.createDataFrame(rows, DOCS), tables_dir).count() - 300) <= 2
