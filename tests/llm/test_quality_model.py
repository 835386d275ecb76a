"""The language model behind the quality verdicts, against a plain version of it."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tickframe.llm.quality_model import losses, score_quality


def plain_chance(trusted: list[str]):
    """Interpolated modified Kneser-Ney over runs of four characters, one dictionary per length."""
    counts = {4: Counter(t[i : i + 4] for t in trusted for i in range(len(t) - 3))}
    for size in (3, 2, 1):
        counts[size] = Counter(run[1:] for run in counts[size + 1])
    discounts, totals, spare = {}, defaultdict(int), defaultdict(float)
    for size, level in counts.items():
        n = [sum(c == k for c in level.values()) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0
        discounts[size] = [0.5, 0.75, 0.9] if 0 in n else [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]
        for run, c in level.items():
            totals[size, run[:-1]] += c
            spare[size, run[:-1]] += discounts[size][min(c, 3) - 1]

    def chance(run: str) -> float:
        if not run:
            return 1 / 65536
        size, total = len(run), totals[len(run), run[:-1]]
        if not total:
            return chance(run[1:])
        c = counts[size][run]
        own = c - discounts[size][min(c, 3) - 1] if c else 0
        return own / total + spare[size, run[:-1]] / total * chance(run[1:])

    return chance


@pytest.mark.parametrize("sent", [1 << 19, 40, 0])
def test_losses_match_a_plain_model(spark, monkeypatch, sent):
    """Whatever share of the runs is sent to the texts, the others are joined and the sum is the same."""
    monkeypatch.setattr("tickframe.llm.quality_model.SENT_RUNS", sent)
    rng = random.Random(3)
    texts = ["".join(rng.choice(["ab", "ca", "da ", "щи", "не ", "水", "😀"]) for _ in range(rng.randint(0, 60))) for _ in range(60)]
    # Outside the basic plane a character is two units, so the plain model reads units too.
    units = [t.encode("utf-16-le") for t in texts]
    units = ["".join(chr(int.from_bytes(u[i : i + 2], "little")) for i in range(0, len(u), 2)) for u in units]
    chance = plain_chance(units[:30])
    expected = {i: -sum(math.log(chance(t[k : k + 4])) for k in range(len(t) - 3)) for i, t in enumerate(units)}
    documents = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    found = {r.doc_id: r.loss for r in losses(documents, spark.range(30).withColumnRenamed("id", "doc_id")).collect()}
    assert found.pop(None) == 0
    assert found == pytest.approx(expected, rel=1e-5)


def test_shuffled_letters_are_rejected_in_every_script(spark):
    rng, rows = random.Random(5), []
    for lang, syllables in {"ru": ["при", "вет", "сто", "ла", "не", "мы"], "en": ["the", "ing", "sto", "la", "ne", "my"], "el": ["και", "τον", "στη", "λα", "νε", "μυ"]}.items():
        for k in range(250):
            text = " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(60))
            if k >= 200:
                text = "".join(rng.sample(text, len(text)))
            rows.append((len(rows), lang, text, k < 200))
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string, good boolean")
    trusted = documents.where("good and doc_id % 2 = 0").select("doc_id")
    kept = {r.doc_id for r in score_quality(documents, trusted).where("kept").collect()}
    assert not [i for i, _, _, good in rows if not good and i in kept]
    assert sum(good and i in kept for i, _, _, good in rows) >= 590


def test_no_documents_give_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert score_quality(documents, documents.select("doc_id")).count() == 0
