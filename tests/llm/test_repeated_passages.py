"""Removal of repeated passages against a count of all 400-byte strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm.repeated_passages import WINDOW, drop_repeated_passages, repeated_ranges, repeated_windows


def repeated_starts(texts: list[bytes]) -> list[list[bool]]:
    seen = Counter(t[i : i + WINDOW] for t in texts for i in range(len(t) - WINDOW + 1))
    return [[seen[t[i : i + WINDOW]] > 1 for i in range(len(t) - WINDOW + 1)] for t in texts]


def overlapping_texts(count: int, seed: int) -> list[str]:
    """Texts that share passages of various lengths with text of their own around them."""
    rng = random.Random(seed)
    letters = "abcdefgh é"
    passages = ["".join(rng.choices(letters, k=1200)) for _ in range(4)]
    texts = []
    for _ in range(count):
        parts = []
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, 700)
            parts += ["".join(rng.choices(letters, k=rng.randint(0, 90))), rng.choice(passages)[start : start + rng.randint(100, 600)]]
        texts.append("".join(parts))
    return texts


ODD_TEXTS = [None, "", "short", "a" * 399, "a" * 400, "a" * 1500, "xy" * 350, "ü" * 333, "once " + "only"] + ["copy " * 100] * 5


def test_removed_bytes_equal_a_count_of_all_strings(spark):
    texts = overlapping_texts(120, 1) + ODD_TEXTS
    rows = [(None if i % 9 == 0 else i // 2, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    encoded = [(t or "").encode() for t in texts]
    expected = []
    for (doc_id, *_), text, starts in zip(rows, encoded, repeated_starts(encoded), strict=True):
        covered = np.zeros(len(text) + 2, int)
        for i in np.flatnonzero(starts):
            covered[i + 1 : i + 1 + WINDOW] = 1
        spans = np.flatnonzero(np.diff(covered)).reshape(-1, 2)
        kept = bytes(b for b, gone in zip(text, covered[1:], strict=False) if not gone)
        expected.append((doc_id, len(text), [(int(a), int(b)) for a, b in spans], kept))
    found = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in drop_repeated_passages(table).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_cores_with_many_surroundings_are_taken_apart(spark):
    passage = "".join(random.Random(3).choices("abcdefgh ", k=700))
    texts = overlapping_texts(60, 2) + ["".join(random.Random(i).choices("abc", k=i % 50)) + passage[i:] for i in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "row int, text string")
    found = [[False] * max(0, len(t.encode()) - WINDOW + 1) for t in texts]
    for r in repeated_ranges(table, group_limit=3).collect():
        found[r.row][r.first : r["last"] + 1] = [True] * (r["last"] + 1 - r.first)
    assert found == repeated_starts([t.encode() for t in texts])


@pytest.mark.parametrize("shard_bytes", [1 << 30, 9_000, 500])
def test_merged_transforms_find_the_same_with_any_shards(shard_bytes):
    texts = [t.encode() for t in overlapping_texts(80, 4) + ["a" * 900, "ab" * 300]]
    texts = [t for t in texts if len(t) >= WINDOW]
    assert [list(f) for f in repeated_windows(texts, shard_bytes)] == repeated_starts(texts)


def test_no_documents(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    alone = spark.createDataFrame([(1, "a" * 10)], "doc_id long, text string").withColumn("row", F.lit(1))
    assert drop_repeated_passages(alone).first().kept == b"a" * 10
