"""Periodic runs against a search of every period at every word."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tickframe.llm import periodic_runs
from tickframe.llm.periodic_runs import PRIME, collapse_periodic_runs, recurrences, residues, transform
from tickframe.llm.reports import periodic_run_report


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + q
                if length >= max(6, 4 * q) and not any(s <= start and s + n >= start + length for s, n, _ in found):
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_text(rng):
    words = []
    for _ in range(rng.randint(0, 12)):
        unit = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randint(1, 40))]
        words += (unit * rng.randint(1, 9))[: rng.randint(1, 300)]
    return " ".join(words)


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    rng = random.Random(3)
    texts = [repetitive_text(rng) for _ in range(150)] + [None, "", " \n", "a", "A a A a A a", "b " * 5, "b\t" * 6, "x " * 30_000, "é ü " * 9]
    rows = [(i if i % 10 else None, t) for i, t in enumerate(texts)]
    found = collapse_periodic_runs(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)).collect()
    for (doc_id, text), row in zip(rows, found, strict=True):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 9999 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row.doc_id, [tuple(r) for r in row.runs]) == (doc_id, runs)
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize(("length", "first"), [(8, 8), (16, 48), (64, 64), (128, 128)])
def test_convolution_finds_what_direct_sums_find(monkeypatch, length, first):
    rng = np.random.default_rng(length)
    words = np.concatenate([rng.integers(0, 3, 300), np.tile(rng.integers(0, 3, 70), 9), np.zeros(700, int)])
    codes = residues(rng.integers(1, PRIME, 3).astype(float))[words]
    fast = recurrences(codes, length, first)
    monkeypatch.setattr(periodic_runs, "DIRECT", 1 << 30)
    assert fast.any() and (fast == recurrences(codes, length, first)).all()


def test_transforms_are_exact_both_ways():
    for size in (2, 64, 128, 8192):
        x = np.random.default_rng(size).integers(-PRIME // 2 + 1, PRIME // 2, (3, size)).astype(float)
        assert (transform(size).inverse(transform(size).forward(x)) == x).all()


def test_periods_beyond_the_largest_block(monkeypatch):
    monkeypatch.setattr(periodic_runs, "LARGEST", 16)
    words = np.concatenate([np.arange(50), np.tile(np.arange(100, 137), 5), np.arange(200, 220)])
    assert periodic_runs.find_runs(words, np.array([len(words)])) == [(50, 185, 37)]


def test_report_names_the_longest_run(spark):
    text = "x y " * 4 + "- " + "k " * 8 + "end"
    rows = periodic_run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert rows[0][:6] == (1, 2, 0, 8, 2, 4000)
    assert rows[1][:6] == (2, 0, None, None, None, None)
    assert periodic_run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
