"""Top-k search against all products."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tripwise.llm import vector_search
from tripwise.llm.vector_search import top_matches

SCHEMA = "vec_id long, embedding array<float>, q int, c string"


def expected(rows, every=50, k=5):
    good = {}
    for i, v, *_ in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            good[i, tuple(math.floor(256 * float(np.float32(x))) for x in v)] = True
    best = defaultdict(list)
    for i, v in good:
        if i % every == 0:
            best[i] += [(-sum(a * b for a, b in zip(v, w)), j) for j, w in good if j != i and len(w) == len(v)]
    return {(i, r, j, -s) for i, all_ in best.items() for r, (s, j) in enumerate(sorted(all_)[:k], 1)}


@pytest.mark.parametrize("kind", ["equal lengths", "spread lengths", "few values", "clustered"])
def test_search_is_exact(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_search, "BUCKET", 32)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 400)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 6)
    rng = np.random.default_rng(5)
    v = rng.normal(size=(900, 12))
    if kind == "clustered":
        v = v[rng.integers(0, 9, 900)] * 3 + 0.1 * v
    if kind != "few values":
        v /= np.linalg.norm(v, axis=1, keepdims=True)
    else:
        v = np.round(v / 2)
    if kind == "spread lengths":
        v *= rng.lognormal(0, 1.5, size=(900, 1))
    rows = [(i, [float(x) for x in row], 1, "x") for i, row in enumerate(v)]
    rows[50] = (50, None, 1, "x")
    rows[51] = (51, [1.0, None] * 6, 1, "x")
    rows[100] = (100, [float("nan")] * 12, 1, "x")
    rows[101] = (101, [float("inf")] * 12, 1, "x")
    rows[150] = (150, [0.0] * 12, 1, "x")
    rows += [(1000, [1.0, 2.0], 1, "x"), (1001, [3.0, -2.0], 1, "x"), (1050, [], 1, "x"), (None, rows[1][1], 1, "x"), rows[7]]
    found = top_matches(spark.createDataFrame(rows, SCHEMA)).collect()
    assert set(map(tuple, found)) == expected(rows)
    assert len(found) == len(set(found))


def test_products_beyond_doubles(spark):
    big = float(2**21)
    rows = [(0, [big, 1 / 256], 1, "x"), (1, [big, 0.0], 1, "x"), (2, [big, 1 / 256], 1, "x"), (3, [big, 2 / 256], 1, "x")]
    first = 2**29 * 2**29
    found = top_matches(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in sorted(found)] == [(0, 1, 3, first + 2), (0, 2, 2, first + 1), (0, 3, 1, first)]


def test_few_or_no_vectors(spark):
    assert top_matches(spark.createDataFrame([], SCHEMA)).count() == 0
    two = spark.createDataFrame([(0, [1.0], 1, "x"), (1, [-2.0], 1, "x")], SCHEMA)
    assert [tuple(r) for r in top_matches(two).collect()] == [(0, 1, 1, -131072)]
