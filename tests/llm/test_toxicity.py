"""The toxicity network: its gradients, its accuracy on held-out rows, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import DOCS, odd_documents
from tripwise.llm import toxicity


def test_gradients_match_differences():
    model = toxicity.ToxicityModel([b"one", b"two"])
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    words = [b"", b"one", b"two", b"three"]
    ids = np.array([[1, 3], [2, 2], [3, 0], [0, 0]])
    real = np.array([[1, 1], [1, 1], [1, 0], [0, 0]], bool)
    target = np.array([1.0, 0.0])

    def loss():
        p = toxicity.sigmoid(model.logits(model.project(model.inputs(words)[0]), ids, real))
        return -np.mean(target * np.log(p) + (1 - target) * np.log(1 - p))

    vectors, back = model.inputs(words)
    grads = model.gradients(vectors, back, ids, real, target)
    for name, grad in grads.items():
        weight = model.weights[name]
        at = np.unravel_index(np.argmax(np.abs(grad)), grad.shape)
        kept = weight[at]
        weight[at] = kept + 1e-3
        up = loss()
        weight[at] = kept - 1e-3
        down = loss()
        weight[at] = kept
        assert grad[at] == pytest.approx((up - down) / 2e-3, rel=0.02, abs=1e-4), name


def test_windows_cover_every_word():
    for n in (1, 63, 64, 65, 112, 113, 500):
        ids, real, owner = toxicity._windows([np.arange(n), np.arange(3)])
        first = ids[:, owner == 0][real[:, owner == 0]]
        assert set(first) == set(range(n))
        assert set(ids[:, owner == 1][real[:, owner == 1]]) == {0, 1, 2}


def slow_score(model, text):
    """The network word by word, over every window by itself."""
    w, words = model.weights, toxicity.split_words(text) or [b""]
    gate = lambda x: 1 / (1 + np.exp(-x))
    n = toxicity.STATE

    def read(window, way):
        h, states = np.zeros(n), []
        for word in window:
            grams = [w["grams"][row] for row in toxicity.char_grams([word])[0]]
            vector = np.concatenate([w["words"][model.vocabulary.get(word, 0)], np.mean(grams, axis=0)])
            x = vector @ w[f"{way}_in"] + w[f"{way}_bias"]
            r, z = np.split(gate(x[: 2 * n] + h @ w[f"{way}_gates"]), 2)
            h = (1 - z) * h + z * np.tanh(x[2 * n :] + (r * h) @ w[f"{way}_new"])
            states.append(h)
        return states

    best = -np.inf
    for start in range(0, max(1, len(words) - toxicity.WINDOW + toxicity.STRIDE), toxicity.STRIDE):
        window = words[start : start + toxicity.WINDOW]
        states = [np.concatenate(s) for s in zip(read(window, "ahead"), read(window[::-1], "back")[::-1])]
        focus = np.exp([4 * np.tanh(s) @ w["attend"] for s in states])
        pooled = sum(f * s for f, s in zip(focus / focus.sum(), states))
        best = max(best, 4 * pooled @ w["out"] + w["bias"][0])
    return gate(best)


def test_scores_match_a_plain_loop(spark):
    texts = ["all is fine here", "you moron you"] * 10  # made up for the test
    model = toxicity.train(texts, [0, 1] * 10, epochs=2)
    rows = [r for r in odd_documents() if len(r[1] or "") < 5000] + [(900, "fine " * 150 + "you moron", None, None, 0, None, None)]
    found = toxicity.with_toxicity(spark.createDataFrame(rows, DOCS).repartition(3), model).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.score == pytest.approx(slow_score(model, r.doc.text), abs=1e-4)


def test_held_out_rows_are_told_apart(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = toxicity.with_toxicity(docs.join(labels, "doc_id"), toxicity.fit(docs, labels))
    rows = scored.filter(toxicity.held_out(F.col("doc.doc_id"))).select("doc.toxic", "score").collect()
    score, toxic = np.array([r["score"] for r in rows]), np.array([r["toxic"] for r in rows])
    flagged = score >= toxicity.THRESHOLD
    assert toxic[flagged].mean() > 0.85
    assert flagged[toxic == 1].mean() > 0.7


def test_odd_rows(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    texts = ["all is fine here", "you moron you"] * 10  # made up for the test
    model = toxicity.train(texts, [0, 1] * 10, epochs=2)
    found = toxicity.with_toxicity(docs, model)
    rows = found.collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert found.select("doc.*").schema == docs.schema
    assert toxicity.with_toxicity(docs.limit(0), model).count() == 0
    assert toxicity.train(["a"], [1]) is None
    assert {r["score"] for r in toxicity.with_toxicity(docs, None).collect()} == {0.0}
