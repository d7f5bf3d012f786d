"""Source targets, the schedule and what documents give."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.rows import DOCS, odd_documents
from tripwise.llm import mixing


def expected_targets(sizes):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, total = {}, set(order), 1.5 * sum(sizes.values())
    while left:
        level = (total - sum(target.values())) / sum(weight[s] for s in left)
        full = {s for s in left if level * weight[s] >= 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= full
        if not full:
            target |= {s: level * weight[s] for s in left}
            break
    return target


@pytest.mark.parametrize("run_rows", [50_000, 7])
def test_sources_give_their_targets(spark, monkeypatch, run_rows):
    monkeypatch.setattr(mixing, "RUN_ROWS", run_rows)
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    rnd = random.Random(1)
    rows = [(i, rnd.choice(["b", "a", "é", "B", None, "b", "b"]), rnd.choice([0, 1, 7, 90, 400])) for i in range(400)]
    rows += [(1000, "empty", 0), (1001, "tiny", 3), (None, "a", 5), (None, "a", 5), rows[5], rows[5]]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(frame).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, s, n in rows:
        sizes[s] += n
    assert Counter((r["doc_id"], r["source"], r["size"]) for r in found) == Counter(rows)
    targets = expected_targets(sizes)
    for r in found:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert (r["first_slot"] is None) == (r["taken"] == 0)
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - t) <= 0.5 for s, t in targets.items())
    again = mixing.mix_sources(frame.repartition(7)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


def test_any_stretch_of_the_schedule_is_mixed(spark):
    words = {0: 300, 1: 100, 2: 20, 3: 0}
    sources = spark.createDataFrame([(s, n * mixing.BLOCK_WORDS) for s, n in words.items()], "source_no int, words long")
    slots = sorted(map(tuple, mixing.slot_schedule(sources).collect()))
    assert [s for s, _, _ in slots] == list(range(420))
    for source, n in words.items():
        own = [(slot, rank) for slot, s, rank in slots if s == source]
        assert [rank for _, rank in own] == list(range(n))
        for slot, rank in own:
            assert abs(rank - slot * n / 420) < 3


def test_mixed_documents_come_as_often_and_in_the_order_planned(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    rnd = random.Random(2)
    rows = [(i, "word " * rnd.choice([1, 5, 40]), None, rnd.choice(["a", "b", "b", None]), 0, None, None) for i in range(120)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = {r.doc_id: r for r in mixing.mix_sources(mixing.document_sizes(docs)).collect()}
    times = {i: math.floor(r.taken / r["size"] + 0.5) for i, r in plan.items()}
    order = [i for turn in (1, 2) for i in sorted((i for i in times if times[i] >= turn), key=lambda i: plan[i].first_slot)]
    found = [r.doc_id for r in mixing.mixed_documents(docs).collect()]
    assert Counter(found) == Counter(order) and len(set(times.values())) > 1
    # Documents of one slot come in any order.
    assert [plan[i].first_slot for i in found] == [plan[i].first_slot for i in order]


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    mixed = mixing.mixed_documents(docs)
    assert mixed.schema == docs.schema
    times = Counter(r["doc_id"] for r in mixed.collect() if r["doc_id"] not in (None, 20, 21))
    assert times and max(times.values()) <= 2
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
