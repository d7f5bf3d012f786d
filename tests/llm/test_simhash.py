"""Fingerprints and near-duplicate groups against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash

from tests.llm.rows import DOCS, ascii_lower, odd_documents
from tripwise.llm import simhash


def slow_fingerprint(text, n=3):
    for c in "\t\n\x0b\f\r":
        text = text.replace(c, " ")
    words = [w for w in ascii_lower(text).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(fps, distance):
    parent = {f: f for f in fps}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in fps:
        for b in fps:
            if a < b and (a ^ b).bit_count() <= distance:
                parent[find(a)] = find(b)
    return {f: find(f) for f in fps}


def test_groups_of_documents(spark):
    rows = odd_documents()
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    prints = [(r[0], slow_fingerprint(r[1] or "")) for r in rows]
    root = roots({f for _, f in prints}, 2)
    first = {}
    for i, f in prints:
        if i is not None:
            first[root[f]] = min(i, first.get(root[f], i))
    assert Counter((r["doc_id"], r["fp"] % 2**64, r["component_id"]) for r in found) == Counter(
        (i, f, first.get(root[f])) for i, f in prints
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("bucket", [2, 48])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, distance, bucket):
    # A small bucket size sends dense fingerprints through shared neighbours.
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", bucket)
    rnd = random.Random(distance)
    fps = {rnd.getrandbits(64) for _ in range(60)}
    for _ in range(250):
        near = rnd.choice(sorted(fps))
        for _ in range(rnd.randrange(1, 5)):
            near ^= 1 << rnd.randrange(64)
        fps.add(near)
    signed = {f: f - 2**64 if f >> 63 else f for f in fps}
    links = simhash.similar_fingerprints(spark.createDataFrame([(f,) for f in signed.values()], "fp long"), distance).collect()
    pairs = [(a % 2**64, b % 2**64) for a, b in links]
    assert all(1 <= (a ^ b).bit_count() <= distance for a, b in pairs)
    parent = {f: f for f in fps}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    true = roots(fps, distance)
    assert len({(find(f), true[f]) for f in fps}) == len({find(f) for f in fps}) == len(set(true.values()))


def test_one_of_each_group_stays(spark):
    rows = [(5, "a b c d"), (3, "A b c d"), (9, "something else entirely"), (None, "a b c d")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r["doc_id"] for r in kept) == Counter([3, 9, None])
    assert simhash.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_a_group_is_named_alike_for_all_its_fingerprints(spark, monkeypatch):
    # Made-up fingerprints: chains of three, with the smallest doc_id at either end or in the middle.
    rows = []
    for apart, ids in [(0, (10, 11, 12)), (0b000111 << 40, (22, 20, 21)), (0b111000 << 40, (32, 31, 30))]:
        rows += [(i, apart | fp) for i, fp in zip(ids, (0b0, 0b11, 0b1111))]
    monkeypatch.setattr(simhash, "with_fingerprints", lambda docs, _: docs)
    prints = spark.createDataFrame([*rows, (99, -1)], "doc_id long, fp long")
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(prints).collect()}
    assert found == {i: i // 10 * 10 for i, _ in rows} | {99: 99}
