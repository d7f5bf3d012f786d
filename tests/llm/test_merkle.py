"""Manifests against trees built in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import odd_documents
from tripwise.llm import merkle

DOCS = "doc_id long, text string, lang string, source string, n_chars long, found string, tree string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(digests):
    """The root, and for each leaf its siblings from the leaf up."""
    proofs = [[] for _ in digests]
    below = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), 16)
        for i, d in enumerate(digests):
            run = digests[i // 16 * 16 : i // 16 * 16 + 16]
            for leaf_no in below[i]:
                proofs[leaf_no] += run[: i % 16] + run[i % 16 + 1 :]
        below = [[x for b in below[i : i + 16] for x in b] for i in runs]
        digests = [sha("".join(digests[i : i + 16])) for i in runs]
    return digests[0], proofs


def expected(rows):
    sources = defaultdict(list)
    for r in rows:
        sources[r[3]].append((r[0] is not None, r[0] or 0, leaf(*r[:5]), r[0]))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([row[2] for row in sorted(sources[s])]) for s in names}
    root, tops = tree([trees[s][0] for s in names])
    out = Counter()
    for s, top in zip(names, tops):
        for row, proof in zip(sorted(sources[s]), trees[s][1]):
            out[row[3], row[2], trees[s][0], root, sha("".join(proof + top))] += 1
    return out


@pytest.mark.parametrize("block_levels", [3, 1])
def test_every_document_is_proven(spark, monkeypatch, block_levels):
    # Blocks of one level make the tree of blocks several levels high.
    monkeypatch.setattr(merkle, "LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 16**block_levels)
    rows = odd_documents(400) + [(i, "short", "en", "big", 5, None, None) for i in range(1000, 1600)]
    rows += [(5000 + i, "alone", "en", f"only {i}", 5, None, None) for i in range(20)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5).withColumn("found", merkle.leaf_digest())
    found = merkle.verify("found", merkle.build_manifest(docs, ["found"])).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_a_changed_document_is_noticed(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    docs = docs.withColumn("found", merkle.leaf_digest(text=F.when(F.col("doc_id") == 20, F.lit("changed")).otherwise(F.col("text"))))
    found = merkle.verify("found", merkle.build_manifest(docs, ["found"])).collect()
    assert {r.doc_id for r in found if not r.verified} == {20}


@pytest.mark.parametrize("n", [1, 2, 16, 17, 256, 257])
def test_small_and_full_trees(spark, n):
    rows = [(i, f"t{i}", None, "s", 1, None, None) for i in range(n)]
    manifest = merkle.build_manifest(spark.createDataFrame(rows, DOCS))
    found = manifest.select("doc.doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("witness"))).collect()
    assert Counter(map(tuple, found)) == expected(rows)


def test_empty_table(spark):
    assert merkle.build_manifest(spark.createDataFrame([], DOCS)).count() == 0
