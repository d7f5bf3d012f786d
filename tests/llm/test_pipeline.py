"""Odd rows through every stage of the corpus pipeline, one after another."""

from __future__ import annotations

import tempfile
from collections import Counter

import corpus_pipeline
from tests.llm.rows import DOCS, ascii_lower, odd_documents
from tripwise.llm.staging import staged


def test_odd_rows_pass_all_stages(spark, scratch):
    folder = tempfile.mkdtemp(prefix="corpus-", dir=scratch)
    toxic = [(2000 + i, f"you moron number {i} you moron", "en", "s1", 1, None, None) for i in range(60)]  # made up for the test
    rows = odd_documents() + toxic
    labels = [(r[0], 1, int(r[0] >= 2000)) for r in {r[0]: r for r in rows if r[0] is not None}.values()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, left = spark.createDataFrame(rows, DOCS).repartition(3), {}
    for name, stage in corpus_pipeline.STAGES:
        given, docs = docs, staged(stage(spark, docs, folder))
        left[name] = docs.collect()
        if name != "tokens":
            assert docs.schema == given.schema
            assert set(map(tuple, left[name])) <= set(map(tuple, given.collect()))
        assert stage(spark, given.limit(0), folder).count() == 0
    clean = Counter(r for r in rows if r not in toxic)
    kept = Counter(map(tuple, left["toxicity"]))
    # All toxic rows go. So few labels teach little, and up to one clean row in 20 may go with them.
    assert kept <= clean and kept.total() >= 0.95 * clean.total()
    texts = Counter(ascii_lower(r.text or "") for r in left["exact copies"])
    assert set(texts) == {ascii_lower(r[1] or "") for r in kept} and set(texts.values()) == {1}
    assert 0 < len(left["near duplicates"]) <= len(left["exact copies"])
    assert all((r.text or "").split() for r in left["mixing"])
    assert Counter(r.doc_id for r in left["tokens"]) == Counter(r.doc_id for r in left["mixing"])
