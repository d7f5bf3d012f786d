"""Exact copies and repeated lines against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from tests.llm.rows import DOCS, ascii_lower, odd_documents
from tripwise.llm import exact_dedup
from tripwise.llm.exact_dedup import mark_copies
from tripwise.llm.line_dedup import drop_repeated_lines

SPACE = " \t\n\x0b\f\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_row(rows):
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("hits, range_bytes", [(20, 1 << 28), (3, 1 << 28), (20, 2000)])
def test_copies_are_grouped_and_one_row_stays(spark, monkeypatch, keep, hits, range_bytes):
    # With 3 hits, common texts take the path for very frequent ones; small ranges are more than Spark's usual number.
    monkeypatch.setattr(exact_dedup, "SAMPLE_HITS", hits)
    monkeypatch.setattr(exact_dedup, "RANGE_BYTES", range_bytes)
    rows = odd_documents()
    groups = defaultdict(list)
    for r in rows:
        groups[ascii_lower(r[1] or "")].append(r[0])
    pick = max if keep == "largest" else min
    expected = Counter()
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        for i in ids:
            expected[i, pick(known) if known else None, len(ids), sha(text)] += 1
    found = mark_copies(spark.createDataFrame(rows, DOCS).repartition(5), keep).collect()
    assert by_row((r["doc"]["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == expected
    stays = [r for r in found if r["kept"]]
    assert all(r["doc"]["doc_id"] == r["keep_id"] for r in stays)
    assert Counter(r["text_sha256"] for r in stays) == Counter(map(sha, groups))
    assert by_row(tuple(r["doc"]) for r in found) == by_row(rows)


def expected_lines(rows, min_chars=20, min_docs=3):
    holders = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            holders[ascii_lower(line.strip(SPACE))].add(r[0])
    size = lambda i: -1 if i is None else i
    out = Counter()
    for r in rows:
        lines = (r[1] or "").split("\n")
        stay = []
        for line in lines:
            key = ascii_lower(line.strip(SPACE))
            if len(key) < min_chars or len(holders[key]) < min_docs or max(holders[key], key=size) == r[0]:
                stay.append(line)
        out[r[0], "\n".join(stay), len(lines), len(lines) - len(stay)] += 1
    return out


def test_repeated_lines_go_from_all_but_the_last_document(spark):
    rows = odd_documents()
    found = drop_repeated_lines(spark.createDataFrame(rows, DOCS).repartition(4)).collect()
    expected = expected_lines(rows)
    assert sum(n for (_, _, _, dropped), n in expected.items() if dropped) > 10
    assert by_row(found) == expected


def test_empty_table(spark):
    none = spark.createDataFrame([], DOCS)
    assert mark_copies(none).count() == 0
    assert drop_repeated_lines(none).count() == 0
