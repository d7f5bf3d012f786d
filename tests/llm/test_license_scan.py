"""Licence notices against exact containment."""

from __future__ import annotations

import re

from tests.llm.rows import DOCS, odd_documents
from tripwise.llm.license_scan import NOTICES, find_templates

SHORT = ["All rights reserved", "Licensed under the GPL", "Copyleft", "© the author"]


def split(text):
    return [w for w in re.split(r"[\W_]+", text.lower()) if w]


def shingles(text):
    w = split(text)
    n = min(5, len(w))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}


def test_notices_are_found_wherever_they_lie(spark):
    notices = [text for _, text in NOTICES] + SHORT
    rows, expected = list(odd_documents()), {}
    for n, notice in enumerate(notices):
        for i, before in enumerate((0, 3, 11, 500, 30_000)):
            rows.append((1000 + 10 * n + i, "word " * before + notice.upper() + ". more words follow " * 5, None, None, 0, None, None))
            expected[1000 + 10 * n + i, n] = (1.0, before)
        # One word changed at the end of a long notice leaves enough of it; half of it does not.
        words = notice.split()
        if len(words) > 15:
            text = "so: " + " ".join(words[:-1]) + " other"
            rows.append((1000 + 10 * n + 8, text, None, None, 0, None, None))
            expected[1000 + 10 * n + 8, n] = (len(shingles(text) & shingles(notice)) / len(shingles(notice)), 1)
        if n < len(NOTICES):
            rows.append((1000 + 10 * n + 9, " ".join(words[: len(words) // 2]), None, None, 0, None, None))
    texts = [(n, text) for n, text in enumerate([*notices, "", " ?! "])]
    templates = spark.createDataFrame(texts, "template int, text string")
    found = find_templates(spark.createDataFrame(rows, DOCS).repartition(4), templates).collect()
    assert {(r.doc_id, r.template) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        share, place = expected[r.doc_id, r.template]
        assert r.containment == share
        assert abs(r.word - place) <= len(split(notices[r.template])) + 16
    assert find_templates(spark.createDataFrame([], DOCS), templates).count() == 0
    assert find_templates(spark.createDataFrame(rows, DOCS), templates.limit(0)).count() == 0


def test_every_text_is_searched_in_full(spark):
    """All windows of all texts, by brute force: one text holds shares of one notice just above and below the limit."""
    notice = next(text for name, text in NOTICES if name == "GPL")
    words, rows = split(notice), []
    for cut in range(0, len(words), 2):
        rows.append((cut, " ".join([*words[cut:], "and", "so", "on"]), None, None, 0, None, None))
    templates = spark.createDataFrame([(0, notice)], "template int, text string")
    found = {r.doc_id: r.containment for r in find_templates(spark.createDataFrame(rows, DOCS), templates).collect()}
    shares = {r[0]: len(shingles(r[1]) & shingles(notice)) / len(shingles(notice)) for r in rows}
    assert found == {i: s for i, s in shares.items() if s >= 0.8} and 1 < len(found) < len(rows)
