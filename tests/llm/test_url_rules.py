"""URL rules against a check of every rule."""

from __future__ import annotations

from collections import Counter

import pytest

from tripwise.llm import url_rules
from tripwise.llm.url_rules import CRAWL_RULES, judge_pages

# Made-up rules that nest, share a host, and repeat with another verdict.
RULES = CRAWL_RULES + [
    ("a.example.org", "/", "block"), ("example.org", "/en/", "allow"), ("example.org", "/en/12/x", "allow"),
    ("net", "", "block"), ("net", "", "allow"), ("Example.com", "/é", "block"),
]
HOSTS = ["org", "example.org", "a.example.org", "b.a.example.org", "EXAMPLE.com", "x.example.com", "bexample.org", "q.net", "", "."]
PATHS = ["", "/", "/es/", "/es", "/en/1", "/en/12/x/y", "/en/2", "/fr/a", "/de/", "/é/x", "/en/1?/de/", "#/es/", "?x=://org/", "/\U0010ffff"]


def expected(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [
        (len(h + p), h.lower() + p, v, h + p) for h, p, v in rules
        if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


@pytest.mark.parametrize("rules", [CRAWL_RULES, RULES])
@pytest.mark.parametrize("share", [1_000_000, 7])
def test_longest_rule_wins(spark, monkeypatch, rules, share):
    monkeypatch.setattr(url_rules, "SWEEP_ROWS", share)
    urls = [f"{s}{h}{p}" for s in ("http://", "https://", "") for h in HOSTS for p in PATHS] + [None, "", "://", "http://org"]
    pages = list(enumerate(urls)) + [(None, "http://org/"), (3, urls[3]), (3, urls[3])]
    found = judge_pages(
        spark.createDataFrame(pages, "page_id long, url string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
    ).collect()
    assert Counter(map(tuple, found)) == Counter((i, *expected(u, rules)) for i, u in pages)


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, rule string")
    assert judge_pages(none, spark.createDataFrame(RULES, "host string, path string, verdict string")).count() == 0
