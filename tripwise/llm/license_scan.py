"""Licence notices within texts.

Texts and templates are split into words and 5-word shingles. Overlapping
windows of a text are summarised by minimum hashes, one per band, and a window
that shares a band with a stretch of a template is a candidate. Then the
template's shingles are looked up exactly in the text around it, and it counts
as found if the text holds at least the required share of them.

A window can share a band with a template only by a shingle that both have. So a text
is first tested against a table of bits, one for each shingle of any template; most texts
end there, and only the others are summarised.

Long templates are looked for by stretches of ``STRETCH`` shingles: a text that
holds a share of the whole holds at least that share of one stretch. A window
twice as long, moved by half its length, covers the stretch wherever it lies. Of a
whole stretch half the window's shingles agree, so that all ``BANDS`` miss it once in
2**16 cases; of a stretch at the required share, once in about a thousand. Templates of
fewer than ``SHORT`` shingles are found by windows of one shingle, which never miss. One of
fewer words than a shingle is a single, shorter shingle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.staging import literal_table, staged
from tripwise.llm.text import bound, or_empty
from tripwise.sources.tables import read_table

#: Wordings that declare a licence, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]
SHINGLE_WORDS = 5
CONTAINMENT = 0.8
STRETCH, BANDS = 8, 16
SHORT = 5
#: Bits of the table that texts are tested against. More templates let more texts pass, and none is missed.
MARKS = 1 << 20


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(or_empty(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingle_hashes(listed: Column, width: int = SHINGLE_WORDS) -> Column:
    """A hash of each run of ``width`` words."""
    return bound(
        listed,
        lambda w: F.when(
            F.size(w) >= width,
            F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*(F.get(w, i + n) for n in range(width)))),
        ).otherwise(F.array().cast("array<bigint>")),
    )


def _shingles(listed: Column, width: Column) -> Column:
    """The distinct runs of ``width`` words themselves."""
    return bound(
        listed,
        lambda w: F.when(
            F.size(w) >= width,
            F.array_distinct(
                F.transform(F.sequence(F.lit(1), F.size(w) - width + 1), lambda i: F.array_join(F.slice(w, i, width), " "))
            ),
        ).otherwise(F.array().cast("array<string>")),
    )


def _band_keys(hashes: Column, starts: Callable[[Column], Column], width: int) -> Column:
    """For each window of hashes and each band, (band, at, key): the least of the band's own hashes."""
    return bound(
        hashes,
        lambda h: F.flatten(
            F.array(
                *(
                    bound(
                        F.transform(h, lambda x: F.xxhash64(x, F.lit(band))),
                        lambda own: F.transform(
                            starts(own),
                            lambda at: F.struct(
                                F.lit(band).alias("band"), at.alias("at"), F.array_min(F.slice(own, at + 1, width)).alias("key")
                            ),
                        ),
                    )
                    for band in range(BANDS)
                )
            )
        ),
    )


def _window_starts(hashes: Column) -> Column:
    return F.when(F.size(hashes) > 0, F.sequence(F.lit(0), F.size(hashes) - 1, F.lit(STRETCH))).otherwise(
        F.array().cast("array<int>")
    )


def _single_keys(hashes: Column, width: int) -> Column:
    """Windows of one shingle: its words, less than zero, as band, and its own hash as key."""
    return F.transform(hashes, lambda x, at: F.struct(F.lit(-width).alias("band"), at.alias("at"), x.alias("key")))


def _own_width(n_words: Column) -> Column:
    """Words in a shingle of a template."""
    return F.least(F.lit(SHINGLE_WORDS), n_words)


def template_index(templates: DataFrame) -> DataFrame:
    """(template, n_words, shingles, hashes, keys) for templates given as (template, text).

    ``keys`` are the (band, key) pairs by which texts find it. A template without words has none."""
    cut = templates.select("template", words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    hashes = F.when(F.size("w") >= SHINGLE_WORDS, _shingle_hashes(F.col("w")))
    for width in range(1, SHINGLE_WORDS):
        hashes = hashes.when(F.size("w") == width, _shingle_hashes(F.col("w"), width))
    cut = cut.select("template", F.size("w").alias("n_words"), _shingles(F.col("w"), _own_width(F.size("w"))).alias("shingles"), hashes.alias("hashes"))
    n = F.size("hashes")
    pair = lambda band, key: F.struct(band.cast("int").alias("band"), key.alias("key"))
    stretches = F.ceil(n / STRETCH).cast("int")

    def stretch_keys(part: Column) -> Column:
        start, end = (F.floor(p * n / stretches).cast("int") for p in (part, part + 1))
        return F.transform(_band_keys(F.slice("hashes", start + 1, end - start), lambda h: F.array(F.lit(0)), STRETCH), lambda k: pair(k["band"], k["key"]))

    keys = F.when(n < SHORT, F.array(pair(-_own_width(F.col("n_words")), F.get("hashes", F.lit(0))))).otherwise(
        F.flatten(F.transform(F.sequence(F.lit(0), stretches - 1), stretch_keys))
    )
    return cut.withColumn("keys", F.array_distinct(keys))


def _may_hold(listed: Column, index: DataFrame) -> tuple[Column, list[int]]:
    """Whether a text has a shingle whose bit some template has set, and the widths of all shorter shingles."""
    bit = F.col("x").bitwiseAND(F.lit(MARKS - 1))
    marks = (
        index.select(F.explode("hashes").alias("x")).groupBy(F.shiftright(bit, 6).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(x & 63 AS int))")).alias("bits"))
    )
    # At most MARKS / 64 rows and SHINGLE_WORDS widths.
    bits = {r["at"]: r["bits"] for r in marks.collect()}
    widths = [r[0] for r in index.select(_own_width(F.col("n_words"))).distinct().collect()]
    sparse = [bits.get(i, 0) for i in range(MARKS // 64)]
    table = F.expr(f"array({','.join(f'{b}L' if b > -(2**63) else '(-9223372036854775807L - 1L)' for b in sparse)})")

    def marked(x: Column) -> Column:
        word = F.get(table, F.shiftright(x.bitwiseAND(F.lit(MARKS - 1)), 6).cast("int"))
        return F.getbit(word, x.bitwiseAND(F.lit(63)).cast("int")) == 1

    found = F.lit(False)
    for width in widths:
        found = found | F.exists(_shingle_hashes(listed, width), marked)
    return found, sorted(w for w in widths if w < SHINGLE_WORDS)


def find_templates(docs: DataFrame, templates: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Where texts hold a template: (doc_id, template, containment, word), one row per document and template.

    ``docs`` has doc_id and text, ``templates`` template and text; the templates are a table of at most some
    thousand texts. ``containment`` is the share of the template's shingles found together, and ``word`` the
    number of the word near which the fullest copy lies, the first of several. Rows that repeat a doc_id and
    text count once. NULL texts hold nothing, and templates without words are in no text.
    """
    index = staged(template_index(templates))
    may_hold, short = _may_hold(F.col("w"), index)
    rows = staged(
        docs.select("doc_id", F.xxhash64(or_empty(F.col("text"))).alias("version"), words(F.col("text")).alias("w")).filter(may_hold).dropDuplicates(["doc_id", "version"])
    )
    keys = bound(
        _shingle_hashes(F.col("w")), lambda h: F.concat(_single_keys(h, SHINGLE_WORDS), _band_keys(h, _window_starts, 2 * STRETCH))
    )
    for width in short:
        keys = F.concat(keys, _single_keys(_shingle_hashes(F.col("w"), width), width))
    candidates = (
        rows.select("doc_id", "version", F.explode(keys).alias("k")).select("doc_id", "version", "k.band", "k.key", "k.at")
        .join(index.select("template", "n_words", F.inline("keys")), ["band", "key"])
        .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_set(F.struct("template", "n_words", "at")).alias("found"))
    )
    start = F.greatest(F.lit(1), F.col("c.at") + 1 - F.col("c.n_words"))
    near = F.slice("w", start, F.col("c.at") + 1 - start + F.col("c.n_words") + 2 * STRETCH + SHINGLE_WORDS)
    share = F.size(F.array_intersect("shingles", _shingles(F.col("near"), _own_width(F.col("n_words"))))) / F.size("shingles")
    return (
        rows.join(candidates, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")))
        .select("doc_id", "w", F.explode("found").alias("c"))
        .select("doc_id", "c.template", "c.at", near.alias("near"))
        .join(index.select("template", "n_words", "shingles"), "template")
        .select("doc_id", "template", "at", share.alias("containment"))
        .filter(F.col("containment") >= containment)
        .groupBy("doc_id", "template")
        .agg(F.max(F.struct("containment", (-F.col("at")).alias("before"))).alias("best"))
        .select("doc_id", "template", "best.containment", (-F.col("best.before")).cast("long").alias("word"))
    )


def license_notices_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that declare a licence, with its identifier and wording."""
    notices = literal_table(spark, [(i, *n) for i, n in enumerate(NOTICES)], ["template", "license", "text"])
    found = find_templates(read_table(spark, sf_dir, "documents"), notices)
    return found.join(notices, "template").select("doc_id", "license", F.col("text").alias("notice"), "containment", "word")
