"""Byte-level BPE against the tiktoken library."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import tiktoken

from tests.llm.rows import DOCS, odd_documents
from tripwise.llm import bpe

LETTERS = "ab cdehltsrev'  \n1234!?é漢字ßñ​\U0001f600"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return bpe.load_tokenizer(spark)


@pytest.fixture(scope="module")
def library(tokenizer):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=tokenizer.ids, special_tokens={})


def invented(rnd, most=40):
    return "".join(rnd.choice(LETTERS) for _ in range(rnd.randrange(most)))


def test_same_ids_as_the_library(tokenizer, library):
    rnd = random.Random(1)
    for text in ["", "<|endoftext|>", "ab" * 5000 + "x" * 3000 + " " * 5000, *(invented(rnd) for _ in range(5000))]:
        ids = tokenizer.encode(text)
        assert ids == library.encode_ordinary(text)
        assert tokenizer.decode(ids).decode() == text


def test_appended_bytes_extend_the_table(tokenizer):
    last: list[int] = []
    word = "internationalisation".encode()
    for n in range(1, len(word) + 1):
        tokenizer.extend(word[:n], last)
        assert tokenizer.read_back(last) == tokenizer.encode_piece(word[:n].decode())


def test_edits_keep_the_encoding_right(tokenizer, library):
    rnd = random.Random(2)
    for _ in range(1500):
        edited = bpe.EditableText(tokenizer, invented(rnd))
        for _ in range(3):
            start = rnd.randrange(len(edited.text) + 1)
            edited.replace(start, rnd.randrange(start, len(edited.text) + 1), invented(rnd, 6))
            edited.append(invented(rnd, 3))
            assert edited.ids() == library.encode_ordinary(edited.text)


def test_tables(spark, tokenizer, library):
    rows = odd_documents()
    found = bpe.tokenize(spark.createDataFrame(rows, DOCS), tokenizer).collect()
    wanted = sorted((str(r[0]), library.encode_ordinary(r[1] or "")) for r in rows)
    assert sorted((str(r["doc_id"]), r["token_ids"]) for r in found) == wanted
    assert bpe.token_digests(spark.createDataFrame([], DOCS), tokenizer).count() == 0


def test_digests_of_ids_and_of_what_they_decode_to(spark, tokenizer, library):
    rows = odd_documents()
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        digests = (hashlib.sha256(" ".join(map(str, ids)).encode()), hashlib.sha256((text or "").encode()))
        expected[doc_id, len(ids), *(d.hexdigest() for d in digests)] += 1
    found = bpe.token_digests(spark.createDataFrame(rows, DOCS).repartition(3), tokenizer).collect()
    assert Counter(map(tuple, found)) == expected
