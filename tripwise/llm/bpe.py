"""Byte-level BPE: whole texts to token ids and back.

A text is cut into pieces by a split pattern, and each piece is encoded by
dynamic programming over its prefixes. Exactly one token can end the encoding
of a prefix: the one that leaves a shorter prefix whose own last token would
still stand beside it. So one token per prefix is all that is stored, a piece of
any length takes linear time, appended bytes extend the table, and an edit
re-encodes only the pieces around it.
"""

from __future__ import annotations

import base64
import hashlib
import os

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.staging import sent_to_tasks
from tripwise.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are cut into pieces; must match the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after a piece that can change where it ends.
LOOKAHEAD = 2
#: Pieces and token pairs that a task remembers.
REMEMBERED = 250_000


def read_ranks(lines: list[str]) -> list[bytes]:
    """Token bytes by id, from lines of base64 token and rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(str.split, filter(str.strip, lines))}
    return [ranks[i] for i in range(len(ranks))]


class Tokenizer:
    """Encoder and decoder for a list of tokens in merge order."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = tokens, pattern
        self.ids = {t: i for i, t in enumerate(tokens)}
        self.names = [str(i) for i in range(len(tokens))]
        self.find = regex.compile(pattern)
        # Names all tokens that end at a byte, the longest first. It works on
        # characters, so bytes are passed as the characters of the same number.
        self.endings = ahocorasick.Automaton()
        for i, t in enumerate(tokens):
            self.endings.add_word(t.decode("latin-1"), (i, len(t)))
        self.endings.make_automaton()
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.beside: dict[tuple[int, int], bool] = {}
        self.known: dict[str, list[int]] = {}
        self.known_before: dict[str, list[int]] = {}

    def __reduce__(self):
        return Tokenizer, (self.tokens, self.pattern)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made this one; None for a single byte.

        They are what the earlier merges alone make of its bytes."""
        if token not in self.halves:
            parts = [self.ids[bytes([b])] for b in self.tokens[token]]
            while len(parts) > 2:
                merged = [self.ids.get(self.tokens[a] + self.tokens[b], token) for a, b in zip(parts, parts[1:])]
                first = min(range(len(merged)), key=merged.__getitem__)
                parts[first : first + 2] = [merged[first]]
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def stand_together(self, left: int, right: int) -> bool:
        """Whether both tokens survive when their joined bytes are encoded.

        Merges are taken back from the latest on. Had the parts that met at the
        border before a merge been an earlier merge themselves, they would
        have joined across it. Of equal merges the left one comes first.
        """
        pair = left, right
        if pair not in self.beside:
            if len(self.beside) > 4 * REMEMBERED:
                self.beside.clear()
            limit, stands = len(self.tokens), True
            while True:
                if self.ids.get(self.tokens[left] + self.tokens[right], limit) < limit:
                    stands = False
                    break
                ends, starts = self._halves(left), self._halves(right)
                if ends is None and starts is None:
                    break
                if starts is None or (ends is not None and left > right):
                    limit, left = left, ends[1]
                else:
                    limit, right = right + 1, starts[0]
            self.beside[pair] = stands
        return self.beside[pair]

    def extend(self, data: bytes, last: list[int]) -> None:
        """Find the last token of each prefix of ``data`` that ``last`` doesn't cover yet."""
        beside, done = self.beside, len(last)
        for end, (token, length) in self.endings.iter(data.decode("latin-1")):
            if end == done:
                start = end + 1 - length
                if start == 0 or (beside.get((last[start - 1], token)) or self.stand_together(last[start - 1], token)):
                    last.append(token)
                    done += 1

    def read_back(self, last: list[int]) -> list[int]:
        """The encoding of the longest prefix, from its last token to its first."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return found[::-1]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece. Short pieces are remembered; of two generations, the older one is forgotten."""
        ids = self.known.get(piece) or self.known_before.get(piece)
        if ids is None:
            data = piece.encode("utf-8")
            whole = self.ids.get(data)
            if whole is None:
                self.extend(data, last := [])
                ids = self.read_back(last)
            else:
                ids = [whole]
        if len(piece) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known_before = dict(self.known)
                self.known.clear()
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        known = self.known.get
        for piece in self.find.findall(text):
            ids += known(piece) or self.encode_piece(piece)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class EditableText:
    """A text with its encoding, kept right under edits without encoding it anew."""

    def __init__(self, tokenizer: Tokenizer, text: str = ""):
        self.tokenizer, self.text = tokenizer, text
        self.pieces = [m.span() for m in tokenizer.find.finditer(text)]

    def ids(self) -> list[int]:
        return [i for a, b in self.pieces for i in self.tokenizer.encode_piece(self.text[a:b])]

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of text[start:end].

        Pieces that end well before the edit stay. From there the text is cut again,
        until a piece starts where an old one did behind the edit: splitting
        looks only ahead, so all later pieces stay too.
        """
        shift = len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        before = [p for p in self.pieces if p[1] + LOOKAHEAD <= start]
        after = {a + shift: n for n, (a, _) in enumerate(self.pieces) if a >= end}
        at = before[-1][1] if before else 0
        for m in self.tokenizer.find.finditer(self.text, at):
            if m.start() in after:
                before += [(a + shift, b + shift) for a, b in self.pieces[after[m.start()] :]]
                break
            before.append(m.span())
        self.pieces = before


def load_tokenizer(spark: SparkSession, folder: str | None = None) -> Tokenizer:
    """Read the rank file with Spark from ``folder``, by default $TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    place = folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    if place.startswith("file://"):
        with open(f"{place[7:]}/{RANKS_FILE}") as lines:
            return Tokenizer(read_ranks(list(lines)))
    return Tokenizer(read_ranks([r[0] for r in spark.read.text(f"{place}/{RANKS_FILE}").collect()]))


def tokenize(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(doc_id, token_ids) of every whole text; NULL counts as empty and has no tokens."""
    return _by_text(docs, tokenizer, "token_ids array<int>", lambda t, ids: (ids,))


def _by_text(docs: DataFrame, tokenizer: Tokenizer, schema: str, of) -> DataFrame:
    """doc_id and the columns that ``of(tokenizer, ids)`` makes from each text's ids."""
    sent = sent_to_tasks(docs.sparkSession, tokenizer)
    names = [part.split()[0] for part in schema.split(", ")]
    types = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    kinds = [types[part.split()[1]] for part in schema.split(", ")]

    def batches(parts):
        own = sent()
        for part in parts:
            texts = part.column("text")
            for at in range(0, len(texts), 256):
                found = [of(own, own.encode(t.as_py() or "")) for t in texts[at : at + 256]]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id")[at : at + 256], *columns], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(batches, f"doc_id {kind}, {schema}")


def _digests(tokenizer: Tokenizer, ids: list[int]) -> tuple[int, str, str]:
    return (
        len(ids),
        hashlib.sha256(" ".join(map(tokenizer.names.__getitem__, ids)).encode()).hexdigest(),
        hashlib.sha256(tokenizer.decode(ids)).hexdigest(),
    )


def token_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Per text: how many tokens, a digest of the ids, and one of what they decode to."""
    return _by_text(docs, tokenizer, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", _digests)


def token_digests_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return token_digests(read_table(spark, sf_dir, "documents"), load_tokenizer(spark))
