"""Chat conversations as packed training text with shared beginnings stored once.

Conversations that start with the same turns share them: their turns form a
prefix tree, which is written depth first, each turn once. Every turn carries
its position in its conversation and the stretches of the pack that it may
attend to, its ancestors, so a model reads each conversation as if it stood alone. Ancestors that
stand side by side are one stretch. ``tokenize_packs`` gives the same in tokens.

A turn is written as ``<|role|>``, a line feed, its text and ``<|end|>`` with a line feed.
Within texts each ``<|`` becomes ``<\\|``, and one that already has backslashes gets
another, so no text can end its turn or start a new one. Roles are percent-encoded where needed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.llm.bpe import Tokenizer
from tripwise.llm.staging import sent_to_tasks

#: Conversations that one pack holds at most, on average.
PACK_SIZE = 256
END = "<|end|>\n"
LEARNED_ROLE = "assistant"

SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
#: One turn in a pack. ``start`` to ``end`` are its characters there; ``learn_start`` to
#: ``learn_end`` those under the loss mask (empty unless the assistant speaks). ``parent`` numbers the turn before.
TURN = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("start", "end", "position", "learn_start", "learn_end", "parent")]
    + [T.StructField("attends_to", T.ArrayType(SPAN))]
)
PACK = T.StructType(
    [
        T.StructField("pack", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("turns", T.ArrayType(TURN)),
        T.StructField(
            "conversations",
            T.ArrayType(T.StructType([T.StructField("conv_id", T.LongType()), T.StructField("last_turn", T.IntegerType())])),
        ),
    ]
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return role.replace("%", "%25").replace("|", "%7C")


def unescape_role(role: str) -> str:
    return role.replace("%7C", "|").replace("%25", "%")


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The written turn, and where its text starts and ends in it."""
    head = f"<|{escape_role(role)}|>\n"
    body = escape(text)
    return head + body + END, len(head), len(head) + len(body)


def read_turn(written: str) -> tuple[str, str]:
    """Role and text of a written turn."""
    role, _, text = written[2 : -len(END)].partition("|>\n")
    return unescape_role(role), unescape(text)


def after_turn(parent: dict | None) -> dict:
    """Where a turn that follows ``parent`` stands, and what it may attend to."""
    if not parent:
        return {"position": 0, "attends_to": []}
    seen, start = parent["attends_to"], parent["start"]
    if seen and seen[-1]["end"] == start:
        seen, start = seen[:-1], seen[-1]["start"]
    return {"position": parent["position"] + parent["end"] - parent["start"], "attends_to": [*seen, {"start": start, "end": parent["end"]}]}


def pack_conversations(conversations: list[tuple[int, list[tuple[str, str]]]]) -> tuple[str, list[dict], list[dict]]:
    """Write conversations, given as (id, [(role, text), ...]), into one pack: text, turns, conversations.

    Sorted by their turns, conversations come in depth-first order of their
    prefix tree, and each shares a beginning with the one before it.
    """
    text, length, turns, members = [], 0, [], []
    path: list[tuple[tuple[str, str], int]] = []
    for conv_id, own in sorted(conversations, key=lambda c: (c[1], c[0] is None, c[0])):
        shared = 0
        while shared < min(len(path), len(own)) and path[shared][0] == own[shared]:
            shared += 1
        del path[shared:]
        for role, said in own[shared:]:
            written, first, last = format_turn(role, said)
            parent = path[-1][1] if path else None
            learned = role == LEARNED_ROLE
            turns.append(
                {
                    "start": length,
                    "end": length + len(written),
                    "learn_start": length + (first if learned else 0),
                    "learn_end": length + (last if learned else 0),
                    "parent": parent,
                    **after_turn(None if parent is None else turns[parent]),
                }
            )
            path.append(((role, said), len(turns) - 1))
            text.append(written)
            length += len(written)
        members.append({"conv_id": conv_id, "last_turn": path[-1][1] if path else None})
    return "".join(text), turns, members


def format_chats(conversations: DataFrame) -> DataFrame:
    """Pack all conversations: one row per pack (see ``PACK``).

    ``conversations`` has conv_id, turn, role and text, one row per turn. Turns go
    by ``turn``, then role and text; a NULL role or text is empty, and rows with a
    NULL conv_id form one conversation. Conversations with the same first turn
    share packs; where many do, they are dealt to several packs, each of which
    holds the shared turns once.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("own"))
    first = F.xxhash64(F.get("own", F.lit(0))["role"], F.get("own", F.lit(0))["text"])
    whole = whole.withColumn("first", first)
    packs = whole.groupBy("first").agg(F.ceil(F.count(F.lit(1)) / PACK_SIZE).alias("packs"))
    dealt = whole.join(packs, "first").select(
        F.concat_ws("-", F.hex("first"), F.pmod(F.xxhash64("conv_id"), F.col("packs"))).alias("pack"), "conv_id", "own"
    )

    def write(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        text, turns, members = pack_conversations(
            [(r["conv_id"], [(t["role"], t["text"]) for t in r["own"]]) for r in rows]
        )
        row = {"pack": rows[0]["pack"], "text": text, "turns": turns, "conversations": members}
        return pa.Table.from_pylist([row], schema=_pack_schema())

    return dealt.groupBy("pack").applyInArrow(write, PACK)


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_TURNS = pa.list_(pa.struct([*((n, pa.int64()) for n in TURN.names[:-1]), ("attends_to", pa.list_(_SPAN))]))


def _pack_schema() -> pa.Schema:
    member = pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())])
    return pa.schema([("pack", pa.string()), ("text", pa.string()), ("turns", _TURNS), ("conversations", pa.list_(member))])


def pack_tokens(text: str, turns: list[dict], encode: Callable[[str], list[int]]) -> tuple[list[int], list[int], list[dict]]:
    """Token ids of a pack, their positions, and its turns measured in tokens.

    What is under the loss mask has tokens of its own. A token may attend to its turn's
    ``attends_to`` and to what stands before it in the turn."""
    ids: list[int] = []
    positions: list[int] = []
    measured: list[dict] = []
    for turn in turns:
        edges = [len(ids)]
        cuts = [turn[c] for c in ("start", "learn_start", "learn_end", "end")]
        for a, b in zip(cuts, cuts[1:]):
            ids += encode(text[a:b])
            edges.append(len(ids))
        parent = turn["parent"]
        own = dict(zip(("start", "learn_start", "learn_end", "end"), edges)) | {"parent": parent}
        measured.append(own | after_turn(None if parent is None else measured[parent]))
        first = measured[-1]["position"]
        positions += range(first, first + edges[-1] - edges[0])
    return ids, positions, measured


def tokenize_packs(packs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Packs for training: (pack, token_ids, position_ids, turns), see ``pack_tokens``."""
    sent = sent_to_tasks(packs.sparkSession, tokenizer)

    def batches(parts):
        encode = sent().encode
        for part in parts:
            found = [pack_tokens(p["text"], p["turns"], encode) for p in part.to_pylist()]
            columns = zip(*found) if found else ([], [], [])
            kinds = (pa.list_(pa.int32()), pa.list_(pa.int32()), _TURNS)
            yield pa.RecordBatch.from_arrays(
                [part.column("pack"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["pack", "token_ids", "position_ids", "turns"]
            )

    schema = T.StructType([PACK["pack"], *(T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("token_ids", "position_ids")), PACK["turns"]])
    return packs.select("pack", "text", "turns").mapInArrow(batches, schema)


def read_conversation(text: str, turns: list[dict], last_turn: int | None) -> tuple[list[tuple[str, str]], str, int]:
    """One conversation out of a pack: its turns, all text it teaches (unescaped), and its length as written."""
    path = []
    while last_turn is not None:
        path.append(turns[last_turn])
        last_turn = path[-1]["parent"]
    path.reverse()
    said = [read_turn(text[t["start"] : t["end"]]) for t in path]
    taught = "".join(unescape(text[t["learn_start"] : t["learn_end"]]) for t in path)
    return said, taught, sum(t["end"] - t["start"] for t in path)


def conversation_digests(packs: DataFrame) -> DataFrame:
    """Read every conversation back from its pack: turns, text under the loss mask, and lengths."""
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    def batches(parts):
        for part in parts:
            found = []
            for pack in part.to_pylist():
                for member in pack["conversations"]:
                    said, taught, length = read_conversation(pack["text"], pack["turns"], member["last_turn"])
                    spoken = "".join(f"{role}\n{text}\n" for role, text in said)
                    found.append((member["conv_id"], len(said), _sha256(spoken), len(taught), _sha256(taught), length))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*found)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [p.split()[0] for p in schema.split(", ")])

    return packs.select("text", "turns", "conversations").mapInArrow(batches, schema)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()
