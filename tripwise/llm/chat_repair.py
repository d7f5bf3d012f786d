"""Repair of conversations whose turns are out of order, doubled, cut off or missing.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn: its role initials match ``(s?(ua)+)?``. The cheapest edits that
make it so are found by aligning the turns with the alternating string of each
feasible length. What the best alignment so far costs bounds both the lengths
still worth trying and how far an alignment may stray from the diagonal.

Conversations are aligned in pieces of ``PIECE`` turns, each for every role that
may stand before it. Two passes along a conversation's pieces then pick the cheapest
path, so time grows with its length, and a task holds one piece at a time.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tripwise.llm.staging import staged, with_places
from tripwise.llm.text import ASCII_SPACE, or_empty

#: Turns that are aligned at once.
PIECE = 16
#: What edits cost; a turn that ends without a sentence mark costs one more, unless it is deleted.
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
#: Pairs of neighbouring roles that a sound conversation has.
SOUND_PAIRS = ("su", "ua", "au")
#: What is still missing after a turn of each role, and after none.
ENDINGS = {"": "", "s": "ua", "u": "a", "a": ""}


def _targets(before: str, length: int) -> list[str]:
    """The strings of a length that may follow a role ("" for the beginning)."""
    first = 1 if before == "u" else 0
    plain = "".join("ua"[(first + i) % 2] for i in range(length))
    return [plain, "s" + plain[:-1]] if before == "" and length else [plain]


def align(initials: str, faults: str, target: str, limit: float = math.inf) -> tuple[float, str]:
    """The least cost of turning the roles into ``target``, and its edits: of the cheapest, the first in ASCII order.

    ``faults`` has a character per turn: ``-`` must be deleted, ``t`` is cut off. Edits are
    D(elete), I(nsert), K(eep) and R(ename); none is inserted after the last turn. Costs
    above ``limit`` may come out as infinite."""
    m, n = len(initials), len(target)
    spare = 3 * m + 2 * n if limit == math.inf else int(limit)
    cost = [[math.inf] * (n + 2) for _ in range(m + 2)]
    cost[m][n] = 0

    def edits(i: int, j: int) -> Iterator[tuple[str, float, int, int]]:
        yield "D", DELETE + cost[i + 1][j], i + 1, j
        if j < n:
            if target[j] != "s":
                yield "I", INSERT + cost[i][j + 1], i, j + 1
            if faults[i] != "-":
                more = (CUT_OFF if faults[i] == "t" else 0) + cost[i + 1][j + 1]
                if initials[i] == target[j]:
                    yield "K", more, i + 1, j + 1
                elif target[j] != "s":
                    yield "R", RENAME + more, i + 1, j + 1

    for i in range(m - 1, -1, -1):
        # Further off the diagonal, inserting or deleting alone costs more than the limit.
        for j in range(min(n, i + spare // INSERT), max(0, i - spare // DELETE) - 1, -1):
            cost[i][j] = min(e[1] for e in edits(i, j))
    audit, i, j = [], 0, 0
    while i < m and cost[0][0] < math.inf:
        edit, _, i, j = next(e for e in edits(i, j) if e[1] == cost[i][j])
        audit.append(edit)
    return cost[0][0], "".join(audit)


def piece_paths(initials: str, faults: str, before: str) -> dict[str, tuple[int, str]]:
    """For each role that a piece may end on, the least cost and its edits, starting after ``before``."""
    doomed = faults.count("-")
    usable = len(initials) - doomed
    best: dict[str, tuple[float, str]] = {}
    # Lengths near the number of usable turns come first, as they cost least.
    for apart in count():
        within = False
        for length in {usable - apart, usable + apart}:
            least = DELETE * doomed + (DELETE * apart if length < usable else INSERT * apart)
            for target in _targets(before, length) if length >= 0 else ():
                end = target[-1:] or before
                limit = best.get(end, (math.inf, ""))[0]
                if least <= limit and (limit < math.inf or apart <= usable + 2):
                    within = True
                    found = align(initials, faults, target, limit)
                    best[end] = min(best.get(end, found), found)
        if not within and apart > 2:
            return {end: found for end, found in best.items() if found[0] < math.inf}


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _schema(chat: pa.DataType, **fields: pa.DataType) -> pa.Schema:
    return pa.schema([("chat", chat), ("piece", pa.int64()), *fields.items()])


_OPTION = {"before": pa.string(), "after": pa.string(), "cost": pa.int64(), "audit": pa.string()}
_EDIT = {"place": pa.int64(), "edit": pa.string(), "role": pa.string()}


def repair_plan(signs: DataFrame) -> DataFrame:
    """The edits of every conversation by piece: (chat, piece, audit, cost, illegal, edits).

    ``signs`` has, for each piece, ``initials`` and ``faults`` of its turns. ``edits``
    names each edit's turn by its place, and the role that it gives."""
    kind = signs.schema["chat"].dataType
    chat = to_arrow_type(kind)

    def backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each role before a piece, the way through it that makes the rest cheapest."""

        paths_of = lru_cache(maxsize=1 << 14)(piece_paths)

        def rows() -> Iterator[dict]:
            current, rest = None, {}
            for piece in _listed(batches):
                if piece["chat"] != current:
                    current, rest = piece["chat"], {role: INSERT * len(end) for role, end in ENDINGS.items()}
                options, costs = [], {}
                for before in ENDINGS if piece["piece"] else [""]:
                    paths = paths_of(piece["initials"], piece["faults"], before)
                    total, audit, after = min((c + rest[a], audit, a) for a, (c, audit) in paths.items() if a in rest)
                    costs[before] = total
                    options.append({"before": before, "after": after, "cost": paths[after][0], "audit": audit})
                rest = costs
                yield {"chat": current, "piece": piece["piece"], "initials": piece["initials"], "options": options}

        yield from _in_batches(rows(), _schema(chat, initials=pa.string(), options=pa.list_(pa.struct(list(_OPTION.items())))))

    def forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Follow the cheapest way from the beginning."""

        def rows() -> Iterator[dict]:
            done, role, last = None, "", ""
            for piece in _listed(batches):
                if done and piece["chat"] != done["chat"]:
                    yield ended(done, role)
                    done = None
                elif done:
                    yield done
                if not done:
                    role, last = "", ""
                way = next(o for o in piece["options"] if o["before"] == role)
                edits, at = [], 0
                for edit in way["audit"]:
                    initial = piece["initials"][at] if edit != "I" else ""
                    place = None if edit == "I" else piece["piece"] * PIECE + at
                    if edit != "D":
                        role = initial if edit == "K" else "a" if role == "u" else "u"
                    edits.append({"place": place, "edit": edit, "role": ROLES[role] if edit in "IR" else None})
                    at += edit != "I"
                seen = last + piece["initials"]
                illegal = sum(seen[i : i + 2] not in SOUND_PAIRS for i in range(len(seen) - 1))
                last = seen[-1]
                done = {"chat": piece["chat"], "piece": piece["piece"], "audit": way["audit"], "cost": way["cost"], "illegal": illegal, "edits": edits}
            if done:
                yield ended(done, role)

        def ended(piece: dict, role: str) -> dict:
            missing = ENDINGS[role]
            more = [{"place": None, "edit": "I", "role": ROLES[r]} for r in missing]
            return piece | {"audit": piece["audit"] + "I" * len(missing), "cost": piece["cost"] + INSERT * len(missing), "edits": piece["edits"] + more}

        fields = {"audit": pa.string(), "cost": pa.int64(), "illegal": pa.int64(), "edits": pa.list_(pa.struct(list(_EDIT.items())))}
        yield from _in_batches(rows(), _schema(chat, **fields))

    key = f"chat {kind.simpleString()}, piece bigint"
    options = (
        signs.repartition("chat").sortWithinPartitions("chat", F.desc("piece"))
        .mapInArrow(backwards, f"{key}, initials string, options array<struct<before:string,after:string,cost:bigint,audit:string>>")
    )
    return (
        options.repartition("chat").sortWithinPartitions("chat", "piece")
        .mapInArrow(forwards, f"{key}, audit string, cost bigint, illegal bigint, edits array<struct<place:bigint,edit:string,role:string>>")
    )


def _line_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, joined by line feeds, as they pass."""
    chat, digest, out, kind = None, None, [], None
    for batch in batches:
        kind = batch.schema.field("chat").type
        for key, line in zip(batch.column("chat").to_pylist(), batch.column("line").to_pylist()):
            if digest and key == chat:
                digest.update(b"\n")
            else:
                if digest:
                    out.append((chat, digest.hexdigest()))
                chat, digest = key, hashlib.sha256()
            digest.update(line.encode())
    if digest:
        out.append((chat, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in out], kind), pa.array([d for _, d in out])], ["chat", "repaired_sha256"])


class ChatRepair:
    """The repair of a table of turns: (conv_id, turn, role, text), other columns are left out.

    A conversation's turns count in the order of ``turn``, NULL first, and then of role and text.
    A turn is at fault for the first of these that holds: ``blank`` (no text but white
    space; NULL is blank), ``duplicate`` (the same role and text stood before) or ``truncated`` (its last
    character besides white space is none of ``.!?``). Blank and duplicate turns are deleted. A
    NULL role is none, so such a turn is renamed or deleted. A NULL conv_id is a conversation like any other.
    """

    def __init__(self, turns: DataFrame) -> None:
        rows = turns.select(
            F.struct("conv_id").alias("chat"), "turn", F.coalesce("role", F.lit("")).alias("role"), or_empty(F.col("text")).alias("text")
        ).withColumns({"_start": F.left("text", F.lit(64)), "_hash": F.xxhash64("text")})
        #: Turns with their places in the conversation.
        self.turns = staged(with_places(rows, ["chat"], ["turn", "role", "_start", "_hash"]).drop("_start", "_hash", "group_rows"))
        self.signs = staged(self._signs())
        by_piece = (
            self.signs.groupBy("chat", F.floor(F.col("place") / PIECE).alias("piece"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("t"))
            .select("chat", "piece", F.array_join("t.initial", "").alias("initials"), F.array_join(F.transform("t.fault", self._mark), "").alias("faults"))
        )
        self.plan = staged(repair_plan(by_piece))

    @staticmethod
    def _mark(fault):
        return F.when(fault == "", " ").when(fault == "truncated", "t").otherwise("-")

    def _signs(self) -> DataFrame:
        said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
        end = F.rtrim("text", F.lit(ASCII_SPACE))
        rows = self.turns.select(
            "chat", "turn", "place", said.alias("said"), F.rpad(F.left("role", F.lit(1)), 1, " ").alias("initial"),
            F.when(end == "", "blank").when(F.right(end, F.lit(1)).isin(".", "!", "?"), "").otherwise("truncated").alias("own"),
        )
        first = rows.groupBy("chat", "said").agg(F.min("place").alias("first"))
        repeated = (F.col("place") > F.col("first")) & (F.col("own") != "blank")
        return rows.join(first, ["chat", "said"]).select(
            "chat", "turn", "place", "initial", F.when(repeated, "duplicate").otherwise(F.col("own")).alias("fault")
        )

    def repaired(self) -> DataFrame:
        """The repaired turns: (conv_id, turn, role, text, edit), numbered from 0; inserted ones have empty texts."""
        return with_places(self._repaired().withColumn("conv_id", F.col("chat.conv_id")), ["chat"], ["piece", "at"]).select(
            "conv_id", F.col("place").alias("turn"), "role", "text", "edit"
        )

    def _repaired(self) -> DataFrame:
        edits = self.plan.select("chat", "piece", F.posexplode("edits").alias("at", "e")).select(
            "chat", "piece", "at", F.col("e.place").alias("place"), F.col("e.edit").alias("edit"), F.col("e.role").alias("given")
        ).filter("edit != 'D'")
        kept = edits.filter("place IS NOT NULL").join(self.turns.drop("turn"), ["chat", "place"])
        inserted = edits.filter("place IS NULL").select("*", F.lit("").alias("role"), F.lit("").alias("text"))
        return kept.unionByName(inserted).select("chat", "piece", "at", F.coalesce("given", "role").alias("role"), "text", "edit")

    def report(self, conversations: DataFrame | None = None) -> DataFrame:
        """One row per conversation: (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256).

        ``gaps`` counts the missing turn numbers, ``illegal`` the neighbouring roles that no sound
        conversation has, and ``audit`` lists the edits in order. Those in ``conversations`` (conv_id)
        without a turn get zeros and an empty audit."""
        faults = {f: F.count_if(F.col("fault") == f) for f in ("blank", "duplicate", "truncated")}
        span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
        counted = self.signs.groupBy("chat").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *(n.alias(f) for f, n in faults.items()))
        pieces = F.array_sort(F.collect_list(F.struct("piece", "audit")))
        planned = self.plan.groupBy("chat").agg(
            F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(pieces["audit"], "").alias("audit")
        )
        lines = self._repaired().select("chat", "piece", "at", F.concat_ws(":", "role", "text").alias("line"))
        digests = (
            lines.repartition("chat").sortWithinPartitions("chat", "piece", "at").select("chat", "line")
            .mapInArrow(_line_digests, f"chat {lines.schema['chat'].dataType.simpleString()}, repaired_sha256 string")
        )
        found = counted.join(planned, "chat").join(digests, "chat", "left")
        if conversations is not None:
            found = conversations.select(F.struct("conv_id").alias("chat")).distinct().join(found, "chat", "left")
        numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
        return found.select(
            "chat.conv_id", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers), F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
