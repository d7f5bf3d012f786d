"""Conversation repair against an exhaustive search. All chats are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

import pytest

from tripwise.llm import chat_repair
from tripwise.llm.chat_repair import ChatRepair

TURNS = "conv_id long, turn long, role string, text string, chat string, place long"
SPACE = " \t\n\x0b\f\r"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, audit) over all edits, by following what each may lead to."""

    @lru_cache(None)
    def best(i, last, inserted):
        ways = []
        if i == len(turns) and last in ("", "a"):
            ways.append((0, ""))
        if inserted < 3:
            for role in FOLLOWS[last]:
                if role != "s":
                    cost, audit = best(i, role, inserted + 1)
                    ways.append((cost + 2, "I" + audit))
        if i < len(turns):
            initial, fault = turns[i]
            cost, audit = best(i + 1, last, 0)
            ways.append((cost + 3, "D" + audit))
            if fault not in ("blank", "duplicate"):
                for role in FOLLOWS[last]:
                    edit = "K" if role == initial else "R"
                    if edit == "K" or role != "s":
                        cost, audit = best(i + 1, role, 0)
                        ways.append((cost + (edit == "R") * 2 + (fault == "truncated"), edit + audit))
        return min(ways, default=(10**9, ""))

    return best(0, "", 0)


def expected(turns):
    """The report's columns after conv_id for one conversation's (turn, role, text)."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    seen, signs = set(), []
    for _, role, text in turns:
        said = (role or "", text or "")
        end = said[1].rstrip(SPACE)
        fault = "blank" if not end else "duplicate" if said in seen else "" if end[-1] in ".!?" else "truncated"
        seen.add(said)
        signs.append((said[0][:1] or " ", fault))
    cost, audit = cheapest(tuple(signs))
    lines, at, last = [], 0, ""
    for edit in audit:
        if edit != "D":
            last = signs[at][0] if edit == "K" else "a" if last == "u" else "u"
            role = turns[at][1] if edit == "K" else {"u": "user", "a": "assistant"}[last]
            lines.append(f"{role}:{'' if edit == 'I' else turns[at][2]}")
        at += edit != "I"
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = ["".join(p) for p in zip((s for s, _ in signs), (s for s, _ in signs[1:]))]
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(sum(f == fault for _, f in signs) for fault in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def odd_turns(seed=5, chats=150):
    rnd = random.Random(seed)
    rows = []
    for chat in range(chats):
        n = rnd.choice([1, 2, 3, 5, 8, 20]) if chat > 2 else 150
        for turn in range(n):
            role = "user" if turn % 2 == 0 else "assistant"
            if rnd.random() < 0.25:
                role = rnd.choice(["system", "user", "assistant", None, "tool", ""])
            text = rnd.choice([f"Text {turn}.", f"text {turn}! \n", f"cut off {turn}", " \t", "", None, "Yes.", "Yes.", f"É {turn}?"])
            if rnd.random() > 0.1:
                rows.append((chat or None, None if rnd.random() < 0.03 else turn, role, text, "x", None))
    rows += rows[:5]
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("piece", [16, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, piece):
    monkeypatch.setattr(chat_repair, "PIECE", piece)
    rows = odd_turns()
    chats = defaultdict(list)
    for r in rows:
        chats[r[0]].append(r[1:4])
    repair = ChatRepair(spark.createDataFrame(rows, TURNS).repartition(4))
    known = spark.createDataFrame([(c,) for c in [*chats, 999]], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in repair.report(known).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {c: expected(t) for c, t in chats.items()}
    lines = defaultdict(list)
    for r in sorted(repair.repaired().collect(), key=lambda r: r.turn):
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert all(hashlib.sha256("\n".join(lines[c]).encode()).hexdigest() == row[-1] for c, row in found.items())


def test_empty_table(spark):
    assert ChatRepair(spark.createDataFrame([], TURNS)).report().count() == 0
