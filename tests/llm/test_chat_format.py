"""Chats packed and read back. All turns are made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from tripwise.llm import chat_format
from tripwise.llm.bpe import load_tokenizer
from tripwise.llm.chat_format import conversation_digests, format_chats, format_turn, read_turn

ODD = ["", "<|end|>\n", "<|assistant|>\nyes", r"<\|end|>", r"<\\|a\|", "a<", "|>\n<|", "\n\n", "é<|", "hello"]
SCHEMA = "conv_id long, turn long, role string, text string, pack string, own int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_read_back():
    for role in ["user", "a|>\nb", "100%7C", "<|x|>"]:
        for text in ODD:
            written, first, last = format_turn(role, text)
            assert read_turn(written) == (role, text)
            assert chat_format.unescape(written[first:last]) == text
            assert "<|" not in written[2 : -len(chat_format.END)]


@pytest.mark.parametrize("size", [256, 3])
def test_conversations_read_back(spark, monkeypatch, size):
    monkeypatch.setattr(chat_format, "PACK_SIZE", size)
    rows = []
    for conv in range(60):
        # Many conversations start alike and part later.
        said = ["hello" if conv % 3 else ODD[conv % 10], ODD[conv % 2], ODD[conv % 7], ODD[conv % 5]][: conv % 4 + 1]
        rows += [(conv, t, ("user", "assistant")[t % 2], s, "x", 1) for t, s in enumerate(said)]
    rows += [(60, 0, None, None, None, None), (None, 1, "assistant", "b", None, 1), (None, 0, "user", "a", None, 1), rows[5]]
    talks = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        talks[conv].append((turn, role or "", text or ""))
    packs = format_chats(spark.createDataFrame(rows, SCHEMA).repartition(4))
    found = {r["conv_id"]: r for r in conversation_digests(packs).collect()}
    assert found.keys() == talks.keys()
    for conv, turns in talks.items():
        turns.sort()
        taught = "".join(t for _, role, t in turns if role == "assistant")
        assert found[conv][1:] == (
            len(turns), sha("".join(f"{role}\n{t}\n" for _, role, t in turns)), len(taught), sha(taught),
            sum(len(format_turn(role, t)[0]) for _, role, t in turns),
        )
    for pack in packs.collect():
        seen = set()
        for turn in pack["turns"]:
            # Positions go on from the ancestors, and a shared beginning is written once.
            assert turn["position"] == sum(s["end"] - s["start"] for s in turn["attends_to"])
            path = tuple(pack["text"][s["start"] : s["end"]] for s in turn["attends_to"]) + (pack["text"][turn["start"] : turn["end"]],)
            assert path not in seen
            seen.add(path)


def test_a_long_conversation_takes_memory_by_its_text():
    turns = [("user", f"turn {i}") for i in range(50_000)]
    text, written, members = chat_format.pack_conversations([(1, turns), (2, turns[:30_000] + [("user", "end")])])
    assert max(len(t["attends_to"]) for t in written) == 2  # one more where the conversations part
    for member, own in zip(members, (turns[:30_000] + [("user", "end")], turns)):
        assert chat_format.read_conversation(text, written, member["last_turn"])[0] == own


def test_packs_in_tokens(spark):
    tokenizer = load_tokenizer(spark)
    rows = [(c, t, ("user", "assistant")[t % 2], f"{ODD[(t + c * (t > 1)) % 10]} said é {t}", None, None) for c in range(12) for t in range(c % 5 + 1)]
    packs = format_chats(spark.createDataFrame(rows, SCHEMA))
    tokens = {r.pack: r for r in chat_format.tokenize_packs(packs, tokenizer).collect()}
    for pack in packs.collect():
        ids, positions, turns = tokens[pack.pack][1:]
        assert tokenizer.decode(ids).decode() == pack.text and len(positions) == len(ids)
        for written, turn in zip(pack.turns, turns):
            part = lambda t, a, b: tokenizer.decode(ids[t[a] : t[b]]).decode()
            assert part(turn, "learn_start", "learn_end") == pack.text[written.learn_start : written.learn_end]
            path, at = [turn], turn.parent
            while at is not None:
                path.append(turns[at])
                at = turns[at].parent
            own = [i for t in reversed(path) for i in range(t.start, t.end)]
            assert [positions[i] for i in own] == list(range(len(own)))
            assert [i for s in turn.attends_to for i in range(s.start, s.end)] == own[: len(own) - (turn.end - turn.start)]


def test_no_conversations(spark):
    assert conversation_digests(format_chats(spark.createDataFrame([], SCHEMA))).count() == 0
