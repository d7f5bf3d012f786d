"""Small documents that the tests of this folder share. All texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, h1 string"


def odd_documents(n: int = 120, seed: int = 3) -> list[tuple]:
    """Invented documents with copies, case variants, repeated rows, NULLs, white space and one long text.

    The last two columns carry names that operators use themselves."""
    rnd = random.Random(seed)
    words = "the of and tion ing Über ñandú ÉCLAIR x 12 a, don't é".split()
    notice = "  All rights are kept by the owner of this page \t"
    texts = [None, "", " \n\t ", "one", "One", "ONE ", "two words", "İstanbul K", "\n\n", "word " * 30_000]
    while len(texts) < n:
        lines = [" ".join(rnd.choice(words) for _ in range(rnd.randrange(0, 12))) for _ in range(rnd.randrange(1, 6))]
        if rnd.random() < 0.3:
            lines.insert(rnd.randrange(len(lines) + 1), notice if rnd.random() < 0.5 else notice.upper())
        texts.append("\n".join(lines))
        if rnd.random() < 0.3:
            copy = rnd.choice(texts[10:])
            texts.append(copy.upper() if rnd.random() < 0.3 and copy.isascii() else copy)
    rows = [(i, t, "en", rnd.choice(["s1", "S2", "é", None]), len(t or ""), "x", None) for i, t in enumerate(texts)]
    rows += [rows[20], rows[20], rows[21], (None, "no id", None, None, None, None, None), (None, texts[30], None, "s1", 1, None, None)]
    rnd.shuffle(rows)
    return rows


def ascii_lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)
