"""Small document tables for the tests.  All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, score double, kept string"


def prose(seed: int, words: int, per_line: int = 25) -> str:
    """Made-up words, a few of them common, in lines."""
    r = random.Random(seed)
    common = ["the", "of", "and", "to", "in", "is"]
    out = [r.choice(common) if r.random() < 0.4 else "".join(r.choices("abcdefghiklmnoprstuvw", k=r.randint(4, 9))) for _ in range(words)]
    return "\n".join(" ".join(out[i:i + per_line]) for i in range(0, words, per_line))


def odd_rows() -> list[tuple]:
    """Null, empty, blank, repeated, very short and very long texts, a null id, and columns whose
    names operators use for their results."""
    long_text = prose(1, 30_000)
    return [(1, None, "en", 0.5, "x"), (2, "", "en", None, None), (3, " \n\t\n", None, 1.0, "x"), (4, "one", "en", 0.5, "x"),
            (5, prose(2, 200), "en", 0.5, "x"), (5, prose(2, 200), "en", 0.5, "x"), (5, prose(3, 80), "en", 0.5, "x"),
            (None, prose(2, 200), None, 0.5, "x"), (6, prose(2, 200), "en", 0.5, "x"), (7, long_text, "en", 0.5, "x"),
            (8, "same " * 3000, "en", 0.5, "x"), (9, "É ß 漢字   12 !!", "xx", 0.5, "x")]
