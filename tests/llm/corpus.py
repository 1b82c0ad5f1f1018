"""Small invented documents for the corpus tests, with the odd cases every operator must survive."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents() -> list[tuple]:
    """About 150 made-up texts: plain, copied, repetitive, empty, missing and very long ones."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "ÉN", "Sur") for b in ("den", "tra", "vol", "x", "ñe", "per")]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [prose(rng.randint(1, 160)) for _ in range(80)]
    texts += [texts[i] for i in (1, 1, 1, 5, 9)]
    for i in range(10, 30):
        words = texts[i].split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    line = prose(30)
    texts += [f"{line}\n{line}\n\n {line}", "a b c d e f g h " * 12, "\t\n  \r", "", None, None, "#*$ %&|<>" * 9]
    texts += ["one", "one two\vthree\ffour", "tab\tand blank   wide", prose(60000), "😀 \U00010348 ok " * 10]
    rows = [(i, text, "en", f"host{i % 4}" if i % 7 else None, None) for i, text in enumerate(texts)]
    return rows + [(len(rows), texts[1], None, "", None)]
