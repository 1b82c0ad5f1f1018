from __future__ import annotations

import hashlib
import random
from collections import Counter

from corpus import SCHEMA, documents

from paylens.llm.repeated_spans import remove_repeats, suffix_array


def by_hand(rows: list[tuple]) -> list[tuple]:
    bodies = [(row[1] or "").encode() for row in rows]
    seen = Counter(b[i : i + 200] for b in bodies for i in range(len(b) - 199))
    result = []
    for row, b in zip(rows, bodies):
        gone, until = bytearray(len(b) + 1), 0
        for i in range(len(b)):
            if i + 200 <= len(b) and seen[b[i : i + 200]] > 1:
                until = i + 200
            gone[i] = i < until
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = sum(gone[i] and not gone[i - 1] for i in range(len(b)))
        result.append((str(row[0]), len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(result)


def test_suffixes_are_in_order():
    rng = random.Random(0)
    for _ in range(2000):
        text = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_removed_bytes_equal_a_plain_count_of_all_strings(spark):
    rng = random.Random(6)
    rows = [row for row in documents() if len(row[1] or "") < 9000]
    passage = "".join(rng.choice("abcdé ") for _ in range(260))
    noise = lambda n: "".join(rng.choice("xyz w") for _ in range(n))
    texts = [noise(rng.randrange(200)) + passage[rng.randrange(60) : 200 + rng.randrange(60)] + noise(150) for _ in range(30)]
    texts += ["ab" * 300, "q" * 199, "q" * 200, passage[:205] + passage[:203], None]
    rows += [(500 + i, text, None, None, None) for i, text in enumerate(texts)] + [(None, passage, None, None, None)]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA)).drop("kept").collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == by_hand(rows)
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
