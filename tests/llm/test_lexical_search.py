from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from corpus import SCHEMA, documents

from paylens.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def by_hand(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    held = {doc: Counter(TERM.findall((text or "").translate(LOWER))) for doc, text, *_ in docs}
    total, n = sum(map(Counter.total, held.values())), sum(map(bool, held.values()))
    holding = Counter(term for found in held.values() for term in found)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in holding.items()}
    ranked = []
    for item, text in items:
        wanted, scores = TERM.findall((text or "").translate(LOWER)), []
        for doc, found in held.items():
            length = 100 - 75 + 75 * found.total() * n // total
            score = sum(weight[t] * (10**9 * found[t] // (1000 * found[t] + 8 * length)) for t in wanted if t in found)
            scores += [(-score, doc)] if score > 0 else []
        ranked += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(ranked)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_ranks_equal_a_plain_search(spark, block_bytes):
    docs = documents()
    items = [(i, docs[i * 3][1][:200]) for i in range(20)]
    items += [(50, None), (51, "#*$ %&"), (52, "absent"), (53, "KAden kaDEN ÉNvol ÉNVOL one 😀"), (54, "changed wide")]
    found = search(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id int, text string"), 7, block_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == by_hand(docs, items, 7)


def test_odd_inputs(spark):
    docs = spark.createDataFrame([(5, "a b", 0), (3, "A, b!", 0), (None, "a", 0), (9, "c", 0)], "doc_id long, text string, score int")
    items = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a")], "item_id long, text string")
    found = search(docs, items).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in found] == [(1, 1, 3), (1, 2, 5)] and found[0].score == found[1].score
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
