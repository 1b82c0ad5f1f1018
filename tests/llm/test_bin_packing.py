from __future__ import annotations

import random
from collections import defaultdict

from corpus import SCHEMA, documents

from paylens.llm.bin_packing import best_fit, pack_documents, token_counts
from paylens.llm.queries import tokenizer_path


def check(rows: list, lengths: list[tuple], capacities: tuple[int, ...]) -> float:
    """Every token is packed once, sequences don't overlap and none could be shorter. Gives the fill."""
    bins, parts = defaultdict(list), defaultdict(int)
    for r in rows:
        bins[r.bin_id, r.capacity].append((r.bin_start, r.piece_length))
        parts[r.doc_id] += r.piece_length
    total = defaultdict(int)
    for key, length in lengths:
        total[key] += length or 0
    assert parts == {key: n for key, n in total.items() if n}
    for (_, capacity), pieces in bins.items():
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
        assert capacity == min(c for c in capacities if c >= end)
    return sum(total.values()) / max(sum(capacity for _, capacity in bins), 1)


def test_packing_is_whole_and_tight(spark):
    rng = random.Random(3)
    lengths = [(i, int(rng.lognormvariate(5.5, 1.2)) + 1) for i in range(6000)] + [(7, 300), (8, 0), (9, None), (None, 40), (10, 25000)]
    docs = spark.createDataFrame(lengths, "doc_id long, length long")
    rows = pack_documents(docs, capacities=(512, 1024, 4096), group_pieces=2000).collect()
    assert check(rows, lengths, (512, 1024, 4096)) > 0.97


def test_short_sequences_are_opened_for_what_is_left():
    assert best_fit([30], (64, 128), 8) == [(0, 0, 64)]
    assert {size for *_, size in best_fit([100, 20, 8], (64, 128), 8)} == {128}
    assert best_fit([], (64,)) == []


def test_documents_by_their_tokens(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    counted = token_counts(docs, tokenizer_path())
    lengths = [(r.doc_id, r.length) for r in counted.collect()]
    assert len(lengths) == docs.count() and min(n for _, n in lengths) == 1
    check(pack_documents(counted).collect(), lengths, (512, 1024, 2048, 4096))
    assert pack_documents(token_counts(docs.limit(0), tokenizer_path())).count() == 0
