from __future__ import annotations

import re
import struct
from collections import defaultdict

import xxhash

from paylens.llm.queries import source_mixture
from paylens.llm.source_mix import apply_mix, plan_mix, source_targets


def targets(spark, sizes, weights):
    rows = spark.createDataFrame(sizes, "mix_source string, source_size long")
    found = {r.mix_source: r.target for r in source_targets(rows, weights, 3).collect()}
    return [found[source] for source, _ in sizes]


def test_targets_share_the_total_by_weight(spark):
    assert targets(spark, [("b", 600), ("a", 600)], (1, 2)) == [800, 400]
    # "a" wants half of 1,010 words but may only be repeated three times.
    assert targets(spark, [("a", 10), (None, 1000)], (1, 1)) == [30, 980]
    # Two sources reach their limits one after the other.
    assert targets(spark, [("a", 10), ("b", 200), ("c", 1000)], (1, 1, 1)) == [30, 590, 590]
    assert targets(spark, [("a", 10), ("b", 100), ("c", 1000)], (1, 1, 1)) == [30, 300, 780]
    assert targets(spark, [("a", 0)], (1,)) == [0]
    assert targets(spark, [], (1,)) == []


def plain_mix(rows, target, power=0.25, most=3):
    """Copies of each document of one source, by halving intervals and by sorting all exact ratios."""
    favour = {i: 2 ** (power * size.bit_length()) for i, size in rows}
    expected = lambda level: {i: min(level * favour[i], most) for i, _ in rows}
    low, high = 0.0, float(most)
    for _ in range(200):
        middle = (low + high) / 2
        enough = sum(expected(middle)[i] * size for i, size in rows) >= target
        low, high = (low, middle) if enough else (middle, high)
    copies = {i: int(n + 1e-9) for i, n in expected(high).items()}
    share = {i: max(n - copies[i], 0) for i, n in expected(high).items()}

    def ratio(i):
        first = xxhash.xxh64_intdigest(struct.pack("<q", i), seed=42)
        signed = xxhash.xxh64_intdigest(struct.pack("<i", 0), seed=first)
        draw = (signed % 2**52 + 0.5) / 2**52
        return draw / (1 - draw) / (share[i] / (1 - share[i]))

    wanted = target - sum(copies[i] * size for i, size in rows)
    taken, best, chosen = 0, (wanted, 0), sorted((i for i, s in share.items() if s > 1e-9), key=ratio)
    for n, i in enumerate(chosen, 1):
        taken += dict(rows)[i]
        best = min(best, (abs(taken - wanted), n))
    for i in chosen[: best[1]]:
        copies[i] += 1
    return copies


def test_same_choice_as_plain_pareto_sampling(spark):
    rows = [(i, "abc"[i % 3], 1 + (i * i * 7919) % (40 if i % 4 else 3000)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    found = apply_mix(docs, plan_mix(docs)).collect()
    for source in "abc":
        own = [(i, size) for i, s, size in rows if s == source]
        target = next(r.target for r in found if r.source == source)
        assert {r.doc_id: r.copies for r in found if r.source == source} == plain_mix(own, target)


def test_long_texts_are_likelier(spark):
    rows = [(i, "ab"[i % 2], 20 if i % 4 < 2 else 2000) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    mean = {(r.source, r.size): r.n for r in apply_mix(docs, plan_mix(docs)).groupBy("source", "size").agg({"copies": "avg"}).toDF("source", "size", "n").collect()}
    for source in "ab":
        # 20 has 5 binary digits and 2,000 has 11.
        assert abs(mean[source, 2000] / mean[source, 20] / 2 ** (0.25 * 6) - 1) < 0.1


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    rows = [(i, f"s{i % 5}" if i % 11 else None, 50 + i % 100) for i in range(20000)]
    sized = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    runs = []
    for parts in (2, 7):
        docs = sized.repartition(parts)
        runs.append({r.doc_id: r for r in apply_mix(docs, plan_mix(docs)).collect()})
    assert runs[0] == runs[1] and len(runs[0]) == len(rows)
    taken, target = defaultdict(int), {}
    for r in runs[0].values():
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 300 for s in target)
    assert sum(target.values()) == sum(r[2] for r in rows)


def test_stored_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    found = source_mixture(spark, odd).collect()
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((str(r.doc_id), r.size) for r in found) == sorted((str(r.doc_id), count(r.text)) for r in docs)
    assert all(r.taken <= 3 * r.size for r in found)


def test_odd_inputs(spark):
    schema = "doc_id bigint, source string, size bigint, share string"
    empty = spark.createDataFrame([], schema)
    assert apply_mix(empty, plan_mix(empty)).count() == 0
    odd = spark.createDataFrame([(None, None, 0, "x"), (1, "", 4, "x"), (1, "", 4, "x")], schema)
    assert [r.copies for r in apply_mix(odd, plan_mix(odd)).orderBy("size").collect()] == [0, 1, 1]
