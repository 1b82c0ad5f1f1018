from __future__ import annotations

import random
import re

import numpy as np
from corpus import SCHEMA, documents

from paylens.llm import near_copies as module
from paylens.llm.components import connected_components
from paylens.llm.near_copies import SignatureTree, bitmap, could_match, near_copies


def shingle_set(text: str | None) -> frozenset:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def by_hand(rows: list[tuple]) -> set[tuple]:
    sets = [shingle_set(row[1]) for row in rows]
    label = [row[0] for row in rows]
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {(row[0], len(s), c) for row, s, c in zip(rows, sets, label)}


def edited(rng: random.Random, words: list[str], n: int) -> str:
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(999)}"
    return " ".join(words)


def corpus() -> list[tuple]:
    rng = random.Random(1)
    texts = [row[1] for row in documents() if len(row[1] or "") < 9000]
    base = [f"w{rng.randrange(400)}" for _ in range(150)]
    texts += [edited(rng, base, rng.randrange(6)) for _ in range(120)]
    texts += [" ".join(base[:60]) + f" own{i} " + " ".join(f"x{rng.randrange(900)}" for _ in range(60)) for i in range(40)]
    return [(i, text, None, None, None) for i, text in enumerate(texts)]


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    assert set(map(tuple, near_copies(docs).collect())) == by_hand(rows)
    monkeypatch.setattr(module, "BLOCK", 16)
    assert set(map(tuple, near_copies(docs).collect())) == by_hand(rows)


def test_texts_that_were_extended_are_linked(spark):
    rng = random.Random(3)
    rows = []
    for i in range(60):
        words = [f"t{i}w{k}" for k in range(rng.randrange(60, 200))]
        more = [f"t{i}new{k}" for k in range(round(len(words) * rng.uniform(0.15, 0.25)))]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words + more))]
    rows += [(200, " ".join(f"a{k}" for k in range(84))), (201, " ".join(f"a{k}" for k in range(104)))]
    expected = by_hand(rows)
    assert (201, 100, 200) in expected
    assert set(map(tuple, near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == expected


def test_tree_links_the_pairs_that_a_plain_loop_finds():
    rng = np.random.default_rng(2)
    sets = []
    for _ in range(60):
        base = rng.integers(0, 1 << 60, rng.integers(1, 80))
        for _ in range(rng.integers(1, 6)):
            sets.append(np.unique(np.where(rng.random(len(base)) < 0.07, rng.integers(0, 1 << 60, len(base)), base)))
    labels = SignatureTree(sets).join(80)
    plain = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                plain[plain == plain[i]] = plain[j]
    same = lambda x: x[:, None] == x[None]
    assert (same(labels) == same(plain)).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 180)] + [(5, 5), (200, 199)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 180)} | {199: 199, 200: 199}


def test_odd_inputs(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, None), (None, text), (None, None), (3, text + " more")]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, found)) == sorted(
        f"Row(doc_id={a}, n_shingles={n}, component_id={c})"
        for a, n, c in [(1, 26, 1), (1, 26, 1), (2, 0, 2), (None, 26, None), (None, 0, None), (3, 27, 1)]
    )


def test_bitmaps_never_hide_a_similar_set():
    rng = np.random.default_rng(7)
    sets = []
    for size in (1, 2, 30, 33, 500, 510, 4000, 5000):
        base = rng.integers(-(1 << 62), 1 << 62, size)
        for _ in range(6):
            changed = np.where(rng.random(size) < rng.uniform(0, 0.2), rng.integers(0, 1 << 60, size), base)
            sets.append(np.unique(changed[: max(1, int(size * rng.uniform(0.8, 1)))]))
    sizes, parts = np.array([len(s) for s in sets]), np.arange(len(sets)) // 2
    similar = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    needed = np.array([any(p != q and similar(s, t) for t, q in zip(sets, parts)) for s, p in zip(sets, parts)])
    kept = could_match(sizes, [bitmap(s) for s in sets], parts, 80)
    assert needed.any() and not (needed & ~kept).any()
    strangers = [np.unique(rng.integers(0, 1 << 62, size)) for size in range(100, 400)]
    found = could_match(np.array([len(s) for s in strangers]), [bitmap(s) for s in strangers], np.arange(300), 80)
    assert not found.any()


def test_passages_in_most_texts_do_not_hide_near_copies(spark):
    # Made-up texts that all hold the same long passage, so that most of their common shingles are its own.
    rng = random.Random(11)
    passage = [f"common{i}" for i in range(60)]
    rows = []
    for i in range(120):
        own = [f"t{i}w{k}" for k in range(rng.randrange(40, 160))]
        rows += [(2 * i, " ".join(own + passage)), (2 * i + 1, edited(rng, own + passage, rng.randrange(8)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert set(map(tuple, near_copies(docs).collect())) == by_hand(rows)


def test_rows_with_one_key_are_one_document(spark):
    # Made-up texts: document 5 has two, and the second is also that of document 3.
    one, two = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    docs = spark.createDataFrame([(5, one), (5, two), (3, two), (7, one)], "doc_id long, text string")
    assert {tuple(r) for r in near_copies(docs).collect()} == {(5, 26, 3), (3, 26, 3), (7, 26, 3)}


def test_a_very_long_text(spark):
    words = [f"w{i}" for i in range(1_500_000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:-100_000])), (3, "a b c d e f")]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(1, 1_499_996, 1), (2, 1_399_996, 1), (3, 2, 3)}
