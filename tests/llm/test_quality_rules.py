from __future__ import annotations

import re
from collections import Counter

import pytest
from corpus import SCHEMA, documents

from paylens.llm.quality_rules import MEASURES, apply_host_rules, measure
from paylens.llm.queries import document_quality


def by_hand(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(spark):
    rows = documents()
    found = measure(spark.createDataFrame(rows, SCHEMA)).select("doc_id", *MEASURES, "base_failed").collect()
    expected = {row[0]: by_hand(row[1]) for row in rows}
    assert {r[0]: tuple(r[1:6]) for r in found} == expected
    for r in found:
        n, repeats = expected[r.doc_id][0], expected[r.doc_id][4]
        assert r.base_failed == (n < 20 or 100 * repeats > 30 * n)


def test_stored_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    expected = sorted((str(r.doc_id), by_hand(r.text)) for r in docs.collect())
    found = document_quality(spark, odd).collect()
    assert sorted((str(r.doc_id), tuple(r[1:6])) for r in found) == expected


def test_host_with_mostly_failing_documents_is_rejected(spark):
    good = " ".join(f"w{i}" for i in range(40))
    rows = [(i, "bad", "spam") for i in range(90)] + [(100 + i, good, "spam") for i in range(10)]
    rows += [(1000 + i, good if i % 9 else "bad", f"site{i % 6}") for i in range(600)]
    rows += [(2000, "bad", "tiny"), (2001, good, "tiny"), (2002, good, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 AS kept", "2 AS n_words")
    kept = {r.doc_id: r.kept for r in apply_host_rules(measure(docs)).collect()}
    assert len(kept) == len(rows)
    assert not any(kept[100 + i] for i in range(10))
    assert all(kept[r[0]] == (r[1] == good) for r in rows if r[2] != "spam")


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_empty_tables_and_missing_values(spark, rows):
    result = apply_host_rules(measure(spark.createDataFrame(rows, SCHEMA)))
    assert [r.kept for r in result.collect()] == [False] * len(rows)
