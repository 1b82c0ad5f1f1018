from __future__ import annotations

import hashlib
from collections import defaultdict

from corpus import SCHEMA, documents

from paylens.llm.exact_copies import mark_copies

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def by_hand(rows: list[tuple]) -> set[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return {(i, max(ids), len(ids), i == max(ids), sha(t)) for t, ids in groups.items() for i in ids}


def test_groups_equal_a_plain_grouping(spark):
    rows = documents()
    found = mark_copies(spark.createDataFrame(rows, SCHEMA)).select(*COLUMNS).collect()
    assert len(found) == len(rows)
    assert set(map(tuple, found)) == by_hand(rows)


def test_a_full_filter_changes_nothing(spark):
    rows = [(i, f"text {i % 30000}") for i in range(40000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = mark_copies(docs, filter_bytes=4096).select(*COLUMNS).collect()
    assert set(map(tuple, found)) == by_hand(rows)


def test_odd_inputs(spark):
    assert mark_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    clashing = spark.createDataFrame([(1, "a", 5), (1, "a", 6), (None, "b", 7), (None, None, 8)], "doc_id bigint, text string, kept int")
    result = mark_copies(clashing)
    assert sorted(result.columns) == sorted(COLUMNS + ("text",))
    assert sorted((str(r.doc_id), r.group_size, r.kept) for r in result.collect()) == [
        ("1", 2, True), ("1", 2, True), ("None", 1, True), ("None", 1, True)
    ]
