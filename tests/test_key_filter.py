from __future__ import annotations

from paylens.operators.key_filter import split_by_keys, split_repeated


def test_few_other_rows_are_taken_for_keys(spark):
    rows = spark.range(20000).selectExpr("IF(id = 7, NULL, CAST(id AS STRING)) AS k", "id AS `a.b`")
    keys = rows.filter("`a.b` % 100 = 7").select("k")
    others, candidates = split_by_keys(rows, keys, "k")
    found = {r["a.b"] for r in candidates.collect()}
    assert found >= set(range(7, 20000, 100)) and len(found) < 300
    assert {r["a.b"] for r in others.collect()} == set(range(20000)) - found


def test_rows_that_share_a_key_stay_together(spark):
    rows = spark.createDataFrame([("x", 1), ("y", 2), ("x", 3), (None, 4), (None, 5), ("z", 6)], "k string, v int")
    once, repeated = split_repeated(rows, "k")
    assert {r["v"] for r in once.collect()} == {2, 6}
    assert {r["v"] for r in repeated.collect()} == {1, 3, 4, 5}
