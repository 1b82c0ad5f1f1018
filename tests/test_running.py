import random

import pytest

from paylens.operators.running import range_index, running_totals


@pytest.mark.parametrize("ranges", [1, 4, 64])
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_brute_force(spark, ranges, descending):
    rnd = random.Random(ranges * 2 + descending)
    rows = {}
    # Made-up rows: one hot key holds most of them; order values are unique per key.
    for _ in range(3000):
        key = "hot" if rnd.random() < 0.7 else f"k{rnd.randint(0, 40)}"
        rows[(key, rnd.randint(-500, 5000))] = rnd.randint(0, 9)
    data = [(k, o, x) for (k, o), x in rows.items()]
    df = spark.createDataFrame(data, "key string, o int, x long")
    got = {(r["key"], r["o"]): (r["before_x"], r["total_x"]) for r in running_totals(df, ["key"], "o", ["x"], descending, ranges).collect()}
    for (k, o), x in rows.items():
        same = [(oo, xx) for (kk, oo), xx in rows.items() if kk == k]
        before = sum(xx for oo, xx in same if (oo > o if descending else oo < o))
        assert got[(k, o)] == (before, sum(xx for _, xx in same))


def test_range_index_counts_boundaries_below(spark):
    bounds = [10, 20, 30]
    df = spark.createDataFrame([(v,) for v in (5, 10, 11, 20, 25, 30, 31)], "v int")
    got = [r[0] for r in df.select(range_index(df.v, bounds)).collect()]
    assert got == [0, 0, 1, 1, 2, 2, 3]


def test_combine_adds_up_repeated_values(spark):
    rnd = random.Random(11)
    # Made-up rows with repeated (key, value) pairs and one hot key.
    data = [("hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 9)}", rnd.randint(0, 300), rnd.randint(1, 3)) for _ in range(4000)]
    df = spark.createDataFrame(data, "key string, o int, x long")
    got = {(r["key"], r["o"]): (r["x"], r["before_x"], r["total_x"]) for r in running_totals(df, ["key"], "o", ["x"], combine=True, ranges=8).collect()}
    sums = {}
    for k, o, x in data:
        sums[(k, o)] = sums.get((k, o), 0) + x
    assert set(got) == set(sums)
    for (k, o), x in sums.items():
        before = sum(v for (kk, oo), v in sums.items() if kk == k and oo < o)
        total = sum(v for (kk, _), v in sums.items() if kk == k)
        assert got[(k, o)] == (x, before, total)
