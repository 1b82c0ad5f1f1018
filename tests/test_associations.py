from collections import Counter
from math import sqrt

import pytest

from paylens.plans.associations import associations, feature_associations, plain_features


def plain_association(pairs):
    n, both = len(pairs), Counter(pairs)
    a, b = Counter(p[0] for p in pairs), Counter(p[1] for p in pairs)
    if n < 2:
        return None
    chi2 = sum((both[i, j] - a[i] * b[j] / n) ** 2 / (a[i] * b[j] / n) for i in a for j in b)
    r, c = len(a) - 1, len(b) - 1
    least = min(r * (1 - r / (n - 1)), c * (1 - c / (n - 1)))
    return sqrt(max(0, chi2 / n - r * c / (n - 1)) / least) if least else None


def test_matches_plain_contingency_tables(spark, odd):
    rows = [tuple(r) for r in plain_features(spark.read.parquet(f"{odd}/general_payments.parquet")).collect()]
    found = [tuple(r) for r in feature_associations(spark, odd).collect()]
    names = ["fachgebiet", "krankenhaus_oder_arzt", "medikament", "bundesland", "auszahlung_monat", "auszahlung_euro", "strittig"]
    assert len(found) == 21
    for a, b, value in found:
        i, j = names.index(a), names.index(b)
        assert i < j and value == pytest.approx(plain_association([(r[i], r[j]) for r in rows]), abs=1e-6)


def test_columns_that_fix_each_other_or_never_vary(spark):
    rows = [(i % 4, str(i % 4) if i % 4 else None, "x", i) for i in range(400)]
    table = spark.createDataFrame(rows, "a int, b string, same string, own int")
    found = {(r[0], r[1]): r[2] for r in associations(table).collect()}
    assert found["a", "b"] == pytest.approx(1)
    assert [found[p] for p in (("a", "same"), ("a", "own"), ("same", "own"))] == [None] * 3
    for few in (0, 1):
        assert {r[2] for r in associations(table.limit(few)).collect()} == {None}
