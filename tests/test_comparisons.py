from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from paylens.plans import comparisons, curation, drift
from paylens.workspace import Workspace

CASES = [
    (comparisons.physician_peer_comparison, comparisons.PHYSICIAN_PEER_COMPARISON_SQL),
    (comparisons.product_payment_totals, comparisons.PRODUCT_PAYMENT_TOTALS_SQL),
    (comparisons.owner_payments, comparisons.OWNER_PAYMENTS_SQL),
    (curation.curate_general_payments, curation.CURATE_GENERAL_PAYMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, odd, job, sql, folder):
    data = odd.replace("odd", folder)
    assert assert_same(job(spark, data), data, sql) > 0


def test_a_specialty_with_most_physicians(spark):
    # Made-up totals: one specialty holds nearly all physicians, a third of them with the same total.
    rows = [(f"p{i}", "hot", Decimal(0 if i % 3 else i)) for i in range(3000)]
    rows += [("a", "cold", Decimal(1)), ("b", "cold", Decimal(4)), ("c", None, Decimal(2)), ("d", None, Decimal(2)), ("e", "", Decimal(7))]
    totals = spark.createDataFrame(rows, "physician_profile_id string, physician_specialty string, total_amount decimal(38,2)")
    by_group = {}
    for _, group, total in rows:
        by_group.setdefault(group, []).append(total)
    expected = {
        (who, group, total, len(by_group[group]), 1 + sum(t > total for t in by_group[group]), float(median(by_group[group])))
        for who, group, total in rows
    }
    assert {tuple(r) for r in comparisons.compare_with_peers(totals).collect()} == expected


def test_the_order_of_products_does_not_matter(spark, odd, tmp_path):
    turned = dict(zip(comparisons.PRODUCTS, comparisons.PRODUCTS[::-1]))
    general = spark.read.parquet(f"{odd}/general_payments.parquet")
    general.select([F.col(turned.get(c, c)).alias(c) for c in general.columns]).write.parquet(f"{tmp_path}/general_payments.parquet")
    totals = lambda folder: {tuple(r) for r in comparisons.product_payment_totals(spark, folder).collect()}
    assert totals(str(tmp_path)) == totals(odd)


def test_outer_spaces_and_repeats_do_not_change_clean_payments(spark, odd):
    general = spark.read.parquet(f"{odd}/general_payments.parquet")
    texts = [c for c, kind in general.dtypes if kind == "string" and c != "record_id"]
    padded = general.withColumns({c: F.concat(F.lit("  "), c, F.lit(" ")) for c in texts})
    assert set(curation.curated(padded.unionByName(padded)).collect()) == set(curation.curated(general).collect())


def test_dates_in_all_forms(spark):
    # Made-up spellings of days, real and unreal.
    texts = ["1/2/2017", "01/02/2017", "2017-01-02", "2017-1-2", "13/01/2017", "02/29/2017", "2/29/2016", "1/2/17", "2017/01/02", "", None]
    days = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", curation.any_date(F.col("t")))
    assert [str(r[1]) for r in sorted(days.collect())] == ["2017-01-02"] * 3 + ["None"] * 3 + ["2016-02-29"] + ["None"] * 4


def test_drift_of_made_up_features(spark):
    nan = float("nan")
    known = spark.createDataFrame([(1.0, 1.0, None, -0.0), (1.0, 2.0, None, 0.0), (2.0, nan, nan, 0.0), (3.0, None, None, 5.0)], "a double, b double, c double, d double")
    asked = spark.createDataFrame([(1.0, 3.0, 1.0, 0.0), (4.0, 3.0, 1.0, None)], "a double, b double, c double, d double")
    found = {r[0]: tuple(r)[1:] for r in drift.feature_drift(known, asked, ["a", "b", "c", "d"], Workspace.fresh(spark)).collect()}
    assert found == {"a": (4, 2, 0.5, 0.5), "b": (2, 2, 1.0, 1.0), "c": (0, 2, None, None), "d": (4, 1, 0.25, 0.0)}


def test_drift_matches_plain_counts(spark, odd):
    from collections import Counter

    known = drift.model_rows(spark.read.parquet(f"{odd}/general_payments.parquet"), keep=()).collect()
    asked = {r["idx"]: r for r in spark.read.parquet(f"{odd}/scoring_requests.parquet").collect()}.values()
    found = {r["feature"]: r for r in drift.scoring_feature_drift(spark, odd).collect()}
    assert set(found) == set(drift.MODEL_FEATURES)
    for name, row in found.items():
        a, b = (Counter(r[name] for r in rows if r[name] is not None and r[name] == r[name]) for rows in (known, asked))
        assert (row["known_values"], row["request_values"]) == (a.total(), b.total())
        share = lambda counts, value: counts[value] / counts.total()
        assert row["distance"] == pytest.approx(sum(abs(share(a, v) - share(b, v)) for v in a | b) / 2)
        assert row["unseen_share"] == pytest.approx(sum(share(b, v) for v in b if v not in a))
