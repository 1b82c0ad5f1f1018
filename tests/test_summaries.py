import math

import pytest

from oracle import assert_same, duck_rows
from paylens.plans import features, quality, sampling, summaries

SQL_CASES = [
    (summaries.table_row_counts, summaries.TABLE_ROW_COUNTS_SQL),
    (summaries.dispute_summary, summaries.DISPUTE_SUMMARY_SQL),
    (summaries.class_balance, summaries.CLASS_BALANCE_SQL),
    (summaries.dispute_label_audit, summaries.DISPUTE_LABEL_AUDIT_SQL),
    (summaries.label_index, summaries.LABEL_INDEX_SQL),
    (summaries.manufacturer_payment_totals, summaries.MANUFACTURER_PAYMENT_TOTALS_SQL),
    (summaries.specialty_payment_totals, summaries.SPECIALTY_PAYMENT_TOTALS_SQL),
    (summaries.nature_payment_totals, summaries.NATURE_PAYMENT_TOTALS_SQL),
    (summaries.monthly_payment_totals, summaries.MONTHLY_PAYMENT_TOTALS_SQL),
    (features.complete_feature_rows, features.COMPLETE_FEATURE_ROWS_SQL),
    (quality.validate_general_payments, quality.VALIDATE_GENERAL_PAYMENTS_SQL),
    (quality.repeated_payment_records, quality.REPEATED_PAYMENT_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_job_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_preview_is_first_three_records(spark, odd):
    assert_same(sampling.preview_payments(spark, odd), odd, sampling.PREVIEW_PAYMENTS_SQL, ordered=True)


def test_null_profile_counts_every_column(spark, odd):
    got = {r["column_name"]: r["nulls"] for r in quality.null_profile(spark, odd).collect()}
    assert len(got) == 75
    _, rows = duck_rows(odd, "SELECT COUNT(*) - COUNT(contextual_information), COUNT(*) - COUNT(physician_profile_id) FROM general_payments")
    assert (got["contextual_information"], got["physician_profile_id"]) == rows[0]


def test_column_statistics(spark, odd):
    from paylens import layouts

    stats = {r["column_name"]: tuple(r)[1:] for r in quality.column_statistics(spark, odd).collect()}
    assert list(stats) and len(stats) == 75
    typed = layouts.TYPED[layouts.GENERAL]
    parts = []
    for c in layouts.GENERAL_COLUMNS:
        length = "NULL" if c in typed else f"MAX(length({c}))"
        parts.append(
            f"SELECT '{c}', COUNT({c}), COUNT(DISTINCT {c}), CAST(MIN({c}) AS VARCHAR), CAST(MAX({c}) AS VARCHAR),"
            f" {length} FROM general_payments"
        )
    _, rows = duck_rows(odd, " UNION ALL ".join(parts))
    expected = {r[0]: tuple(r[1:]) for r in rows}
    assert stats == expected


def test_describe_tables(spark, sf0001):
    rows = quality.describe_tables(spark, sf0001).collect()
    assert len(rows) == 75 + 176 + 29
    typed = {(r["table_name"], r["column_name"]): r["data_type"] for r in rows if r["data_type"] != "string"}
    assert typed[("general_payments", "total_amount_of_payment_usdollars")] == "decimal(10,2)"
    assert typed[("ownership_interests", "value_of_interest")] == "decimal(18,3)"
    assert typed[("general_payments", "number_of_payments_included_in_total_amount")] == "int"


def _bound(p, n):
    return 4 * math.sqrt(p * (1 - p) * n) + 1


def test_sample_payments_size(spark, odd):
    n = duck_rows(odd, "SELECT COUNT(*) FROM general_payments")[1][0][0]
    got = sampling.sample_payments(spark, odd).count()
    assert abs(got - 0.01 * n) <= _bound(0.01, n)


def test_downsample_keeps_all_disputed(spark, odd):
    out = sampling.downsample_undisputed(spark, odd)
    kept1 = out.filter("strittig = 1").count()
    kept0 = out.filter("strittig = 0").count()
    (m1, m0), = duck_rows(
        odd,
        "SELECT COUNT(*) FILTER (WHERE dispute_status_for_publication IS DISTINCT FROM 'No'),"
        " COUNT(*) FILTER (WHERE dispute_status_for_publication = 'No') FROM general_payments",
    )[1]
    assert kept1 == m1
    assert abs(kept0 - 0.1 * m0) <= _bound(0.1, m0)


def test_train_test_split_is_a_partition(spark, odd):
    out = sampling.train_test_split(spark, odd)
    rows = out.collect()
    (m,), = duck_rows(odd, "SELECT COUNT(*) FROM general_payments WHERE total_amount_of_payment_usdollars IS NOT NULL")[1]
    assert len(rows) == m
    train = sum(1 for r in rows if r["split"] == "train")
    assert abs(train - 0.7 * m) <= _bound(0.7, m)


def test_unique_copy_holds_one_row_per_record(spark, odd):
    from paylens.workspace import Workspace

    ws = Workspace.fresh(spark)
    quality.repeated_payment_records(spark, odd, ws).collect()
    unique = ws.table("general_payments_unique")
    (ids,), = duck_rows(odd, "SELECT COUNT(DISTINCT record_id) FROM general_payments")[1]
    assert unique.count() == ids == unique.select("record_id").distinct().count()
    assert unique.columns == quality.read_table(spark, odd, "general_payments").columns


def test_one_hot_record_collapses(spark):
    from paylens.plans.quality import one_row_per_record, repeats

    # Made-up rows: one record arrives in most of the copies, in many partitions.
    rows = [("hot", "x")] * 3000 + [(f"r{i}", "y") for i in range(200)] + [("odd", "a"), ("odd", "b")]
    df = spark.createDataFrame(rows, "record_id string, v string").repartition(8)
    unique = one_row_per_record(df)
    assert unique.count() == 202 and unique.filter("record_id = 'hot'").count() == 1
    got = {r["record_id"]: (r["copies"], r["identical"]) for r in repeats(df).collect()}
    assert got == {"hot": (3000, True), "odd": (2, False)}


def test_records_delivered_once_stay_in_their_task(spark):
    from pyspark.sql import functions as F

    from paylens.plans.quality import one_row_per_record

    df = spark.range(0, 2000, 1, 4).selectExpr("CAST(id % 1990 AS STRING) AS record_id", "id")
    unique = one_row_per_record(df).select("record_id", "id", F.spark_partition_id().alias("task")).collect()
    assert sorted(int(r["record_id"]) for r in unique) == list(range(1990))
    assert sum(r["task"] == r["id"] // 500 for r in unique) > 1900


def test_profiles_match_sql(spark, odd):
    assert_same(quality.null_profile(spark, odd), odd, quality.NULL_PROFILE_SQL)
    assert_same(quality.column_statistics(spark, odd), odd, quality.COLUMN_STATISTICS_SQL)
    assert_same(features.column_info(spark, odd), odd, features.COLUMN_INFO_SQL)
