import pytest

from oracle import assert_same
from paylens.plans import relationships as rel

CASES = [
    (rel.payer_concentration, rel.PAYER_CONCENTRATION_SQL),
    (rel.physician_monthly_trend, rel.PHYSICIAN_MONTHLY_TREND_SQL),
    (rel.dispute_rate_by_nature, rel.DISPUTE_RATE_BY_NATURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_two_stage_top_k_with_one_hot_group(spark):
    # Made-up pairs: one group holds most members, with ties on the value.
    rows = [("hot", f"m{i:04d}", float(i % 37)) for i in range(3000)] + [("cold", "a", 1.0), ("cold", "b", 2.0)]
    df = spark.createDataFrame(rows, "g string, m string, v double")
    got = {(r["g"], r["m"], r["rank"]) for r in rel.top_per_group(df, "g", "m", "v", 10, buckets=16).collect()}
    expected = set()
    for g in ("hot", "cold"):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        expected |= {(g, m, i + 1) for i, (_, m, _) in enumerate(ranked)}
    assert got == expected


def test_late_records_and_state_drift_match_sql(spark, odd):
    assert_same(rel.late_record_summary(spark, odd), odd, rel.LATE_RECORD_SUMMARY_SQL)
    assert_same(rel.recipient_state_drift(spark, odd), odd, rel.RECIPIENT_STATE_DRIFT_SQL)


def test_research_study_totals_match_sql(spark, odd):
    assert_same(rel.research_study_totals(spark, odd), odd, rel.RESEARCH_STUDY_TOTALS_SQL)


def test_ownership_and_mix_match_sql(spark, odd):
    assert_same(rel.ownership_value_change(spark, odd), odd, rel.OWNERSHIP_VALUE_CHANGE_SQL)
    assert_same(rel.payer_nature_mix(spark, odd), odd, rel.PAYER_NATURE_MIX_SQL)


def test_teaching_hospital_totals_match_sql(spark, odd):
    assert_same(rel.teaching_hospital_totals(spark, odd), odd, rel.TEACHING_HOSPITAL_TOTALS_SQL)


def test_states_must_differ_between_tables(spark, tmp_path):
    schema = "physician_profile_id string, recipient_state string"
    rows = {
        "general_payments": [("1", "TX"), ("1", "NY"), ("2", "TX"), ("3", "TX"), ("3", "NY")],
        "research_payments": [("2", "NY"), ("3", "NY"), ("3", "TX"), (None, "NY")],
        "ownership_interests": [("3", "TX"), ("3", "NY"), ("2", None)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r) for r in rel.recipient_state_drift(spark, str(tmp_path)).collect()] == [("2", 2, ["NY", "TX"])]


def test_value_ratio_uses_interests_with_both_amounts(spark, tmp_path):
    rows = [("1", "p", 100, 150), ("1", "p", 900, None), ("1", "p", None, 70), ("2", "p", None, 5)]
    columns = ["physician_profile_id", "manufacturer_or_gpo_making_payment_id"]
    columns += ["total_amount_invested_usdollars", "value_of_interest"]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/ownership_interests.parquet")
    found = rel.ownership_value_change(spark, str(tmp_path)).collect()
    assert {r[0]: r["value_to_invested"] for r in found} == {"1": 1.5, "2": None}


def test_repeated_records_are_one_payment_in_dispute_rates(spark, tmp_path):
    # Made-up payments: one record delivered three times, disputed in one copy, another once.
    rows = [("gift", "cash", i, s) for i, s in (("1", "No"), ("1", "Yes"), ("1", "No"), ("2", "No"), (None, "No"), (None, "Yes"))]
    names = "nature_of_payment_or_transfer_of_value string, form_of_payment_or_transfer_of_value string, record_id string, dispute_status_for_publication string"
    spark.createDataFrame(rows, names).write.parquet(str(tmp_path / "general_payments.parquet"))
    got = rel.dispute_rate_by_nature(spark, str(tmp_path)).first()
    assert (got["payments"], got["disputed"], got["dispute_rate"]) == (4, 2, 0.5)
