from oracle import assert_same
from paylens.plans import reports


def test_top_physicians_matches_sql(spark, sf001):
    n = assert_same(reports.top_physicians(spark, sf001), sf001, reports.TOP_PHYSICIANS_SQL, ordered=True)
    assert n == 50


def test_physician_exposure_matches_join(spark, sf001):
    assert_same(reports.physician_exposure(spark, sf001), sf001, reports.PHYSICIAN_EXPOSURE_SQL, ordered=True)


def test_research_exceeds_general_matches_join(spark, sf001):
    assert_same(
        reports.research_exceeds_general(spark, sf001), sf001, reports.RESEARCH_EXCEEDS_GENERAL_SQL, ordered=True
    )


def test_physician_payment_totals_matches_sql(spark, sf001):
    assert_same(reports.physician_payment_totals(spark, sf001), sf001, reports.PHYSICIAN_PAYMENT_TOTALS_SQL)


def test_reports_on_odd_rows(spark, odd):
    assert_same(reports.top_physicians(spark, odd), odd, reports.TOP_PHYSICIANS_SQL, ordered=True)
    assert_same(reports.physician_exposure(spark, odd), odd, reports.PHYSICIAN_EXPOSURE_SQL, ordered=True)
    assert_same(reports.research_exceeds_general(spark, odd), odd, reports.RESEARCH_EXCEEDS_GENERAL_SQL, ordered=True)
    assert_same(reports.physician_payment_totals(spark, odd), odd, reports.PHYSICIAN_PAYMENT_TOTALS_SQL)


def test_top_encoded_physicians_brute_force(spark, odd):
    from collections import defaultdict

    from oracle import duck_rows
    from test_features import enc, py_poly31

    _, rows = duck_rows(odd, "SELECT physician_profile_id, trunc(total_amount_of_payment_usdollars) FROM general_payments")
    sums = defaultdict(lambda: None)
    for pid, amount in rows:
        key = enc(py_poly31(pid))
        if amount is not None:
            sums[key] = (sums[key] or 0) + int(amount)
        else:
            sums.setdefault(key, None)
    ranked = sorted(sums.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0]))[:50]
    got = [(r["arzt"], r["num"]) for r in reports.top_encoded_physicians(spark, odd).collect()]
    assert got == ranked


def _fanout_tables(spark):
    # Made-up payments: physician A has several rows in every table, B only general rows (one
    # without amount), C no general rows, the empty id and NULL ids have rows on both sides.
    g = spark.createDataFrame(
        [("A", 10), ("A", 20), ("B", 5), ("B", None), ("", 1), ("", 2), (None, 7)],
        "physician_profile_id string, total_amount_of_payment_usdollars int",
    ).selectExpr("physician_profile_id", "CAST(total_amount_of_payment_usdollars AS DECIMAL(10,2)) AS total_amount_of_payment_usdollars")
    r = spark.createDataFrame(
        [("A", 15), ("A", 20), ("A", None), ("C", 50), ("", 9), (None, 8)],
        "physician_profile_id string, total_amount_of_payment_usdollars int",
    ).selectExpr("physician_profile_id", "CAST(total_amount_of_payment_usdollars AS DECIMAL(10,2)) AS total_amount_of_payment_usdollars")
    o = spark.createDataFrame(
        [("A", 100), ("A", 200), ("C", 1)], "physician_profile_id string, total_amount_invested_usdollars int"
    ).selectExpr("physician_profile_id", "CAST(total_amount_invested_usdollars AS DECIMAL(18,3)) AS total_amount_invested_usdollars")
    return g, r, o


def _as_floats(rows):
    return {r[0]: tuple(None if v is None else float(v) for v in r[1:]) for r in rows}


def test_join_fanout_edge_cases(spark):
    g, r, o = _fanout_tables(spark)
    assert _as_floats(reports.exposure(g, r, o).collect()) == {"A": (180, 140, 1800), "B": (5, None, None)}
    assert _as_floats(reports.exposure(g, r, o, fanout=False).collect()) == {"A": (30, 35, 300), "B": (5, None, None)}
    assert _as_floats(reports.exceeds(g, r, o).collect()) == {"A": (40, 70, 600), "": (3, 18, None)}
