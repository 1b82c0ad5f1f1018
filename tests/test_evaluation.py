import math

import pytest

from oracle import assert_same
from paylens.operators.curves import areas
from paylens.operators import curves
from paylens.plans import evaluation

SQL_CASES = [
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.pr_curve, evaluation.PR_CURVE_SQL),
    (evaluation.area_under_roc, evaluation.AREA_UNDER_ROC_SQL),
    (evaluation.area_under_pr, evaluation.AREA_UNDER_PR_SQL),
    (evaluation.evaluate_holdout, evaluation.EVALUATE_HOLDOUT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_curves_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


@pytest.fixture
def example(spark):
    rows = [("v", 0.9, 1), ("v", 0.8, 0), ("v", 0.8, 1), ("v", 0.3, 0), ("v", 0.1, 0), ("v", None, 1),
            ("only_pos", 0.4, 1), ("only_pos", 0.2, 1)]
    return spark.createDataFrame(rows, "model_version string, probability double, strittig int")


def test_worked_example(example):
    pts = curves.cumulative_points(example, "model_version", "probability", "strittig")
    roc = [x for r in curves.roc_points(pts, "model_version").orderBy("point").collect() for x in (r["fpr"], r["tpr"])]
    assert roc == pytest.approx([0, 0, 0, 0.5, 1 / 3, 1, 2 / 3, 1, 1, 1])
    pr = [x for r in curves.pr_points(pts, "model_version").orderBy("point").collect() for x in (r["recall"], r["precision"])]
    assert pr == pytest.approx([0, 1, 0.5, 1, 1, 2 / 3, 1, 0.5, 1, 0.4])
    ev = evaluation.evaluate_scores(example).collect()
    assert len(ev) == 1
    assert ev[0]["rows"] == 5
    assert ev[0]["auroc"] == pytest.approx(11 / 12)
    assert ev[0]["aupr"] == pytest.approx(11 / 12)
    assert ev[0]["rmse"] == pytest.approx(math.sqrt(1 / 5))


def test_auroc_equals_pair_ranking(spark):
    import random

    rnd = random.Random(7)
    rows = [("a", round(rnd.random(), 2), int(rnd.random() < 0.3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "model_version string, probability double, strittig int")
    got = evaluation.evaluate_scores(df).collect()[0]["auroc"]
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)))


def test_binned_roc_is_thinned_exact_curve(spark, odd):
    exact = {(r["model_version"], round(r["fpr"], 12), round(r["tpr"], 12)) for r in evaluation.roc_curve(spark, odd).collect()}
    binned = evaluation.binned_roc_curve(spark, odd).collect()
    areas = {r["model_version"]: r["auroc"] for r in evaluation.area_under_roc(spark, odd).collect()}
    by_version = {}
    for r in binned:
        assert (r["model_version"], round(r["fpr"], 12), round(r["tpr"], 12)) in exact
        by_version.setdefault(r["model_version"], []).append(r)
    for v, pts in by_version.items():
        pts.sort(key=lambda r: r["point"])
        assert len(pts) <= 1002
        assert [p["point"] for p in pts] == list(range(len(pts)))
        assert (pts[0]["fpr"], pts[0]["tpr"]) == (0, 0) and (pts[-1]["fpr"], pts[-1]["tpr"]) == (1, 1)
        area = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip(pts, pts[1:]))
        assert abs(area - areas[v]) <= 0.01


def test_many_distinct_scores_thin_to_bound(spark):
    import random

    rnd = random.Random(3)
    rows = [("a", rnd.random(), int(rnd.random() < 0.2)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "model_version string, probability double, strittig int")
    pts = curves.cumulative_points(df, "model_version", "probability", "strittig")
    assert curves.thinned_roc(pts, "model_version").count() <= 1002


def test_areas_of_billions_of_rows(spark):
    n = 4_000_000_000
    points = spark.createDataFrame(
        [("v", 1, n, 0, 0, 0, n, 0), ("v", 2, 0, n, n, 0, n, n)],
        "g string, point int, pos long, neg long, tp_before long, fp_before long, tp long, fp long",
    ).selectExpr("*", f"{n} AS P", f"{n} AS N")
    assert areas(points, "g").first()["auroc"] == 1.0
