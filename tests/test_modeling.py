import math

import numpy as np
import pytest

from paylens.operators import model as M
from paylens.plans import modeling
from paylens.plans.features import MODEL_FEATURES
from paylens.workspace import Workspace


def test_fit_score_and_probability_law(spark, sf001):
    ws = Workspace.fresh(spark)
    coef = dict((r["term"], r["coefficient"]) for r in modeling.fit_dispute_model(spark, sf001, ws).collect())
    assert set(coef) == {"intercept", *MODEL_FEATURES}
    scores = modeling.score_payments(spark, sf001, ws)
    rows = scores.limit(200).collect()
    assert rows
    feats = {r["record_id"]: r for r in modeling._rows(spark, sf001).collect()}
    for r in rows:
        x = feats[r["record_id"]]
        z = coef["intercept"] + sum(coef[f] * x[f] for f in MODEL_FEATURES)
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-9)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_one_class_training_is_refused(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 0), (2.0, 1.0, 0)], "a double, b double, strittig int")
    with pytest.raises(M.OneClassError):
        M.fit(rows, ["a", "b"], "strittig")


def test_fit_converges_to_numpy_solution(spark):
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(3000, 2))
    p = 1 / (1 + np.exp(-(0.3 + 1.5 * x[:, 0] - 0.8 * x[:, 1])))
    y = (rnd.random(3000) < p).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, strittig int")
    model = M.fit(df, ["a", "b"], "strittig", max_iter=100, reg_param=0.0)
    got = dict(M.coefficients(model))
    w = np.zeros(3)
    xb = np.hstack([np.ones((3000, 1)), x])
    for _ in range(50):
        q = 1 / (1 + np.exp(-xb @ w))
        w += np.linalg.solve(xb.T @ (xb * (q * (1 - q))[:, None]), xb.T @ (y - q))
    assert [got["intercept"], got["a"], got["b"]] == pytest.approx(list(w), abs=1e-3)


def test_round_trip_scores_identically(spark, sf0001):
    rows = modeling.model_round_trip(spark, sf0001).collect()
    assert rows and all(r["same"] for r in rows)


def test_predict_batch_answers_each_request_once(spark, sf0001):
    out = modeling.predict_disputes_batch(spark, sf0001).collect()
    ids = [r["idx"] for r in out]
    assert len(ids) == len(set(ids))
    from oracle import duck_rows

    (n,), = duck_rows(sf0001, "SELECT COUNT(DISTINCT idx) FROM scoring_requests")[1]
    assert len(ids) == n
    _, nulls = duck_rows(
        sf0001,
        "SELECT DISTINCT idx FROM scoring_requests WHERE " + " OR ".join(f"{c} IS NULL" for c in MODEL_FEATURES),
    )
    null_ids = {r[0] for r in nulls}
    for r in out:
        assert (r["result"] is None) == (r["idx"] in null_ids)
        assert r["result"] in (None, 0.0, 1.0)


def test_experiment_and_sweep_log_runs(spark, sf0001):
    ws = Workspace.fresh(spark)
    run = modeling.dispute_model_experiment(spark, sf0001, ws).collect()[0]
    assert run["train_rows"] + run["test_rows"] == modeling._rows(spark, sf0001).count()
    sweep = modeling.hyperparameter_sweep(spark, sf0001, ws).collect()
    assert len(sweep) == 12
    by_seed = {}
    for r in sweep:
        assert r["train_rows"] + r["test_rows"] == run["train_rows"] + run["test_rows"]
    assert ws.table(modeling.METRICS_TABLE).count() == 13


def test_compare_feature_sets(spark, sf001):
    rows = {r["feature_set"]: r for r in modeling.compare_feature_sets(spark, sf001).collect()}
    assert set(rows) == {"all_six", "fachgebiet_medikament"}
    assert rows["all_six"]["train_rows"] == rows["fachgebiet_medikament"]["train_rows"]


def test_stored_rows_are_not_kept_twice(spark, monkeypatch):
    rows = spark.range(200).selectExpr("CAST(id % 7 AS DOUBLE) AS a", "CAST(id % 3 = 0 AS INT) AS strittig").persist()
    kept, persist = [], type(rows).persist
    monkeypatch.setattr(type(rows), "persist", lambda self, *level: kept.append(self) or persist(self, *level))
    stored = M.coefficients(M.fit(rows, ["a"], "strittig", stored=True))
    assert not kept
    assert dict(stored) == pytest.approx(dict(M.coefficients(M.fit(rows, ["a"], "strittig"))))
    rows.unpersist()
