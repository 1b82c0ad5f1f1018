"""Keeping the saved dispute model up to date as corrected payments arrive.

A refresh fits a new model and compares it with the saved one on the same held-out payments. Which
records are held out depends on their ids alone, so no model was ever trained on them, in this call or an
earlier one. Every model is saved in a folder of its own, and the run log says which is in use: adding
the runs to the log is the last step, so a refresh that stops before it leaves the earlier model in use.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.layouts import GENERAL
from paylens.operators import model as M
from paylens.plans.evaluation import evaluate_scores
from paylens.plans.features import LABEL, MODEL_FEATURES, model_rows
from paylens.plans.modeling import MAX_ITER, REG_PARAM
from paylens.plans.sampling import SPLIT_SEED, assign_split
from paylens.sources.tables import read_table
from paylens.workspace import Workspace

REFRESHES = "model_refreshes"
SAVED, RETRAINED = "saved", "retrained"
RUN = "model string, train_rows long, test_rows long, auroc double, kept boolean, model_path string, refresh int"


def model_in_use(ws: Workspace) -> tuple[str, int] | None:
    """Path and training rows of the model kept last; None if there is none yet."""
    if not ws.exists(REFRESHES):
        return None
    last = F.max_by(F.struct("model_path", "train_rows"), "refresh").alias("last")
    row = ws.table(REFRESHES).filter("kept").agg(last).first()["last"]
    return None if row is None else tuple(row)


def held_out_areas(models: dict[str, PipelineModel], test: DataFrame) -> dict[str, float | None]:
    """ROC area of each model on the same rows, in one pass; NULL if they hold one class only."""
    scored = test
    for name, model in models.items():
        scored = M.score(model, scored).withColumnRenamed("probability", f"score_{name}").drop("prediction")
    scores = F.array(*(F.struct(F.lit(name).alias("model"), F.col(f"score_{name}").alias("score")) for name in models))
    stacked = scored.select(LABEL, F.explode(scores).alias("s")).select(LABEL, "s.*")
    areas = {row["model"]: row["auroc"] for row in evaluate_scores(stacked, "model", "score", LABEL).collect()}
    return {name: areas.get(name) for name in models}


def refresh_dispute_model(ws: Workspace, payments: DataFrame) -> DataFrame:
    """Retrain the dispute model on ``payments`` and use it if it does better on held-out ones.

    Returns one row per model, ``saved`` and ``retrained``: ``model, train_rows, test_rows, auroc, kept``. The
    saved model stays if the new one is not better, or if either area is unknown. The first refresh in
    a workspace has no saved model and keeps the new one. If the training rows hold one class only,
    no model is fitted and the row of the new one has no area. Both runs are added to ``model_refreshes``.
    """
    current = model_in_use(ws)
    rows = assign_split(model_rows(payments), SPLIT_SEED, key="record_id").persist()
    try:
        train, test = (rows.filter(F.col("split") == name).drop("split") for name in ("train", "test"))
        sizes = {row["split"]: row["count"] for row in rows.groupBy("split").count().collect()}
        models, paths, trained = {}, {}, {}
        if current is not None:
            models[SAVED], paths[SAVED], trained[SAVED] = PipelineModel.load(current[0]), current[0], current[1]
        paths[RETRAINED], trained[RETRAINED] = None, sizes.get("train", 0)
        try:
            models[RETRAINED] = M.fit(train, MODEL_FEATURES, LABEL, MAX_ITER, REG_PARAM)
            paths[RETRAINED] = ws.path(f"dispute_models/{uuid.uuid4().hex[:12]}")
            models[RETRAINED].write().save(paths[RETRAINED])
        except M.OneClassError:
            pass
        areas = held_out_areas(models, test) if models else {}
    finally:
        rows.unpersist()

    old, new = areas.get(SAVED), areas.get(RETRAINED)
    better = RETRAINED in models and (current is None or (old is not None and new is not None and new > old))
    number = 1 + (ws.table(REFRESHES).agg(F.max("refresh")).first()[0] if ws.exists(REFRESHES) else 0)
    runs = [
        (name, trained[name], sizes.get("test", 0), areas.get(name), better == (name == RETRAINED) and name in models, path, number)
        for name, path in paths.items()
    ]
    found = ws.spark.createDataFrame(runs, RUN)
    ws.append(found.coalesce(1), REFRESHES)
    return found.drop("model_path", "refresh")


def refresh_from_release(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Refresh the workspace's dispute model with the general payments in ``data_dir``."""
    return refresh_dispute_model(workspace or Workspace.fresh(spark), read_table(spark, data_dir, GENERAL))
