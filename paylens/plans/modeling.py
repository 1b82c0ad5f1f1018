"""Training, evaluating, saving and applying the payment dispute model.

All jobs start from the model rows of general payments: six hashed or whole-dollar features
and the exact-match dispute label, for payments that have an amount. Rows are split 70/30 by a
seeded per-row draw next to the scan, so a recomputed task draws the same split. Fitted models
are saved under the workspace (shared storage) with overwrite; scores are written as tables by
the executors. Only coefficients, objective values and one-row metrics reach the Spark driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import model as M
from paylens.operators.curves import error_rate_rmse
from paylens.plans.evaluation import evaluate_scores
from paylens.plans.features import LABEL, MODEL_FEATURES, model_rows
from paylens.plans.sampling import SAMPLE_SEED, SPLIT_SEED, assign_split, sample_rows
from paylens.sources.tables import EXPERIMENT_PARAMS, SCORING_REQUESTS, read_table
from paylens.layouts import GENERAL
from paylens.workspace import Workspace

MAX_ITER = 10
REG_PARAM = 0.01
MODEL_DIR = "dispute_model"
METRICS_TABLE = "experiment_runs"
TWO_FEATURES = ["fachgebiet", "medikament"]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(read_table(spark, data_dir, GENERAL))


def _split(rows: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    split = assign_split(rows, seed)
    return split.filter(F.col("split") == "train").drop("split"), split.filter(F.col("split") == "test").drop("split")


def fit_dispute_model(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Fit on a random 70% of the model rows, save the model (overwrite), return its coefficients."""
    ws = workspace or Workspace.fresh(spark)
    train, _ = _split(_rows(spark, data_dir), seed)
    model = M.fit(train, MODEL_FEATURES, LABEL, max_iter, reg_param)
    model.write().overwrite().save(ws.path(MODEL_DIR))
    return spark.createDataFrame(M.coefficients(model), "term string, coefficient double")


def fitted_model(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> PipelineModel:
    train, _ = _split(_rows(spark, data_dir), seed)
    return M.fit(train, MODEL_FEATURES, LABEL, MAX_ITER, REG_PARAM)


def score_payments(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Score every complete payment with the fitted model and write the scores as a table."""
    ws = workspace or Workspace.fresh(spark)
    model = fitted_model(spark, data_dir)
    scored = M.score(model, _rows(spark, data_dir)).select("record_id", LABEL, "probability", "prediction")
    return ws.save(scored, "payment_scores")


def objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training objective after each iteration of the dispute model fit."""
    model = fitted_model(spark, data_dir)
    return spark.createDataFrame(M.objective_history(model), "iteration int, objective double")


def training_auroc(model: PipelineModel, rows: DataFrame) -> float | None:
    scored = M.score(model, rows).withColumn("_g", F.lit(1))
    out = evaluate_scores(scored, "_g", "probability", LABEL).first()
    return None if out is None else out["auroc"]


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ROC area of the six-feature model against a specialty-and-drug model, on one 1% sample."""
    sample = model_rows(sample_rows(read_table(spark, data_dir, GENERAL), 0.01, SAMPLE_SEED)).persist()
    try:
        n = sample.count()
        out = []
        for name, cols in (("all_six", MODEL_FEATURES), ("fachgebiet_medikament", TWO_FEATURES)):
            try:
                auroc = training_auroc(M.fit(sample, cols, LABEL, MAX_ITER, REG_PARAM), sample)
            except M.OneClassError:
                auroc = None
            out.append((name, n, auroc))
    finally:
        sample.unpersist()
    return spark.createDataFrame(out, "feature_set string, train_rows long, auroc double")


def run_experiment(rows: DataFrame, max_iter: int, reg_param: float, seed: int) -> tuple[PipelineModel, dict]:
    """Split, fit on the training rows and evaluate on the test rows. The caller keeps ``rows`` persisted.

    The test rows are scored once; all metrics come from their stored scores.
    """
    train, test = _split(rows, seed)
    model = M.fit(train, MODEL_FEATURES, LABEL, max_iter, reg_param, stored=True)
    scored = M.score(model, test).select(F.lit(1).alias("_g"), "probability", LABEL).persist()
    try:
        metrics = evaluate_scores(scored, "_g", "probability", LABEL).first()
        errors = metrics or error_rate_rmse(scored, "_g", "probability", LABEL).first()
    finally:
        scored.unpersist()
    counts = assign_split(rows, seed).groupBy().agg(
        F.count_if(F.col("split") == "train").alias("train_rows"), F.count_if(F.col("split") == "test").alias("test_rows")
    ).first()
    record = {
        "num_iter": int(max_iter),
        "reg_param": float(reg_param),
        "train_rows": counts["train_rows"],
        "test_rows": counts["test_rows"],
        "rmse": None if errors is None else errors["rmse"],
        "auroc": None if metrics is None else metrics["auroc"],
        "aupr": None if metrics is None else metrics["aupr"],
    }
    return model, record


RUN_SCHEMA = (
    "num_iter int, reg_param double, train_rows long, test_rows long, rmse double, auroc double, aupr double"
)


def log_runs(ws: Workspace, runs: DataFrame) -> None:
    """Append run records (``run_id`` NULL for a single experiment) to the metrics table."""
    ws.append(runs.withColumn("model_path", F.lit(ws.path(MODEL_DIR))), METRICS_TABLE)


def dispute_model_experiment(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """One experiment: split 70/30, fit, evaluate on test rows, log the run, save the model."""
    ws = workspace or Workspace.fresh(spark)
    rows = _rows(spark, data_dir).persist()
    try:
        model, record = run_experiment(rows, max_iter, reg_param, seed)
    finally:
        rows.unpersist()
    run = spark.createDataFrame([tuple(record.values())], RUN_SCHEMA)
    log_runs(ws, run.select(F.lit(None).cast("long").alias("run_id"), "*"))
    model.write().overwrite().save(ws.path(MODEL_DIR))
    return run


def hyperparameter_sweep(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """One experiment per row of ``experiment_params``; logs every run and saves the best model.

    The model rows are hashed once and kept in executor memory (spilling to disk) for all runs.
    """
    ws = workspace or Workspace.fresh(spark)
    params = read_table(spark, data_dir, EXPERIMENT_PARAMS).orderBy("run_id").collect()
    rows = _rows(spark, data_dir).persist()
    runs, best = [], None
    try:
        for p in params:
            model, record = run_experiment(rows, p["num_iter"], p["reg_param"], p["split_seed"])
            runs.append((p["run_id"], *record.values()))
            if record["auroc"] is not None and (best is None or record["auroc"] > best[0]):
                best = (record["auroc"], model)
    finally:
        rows.unpersist()
    result = spark.createDataFrame(runs, "run_id long, " + RUN_SCHEMA)
    log_runs(ws, result)
    if best is not None:
        best[1].write().overwrite().save(ws.path(MODEL_DIR))
    return result


def model_round_trip(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Save the fitted model, load it back and compare its scores with the original's on every row."""
    ws = workspace or Workspace.fresh(spark)
    model = fitted_model(spark, data_dir)
    path = ws.path(MODEL_DIR)
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    before = M.score(model, _rows(spark, data_dir)).select(
        "record_id", *MODEL_FEATURES, F.col("probability").alias("probability_before"), F.col("prediction").alias("p0")
    )
    after = M.score(loaded, before).select(
        "record_id",
        "probability_before",
        F.col("probability").alias("probability_after"),
        ((F.col("probability_before") == F.col("probability")) & (F.col("p0") == F.col("prediction"))).alias("same"),
    )
    return after


def predict_batch(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """``idx, result`` for deduplicated requests; NULL where a feature is missing.

    All requests are scored in one pass: the assembler keeps incomplete rows (as NaN) instead of
    failing, and their result is then set to NULL.
    """
    unique = requests.dropDuplicates(["idx"])
    assembler = model.stages[1].copy().setHandleInvalid("keep")
    lenient = PipelineModel(stages=[model.stages[0], assembler, model.stages[2]])
    missing = F.lit(False)
    for c in MODEL_FEATURES:
        missing = missing | F.col(c).isNull()
    scored = M.score(lenient, unique.withColumn("_missing", missing))
    return scored.select("idx", F.when(F.col("_missing"), F.lit(None).cast("double")).otherwise(F.col("prediction")).alias("result"))


def predict_disputes_batch(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None, model_path: str | None = None
) -> DataFrame:
    """Apply the saved dispute model to the scoring requests and write one result per request.

    Without a saved model path, the model is first fitted on the general payments and saved.
    """
    ws = workspace or Workspace.fresh(spark)
    if model_path is None:
        model_path = ws.path(MODEL_DIR)
        fitted_model(spark, data_dir).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    return ws.save(predict_batch(model, read_table(spark, data_dir, SCORING_REQUESTS)), "dispute_predictions")
