"""The dispute model: label indexer, feature assembler and logistic regression as one pipeline.

Training is MLlib's distributed logistic regression (L-BFGS with L2 penalty, intercept and
standardized features; gradients are tree-aggregated across executors). The label is indexed
alphabetically, so index 1.0 always means disputed whichever class is more frequent, and the
fitted indexer's labels tell whether both classes are present: a one-class training set is
refused rather than fitted to an infinite intercept. Scoring is ``transform``, which runs in
every task; probabilities are unpacked from the vector column with ``vector_to_array``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL_TEXT = "label_text"


class OneClassError(ValueError):
    """Training data holds a single class, so no decision boundary exists."""


def dispute_pipeline(features: Sequence[str], max_iter: int = 10, reg_param: float = 0.01) -> Pipeline:
    indexer = StringIndexer(inputCol=LABEL_TEXT, outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        tol=1e-6,
        threshold=0.5,
    )
    return Pipeline(stages=[indexer, assembler, lr])


def with_label_text(rows: DataFrame, label: str) -> DataFrame:
    return rows.withColumn(LABEL_TEXT, F.col(label).cast("string"))


def fit(
    rows: DataFrame, features: Sequence[str], label: str, max_iter: int = 10, reg_param: float = 0.01, stored: bool = False
) -> PipelineModel:
    """Fit the pipeline on rows holding ``features`` and an integer 0/1 ``label``.

    The training rows are kept in executor memory (spilling to disk) while the indexer and the
    solver pass over them, so their features are computed once per fit, not once per pass. Rows that the caller has
    ``stored`` already are not kept a second time; the solver keeps its own blocks of them anyway.
    """
    training = with_label_text(rows, label)
    if not stored:
        training.persist()
    try:
        model = dispute_pipeline(features, max_iter, reg_param).fit(training)
    finally:
        if not stored:
            training.unpersist()
    if len(model.stages[0].labelsArray[0]) < 2:
        raise OneClassError("training rows hold one class only")
    return model


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability`` (of dispute) and ``prediction`` (1.0 above 0.5); no label needed."""
    lr_only = PipelineModel(stages=model.stages[1:])
    out = lr_only.transform(rows)
    return out.withColumn("probability", vector_to_array("probability")[1]).drop("features", "rawPrediction")


def coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    """``(term, coefficient)`` on the original feature scale, intercept first."""
    lr = model.stages[-1]
    names = model.stages[1].getInputCols()
    return [("intercept", float(lr.intercept))] + [(n, float(c)) for n, c in zip(names, lr.coefficients.toArray())]


def objective_history(model: PipelineModel) -> list[tuple[int, float]]:
    return [(i, float(v)) for i, v in enumerate(model.stages[-1].summary.objectiveHistory)]
