"""Evaluation of stored dispute-model scores, per model version.

``model_scores`` holds the probability each model version gave each payment and the true label.
These jobs give the exact ROC and precision-recall curves at every distinct score, their
trapezoid areas, the error-rate RMSE at threshold 0.5, and a thinned ROC curve for plotting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import curves
from paylens.sources.tables import MODEL_SCORES, read_table

GROUP, SCORE, LABEL = "model_version", "probability", "strittig"


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.cumulative_points(read_table(spark, data_dir, MODEL_SCORES), GROUP, SCORE, LABEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of each model version: false and true positive rates at every threshold."""
    return curves.roc_points(_points(spark, data_dir), GROUP)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall curve of each model version at every threshold."""
    return curves.pr_points(_points(spark, data_dir), GROUP)


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and area under the exact ROC curve per model version."""
    return curves.areas(_points(spark, data_dir), GROUP).select(GROUP, "rows", "positives", "auroc")


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the exact precision-recall curve per model version."""
    return curves.areas(_points(spark, data_dir), GROUP).select(GROUP, "aupr")


def evaluate_scores(scored: DataFrame, group: str = GROUP, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """``group, rows, rmse, auroc, aupr`` for any table of scores and labels."""
    points = curves.cumulative_points(scored, group, score, label)
    a = curves.areas(points, group)
    r = curves.error_rate_rmse(scored, group, score, label)
    return a.join(r, group, "inner").select(group, "rows", "rmse", "auroc", "aupr")


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-rate RMSE at threshold 0.5, ROC area and precision-recall area per model version."""
    return evaluate_scores(read_table(spark, data_dir, MODEL_SCORES))


def binned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """A thinned exact ROC curve per model version, at most 1002 points, for plotting."""
    return curves.thinned_roc(_points(spark, data_dir), GROUP)


_POINTS_SQL = """
WITH s AS (SELECT model_version, probability, strittig FROM model_scores WHERE probability IS NOT NULL),
t AS (SELECT model_version, probability AS threshold,
             COUNT(*) FILTER (WHERE strittig = 1) AS pos, COUNT(*) FILTER (WHERE strittig = 0) AS neg
      FROM s GROUP BY 1, 2),
c AS (SELECT *, SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp,
             SUM(pos) OVER (PARTITION BY model_version) AS p, SUM(neg) OVER (PARTITION BY model_version) AS n,
             ROW_NUMBER() OVER w AS point
      FROM t WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
v AS (SELECT * FROM c WHERE p > 0 AND n > 0)
"""

ROC_CURVE_SQL = _POINTS_SQL + """
SELECT model_version, CAST(point AS INTEGER) AS point, threshold, fp / n AS fpr, tp / p AS tpr FROM v
UNION ALL
SELECT DISTINCT model_version, 0, CAST(NULL AS DOUBLE), 0.0, 0.0 FROM v
"""

PR_CURVE_SQL = _POINTS_SQL + """
SELECT model_version, CAST(point AS INTEGER) AS point, threshold, tp / p AS recall, tp / (tp + fp) AS precision FROM v
UNION ALL
SELECT model_version, 0, CAST(NULL AS DOUBLE), 0.0, tp / (tp + fp) FROM v WHERE point = 1
"""

_AREAS_SQL = _POINTS_SQL + """,
a AS (SELECT *, LAG(fp / n, 1, 0.0) OVER o AS fpr0, LAG(tp / p, 1, 0.0) OVER o AS tpr0,
             LAG(tp / (tp + fp), 1, tp / (tp + fp)) OVER o AS prec0
      FROM v WINDOW o AS (PARTITION BY model_version ORDER BY point))
"""

AREA_UNDER_ROC_SQL = _AREAS_SQL + """
SELECT model_version, CAST(MAX(p + n) AS BIGINT) AS rows, CAST(MAX(p) AS BIGINT) AS positives,
       SUM((fp / n - fpr0) * (tp / p + tpr0) / 2) AS auroc
FROM a GROUP BY model_version
"""

AREA_UNDER_PR_SQL = _AREAS_SQL + """
SELECT model_version, SUM((tp / p - tpr0) * (tp / (tp + fp) + prec0) / 2) AS aupr
FROM a GROUP BY model_version
"""

EVALUATE_HOLDOUT_SQL = _AREAS_SQL + """,
e AS (SELECT model_version,
             sqrt(AVG(CASE WHEN (probability > 0.5) = (strittig = 1) THEN 0.0 ELSE 1.0 END)) AS rmse
      FROM s GROUP BY 1)
SELECT a.model_version, CAST(MAX(p + n) AS BIGINT) AS rows, MAX(e.rmse) AS rmse,
       SUM((fp / n - fpr0) * (tp / p + tpr0) / 2) AS auroc,
       SUM((tp / p - tpr0) * (tp / (tp + fp) + prec0) / 2) AS aupr
FROM a JOIN e ON a.model_version = e.model_version GROUP BY a.model_version
"""
