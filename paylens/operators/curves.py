"""Exact ROC and precision-recall curves, their areas and error rates, per group of scores.

Rows are first collapsed to positive and negative counts per ``(group, score)``; every distinct
score is one threshold. The cumulative counts at each threshold come from ``running_totals``,
which splits each group into score ranges, so a group holding most of the rows (one model
version scoring everything) still spreads over many tasks. The areas need no ordered pass at
all: with ``TPb``/``FPb`` the counts above a threshold and ``pos``/``neg`` its own counts,

* ROC trapezoid area = sum of ``neg * (TPb + pos/2)`` over thresholds, divided by ``P*N``;
* PR trapezoid area = sum of ``pos/P * (prec + prec_before)/2``, where ``prec_before`` is the
  precision at the previous threshold, ``TPb / (TPb + FPb)`` (the first threshold's own
  precision before the first threshold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.running import running_totals


def threshold_counts(scored: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Positive and negative rows per group and distinct non-NULL score."""
    return (
        scored.filter(F.col(score).isNotNull())
        .groupBy(group, score)
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) == 0).alias("neg"),
            F.lit(1).cast("long").alias("one"),
        )
    )


def cumulative_points(scored: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """One row per group and threshold (descending score) with cumulative counts.

    Columns: group, ``threshold``, ``point`` (1-based), ``pos``, ``neg``, ``tp``, ``fp``,
    ``tp_before``, ``fp_before``, ``P``, ``N``. Groups lacking either class are dropped.
    """
    counts = threshold_counts(scored, group, score, label)
    run = running_totals(
        counts, [group], score, ["pos", "neg", "one"], descending=True, sample_from=scored.select(score).dropna()
    )
    return run.select(
        group,
        F.col(score).alias("threshold"),
        (F.col("before_one") + 1).cast("int").alias("point"),
        "pos",
        "neg",
        (F.col("before_pos") + F.col("pos")).alias("tp"),
        (F.col("before_neg") + F.col("neg")).alias("fp"),
        F.col("before_pos").alias("tp_before"),
        F.col("before_neg").alias("fp_before"),
        F.col("total_pos").alias("P"),
        F.col("total_neg").alias("N"),
    ).filter((F.col("P") > 0) & (F.col("N") > 0))


def _with_start(points: DataFrame, group: str, cur: dict, start: dict) -> DataFrame:
    """One row per point plus the point-0 start, emitted from point 1's row in the same pass
    (a union would evaluate the whole cumulative pipeline a second time)."""

    def row(values: dict):
        return F.struct(*[v.alias(k) for k, v in values.items()])

    both = F.when(F.col("point") == 1, F.array(row(start), row(cur))).otherwise(F.array(row(cur)))
    return points.select(group, F.explode(both).alias("p")).select(group, "p.*")


def roc_points(points: DataFrame, group: str) -> DataFrame:
    """``group, point, threshold, fpr, tpr`` with the (0, 0) start as point 0."""
    cur = {
        "point": F.col("point"),
        "threshold": F.col("threshold"),
        "fpr": F.col("fp") / F.col("N"),
        "tpr": F.col("tp") / F.col("P"),
    }
    start = {"point": F.lit(0), "threshold": F.lit(None).cast("double"), "fpr": F.lit(0.0), "tpr": F.lit(0.0)}
    return _with_start(points, group, cur, start)


def pr_points(points: DataFrame, group: str) -> DataFrame:
    """``group, point, threshold, recall, precision`` with recall 0 at point 0."""
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    cur = {
        "point": F.col("point"),
        "threshold": F.col("threshold"),
        "recall": F.col("tp") / F.col("P"),
        "precision": precision,
    }
    start = {"point": F.lit(0), "threshold": F.lit(None).cast("double"), "recall": F.lit(0.0), "precision": precision}
    return _with_start(points, group, cur, start)


def areas(points: DataFrame, group: str) -> DataFrame:
    """``group, rows, positives, auroc, aupr`` from the cumulative points."""
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev_prec = F.when(F.col("point") == 1, prec).otherwise(
        F.col("tp_before") / (F.col("tp_before") + F.col("fp_before"))
    )
    return points.groupBy(group).agg(
        (F.first("P") + F.first("N")).alias("rows"),
        F.first("P").alias("positives"),
        (F.sum(F.col("neg").cast("double") * (F.col("tp_before") + F.col("pos") / 2.0)) / (F.first("P").cast("double") * F.first("N").cast("double"))).alias("auroc"),
        F.sum(F.col("pos") / F.col("P") * (prec + prev_prec) / 2.0).alias("aupr"),
    )


def error_rate_rmse(scored: DataFrame, group: str, score: str, label: str, threshold: float = 0.5) -> DataFrame:
    """``group, rmse``: square root of the share of rows the 0.5-threshold prediction gets wrong."""
    pred = F.when(F.col(score) > F.lit(threshold), 1.0).otherwise(0.0)
    return (
        scored.filter(F.col(score).isNotNull())
        .groupBy(group)
        .agg(F.sqrt(F.avg((pred - F.col(label)) * (pred - F.col(label)))).alias("rmse"))
    )


def thinned_roc(points: DataFrame, group: str, resolution: int = 500) -> DataFrame:
    """At most ``2*resolution + 2`` exact ROC points per group, renumbered from 0.

    Points are binned by ``fpr + tpr`` (which grows along the curve) into steps of
    ``1/resolution``; the last point of each bin is kept, plus the (0, 0) start. The final
    point (1, 1) is alone in the top bin, so it is always kept. Between kept points the curve
    moves at most one bin, which bounds the area lost to chords.
    """
    roc = roc_points(points, group)
    # The (0, 0) start gets a bin of its own, so it is kept by the same aggregation.
    bins = F.when(F.col("point") == 0, F.lit(-1)).otherwise(F.floor((F.col("fpr") + F.col("tpr")) * resolution))
    both = (
        roc.withColumn("_bin", bins)
        .groupBy(group, "_bin")
        .agg(F.max_by(F.struct("point", "fpr", "tpr"), F.col("point")).alias("p"))
        .select(group, "p.point", "p.fpr", "p.tpr")
    )
    order = Window.partitionBy(group).orderBy("point")
    return both.select(group, (F.row_number().over(order) - 1).cast("int").alias("point"), "fpr", "tpr")
