"""Exploration runs as whole jobs: profiling the feature table and the interactive model study.

Both gather the figures a person would look at (schema, counts, NULL counts, histogram bins,
sample rows, training areas) into one small report table of ``section, item, value`` rows.
Every figure is computed by Spark over the whole table or a seeded sample of it; only single
figures and the bins of histograms reach the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import distributions as D
from paylens.operators import model as M
from paylens.operators.curves import cumulative_points, thinned_roc
from paylens.operators.profile import column_types_and_counts
from paylens.plans.distributions import state_amount_density
from paylens.plans.evaluation import evaluate_scores
from paylens.plans.features import LABEL, MODEL_FEATURES, model_rows, payment_features
from paylens.plans.modeling import TWO_FEATURES, MAX_ITER, REG_PARAM
from paylens.plans.sampling import SAMPLE_SEED, SPLIT_SEED, downsample_undisputed, sample_rows
from paylens.plans.summaries import summarize_disputes
from paylens.layouts import GENERAL
from paylens.sources.tables import read_table
from paylens.workspace import Workspace

REPORT_SCHEMA = "section string, item string, value double"
PLOT_FRACTION = 0.1


def _report(spark: SparkSession, rows: list[tuple[str, str, float | None]]) -> DataFrame:
    return spark.createDataFrame([(s, i, None if v is None else float(v)) for s, i, v in rows], REPORT_SCHEMA)


def explore_feature_table(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Profile the stored feature table: columns and types, rows, NULL counts, and a histogram of
    whole-dollar amounts under 100 on a 10% sample (seed 30)."""
    from paylens.plans.features import build_payment_features

    ws = workspace or Workspace.fresh(spark)
    table = build_payment_features(spark, data_dir, ws)
    info = column_types_and_counts(table).collect()
    total = table.count()
    rows = [("rows", "total", total)]
    for r in info:
        rows.append(("non_null", f"{r['column_name']}:{r['data_type']}", r["non_null"]))
        rows.append(("nulls", r["column_name"], total - r["non_null"]))
    sampled = sample_rows(table.filter(F.col("auszahlung_euro") < 100), PLOT_FRACTION, SPLIT_SEED)
    for h in D.fixed_histogram(spark, sampled, "auszahlung_euro", 100).orderBy("bin").collect():
        rows.append(("histogram", f"{h['bin']}:{h['lo']:g}-{h['hi']:g}", h["n"]))
    return _report(spark, rows)


def transposed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few complete feature rows from a 1% sample (seed 83), one output row per column."""
    sample = payment_features(sample_rows(read_table(spark, data_dir, GENERAL), 0.01, SAMPLE_SEED)).dropna()
    rows = sample.orderBy(F.rand(SAMPLE_SEED)).limit(5)
    values = [c for c in rows.columns if c != "record_id"]
    return rows.select("record_id", *[F.col(c).cast("double").alias(c) for c in values]).unpivot(
        "record_id", values, "column_name", "value"
    )


def _curve_rows(scores: DataFrame) -> DataFrame:
    """Report rows of a thinned ROC curve and of the precision-recall curve at the same points."""
    curve = thinned_roc(cumulative_points(scores, "model", "probability", LABEL), "model")
    classes = scores.groupBy("model").agg(F.count_if(F.col(LABEL) == 1).alias("P"), F.count_if(F.col(LABEL) == 0).alias("N"))
    tp, fp = F.col("tpr") * F.col("P"), F.col("fpr") * F.col("N")
    values = {"fpr": F.col("fpr"), "tpr": F.col("tpr"), "precision": F.when(tp + fp > 0, tp / (tp + fp))}
    figures = F.array(*[F.struct(F.lit(k).alias("k"), v.alias("value")) for k, v in values.items()])
    rows = curve.join(F.broadcast(classes), "model").select("model", "point", F.explode(figures).alias("f"))
    return rows.select(F.concat("model", F.lit("_curve")).alias("section"), F.concat_ws(":", "point", "f.k").alias("item"), "f.value")


def interactive_dispute_model(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The exploration study as one job.

    Summary counts; the sizes of a 1% sample (seed 83) and of the class-balanced rows, and a few
    sampled rows; histogram and box figures of small amounts and the density of state against
    amount; the six-feature and two-feature fits on the sample with their training ROC and
    precision-recall areas, curve points and objective history; and the scored sample, written as
    a table.
    """
    ws = workspace or Workspace.fresh(spark)
    general = read_table(spark, data_dir, GENERAL)
    report: list[tuple[str, str, float | None]] = []
    s = summarize_disputes(general).first()
    report += [("summary", k, s[k]) for k in ("total", "undisputed", "disputed")]

    for r in downsample_undisputed(spark, data_dir).groupBy(LABEL).count().collect():
        report.append(("balanced", str(r[LABEL]), r["count"]))

    rows, scores = model_rows(general), []
    sample = model_rows(sample_rows(general, 0.01, SAMPLE_SEED)).persist()
    try:
        report.append(("sample", "rows", sample.count()))
        small = rows.select(LABEL, F.col("auszahlung_euro").cast("int").alias("euro")).filter(F.col("euro") < 50)
        for h in D.auto_histogram(spark, small, "euro", 50).orderBy("bin").collect():
            report.append(("histogram", f"{h['bin']}:{h['lo']:g}-{h['hi']:g}", h["n"]))
        for b in D.box_stats(small, "euro", LABEL).collect():
            for k in ("n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"):
                report.append((f"box_{b[LABEL]}", k, b[k]))
        for name, cols in (("all_six", MODEL_FEATURES), ("fachgebiet_medikament", TWO_FEATURES)):
            try:
                model = M.fit(sample, cols, LABEL, MAX_ITER, REG_PARAM)
            except M.OneClassError:
                report.append((name, "auroc", None))
                continue
            scored = M.score(model, sample)
            metrics = evaluate_scores(scored.withColumn("_g", F.lit(1)), "_g", "probability", LABEL).first()
            report += [(name, k, None if metrics is None else metrics[k]) for k in ("auroc", "aupr", "rmse")]
            report += [(name, f"objective_{i}", v) for i, v in M.objective_history(model)]
            report += [(name, f"coef_{t}", c) for t, c in M.coefficients(model)]
            scores.append(scored.select("record_id", F.lit(name).alias("model"), LABEL, "probability", "prediction"))
        stored = [ws.save(reduce(DataFrame.unionByName, scores), "sample_scores")] if scores else []
    finally:
        sample.unpersist()
    density = state_amount_density(spark, data_dir).select(
        F.concat(F.lit("density_"), LABEL).alias("section"), F.concat_ws(":", "i", "j").alias("item"), F.col("density").alias("value")
    )
    examples = transposed_sample(spark, data_dir).select(
        F.lit("example").alias("section"), F.concat_ws(":", "record_id", "column_name").alias("item"), "value"
    )
    return reduce(DataFrame.unionByName, [_report(spark, report), density, examples, *map(_curve_rows, stored)])
