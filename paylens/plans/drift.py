"""Whether scoring requests still look like the payments that the dispute model learns from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.layouts import GENERAL
from paylens.plans.features import MODEL_FEATURES, model_rows
from paylens.sources.tables import SCORING_REQUESTS, read_table
from paylens.workspace import Workspace

SIDES = ("known", "request")


def feature_drift(known: DataFrame, requests: DataFrame, features: list[str], ws: Workspace) -> DataFrame:
    """How far the values of each feature in ``requests`` lie from those in ``known``.

    ``distance`` is the total variation: half the summed difference of the shares of all distinct values, 0
    for equal distributions and 1 for those with nothing in common. ``unseen_share`` is the share of request
    values that are never known. NULL and NaN are left out; both figures are NULL without values on a side.

    All features are counted in one aggregation by feature and value, combined in each task first. The
    counts are stored, as they are read for the totals and again for the shares.
    """

    def values(df: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))
        one = [F.lit(int(side == name)).cast("long").alias(name) for name in SIDES]
        return df.select(F.explode(pairs).alias("p"), *one).select("p.*", *SIDES)

    rows = values(known, "known").unionByName(values(requests, "request")).filter("value IS NOT NULL AND NOT isnan(value)")
    counts = ws.save(rows.groupBy("feature", "value").agg(*(F.sum(s).alias(s) for s in SIDES)), "feature_value_counts")
    names = known.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    sizes = counts.groupBy("feature").agg(*(F.sum(s).alias(f"{s}_values") for s in SIDES))
    sizes = names.join(sizes, "feature", "left").na.fill(0)

    # A side without values has NULL for its shares, and so for all that is worked out from them.
    share = lambda side: F.col(side) / F.nullif(F.col(f"{side}_values"), F.lit(0))
    found = counts.join(F.broadcast(sizes), "feature").groupBy("feature").agg(
        (F.sum(F.abs(share("known") - share("request"))) / 2).alias("distance"),
        F.sum(F.when(F.col("known") == 0, share("request")).otherwise(0)).alias("unseen"),
    )
    unseen = F.when(F.col("distance").isNotNull(), F.col("unseen")).alias("unseen_share")
    return sizes.join(found, "feature", "left").select("feature", "known_values", "request_values", "distance", unseen)


def scoring_feature_drift(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Compare the features of scoring requests, one row for each, with those of general payments."""
    ws = workspace or Workspace.fresh(spark)
    requests = read_table(spark, data_dir, SCORING_REQUESTS).dropDuplicates(["idx"])
    return feature_drift(model_rows(read_table(spark, data_dir, GENERAL), keep=()), requests, MODEL_FEATURES, ws)
