"""How strongly the dispute model's features go together, with each other and with the dispute label."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.functions.columns import dispute_label
from paylens.layouts import AMOUNT, DISPUTE_FLAG, GENERAL
from paylens.sources.tables import read_table


def plain_features(general: DataFrame) -> DataFrame:
    """The values behind the model's hashed features, and its label, once for each record with an amount."""
    digits = F.length(F.abs(F.col(AMOUNT).cast("bigint")).cast("string"))
    rows = general.filter(F.col(AMOUNT).isNotNull()).select(
        "record_id",
        F.col("physician_specialty").alias("fachgebiet"),
        F.col("covered_recipient_type").alias("krankenhaus_oder_arzt"),
        F.col("associated_drug_or_biological_ndc_1").alias("medikament"),
        F.col("recipient_state").alias("bundesland"),
        F.left("date_of_payment", F.lit(2)).alias("auszahlung_monat"),
        digits.alias("auszahlung_euro"),
        dispute_label(DISPUTE_FLAG).alias("strittig"),
    )
    return rows.distinct().drop("record_id")


def associations(rows: DataFrame) -> DataFrame:
    """Bias-corrected Cramér's V of every two columns: 0 if they are independent, 1 if they fix each other.

    NULL is a value like any other. The figure is NULL where a column has one value only, or a new one in
    every row. The tables of all pairs are counted in one aggregation, combined in each task first, so what
    is shuffled grows with the distinct pairs of values.
    """
    pairs = list(combinations(rows.columns, 2))
    value = {c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in rows.columns}
    cells = F.array(*(F.struct(F.lit(i).alias("pair"), value[a].alias("a"), value[b].alias("b")) for i, (a, b) in enumerate(pairs)))
    counts = rows.select(F.explode(cells).alias("cell")).select("cell.*").groupBy("pair", "a", "b").agg(F.count("*").cast("double").alias("n"))
    for side in "ab":
        counts = counts.withColumn(f"n_{side}", F.sum("n").over(Window.partitionBy("pair", side)))
    found = counts.groupBy("pair").agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("n") / F.col("n_a") * F.col("n") / F.col("n_b")) - 1).alias("x"),
        (F.count_distinct("a") - 1).alias("r"),
        (F.count_distinct("b") - 1).alias("c"),
    )
    others = F.col("n") - 1
    corrected = lambda k: F.col(k) * (1 - F.try_divide(k, others))
    strength = F.greatest(F.lit(0.0), F.col("x") - F.try_divide(F.col("r") * F.col("c"), others))
    # Without a second row or value, the least is 0 or NULL, and so there is no figure.
    least = F.when(others > 0, F.least(corrected("r"), corrected("c")))
    names = rows.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, feature_a string, feature_b string")
    return names.join(found, "pair", "left").select("feature_a", "feature_b", F.sqrt(F.try_divide(strength, least)).alias("association"))


def feature_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association of every two features of the dispute model, its label included."""
    return associations(plain_features(read_table(spark, data_dir, GENERAL)))
