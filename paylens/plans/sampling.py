"""Previews, random samples, class balancing and the train/test split of general payments.

Samples are Bernoulli draws per row (``sample``, ``sampleBy``, ``rand``), evaluated next to the
scan in every task, so they cost one pass and never gather rows in one place. A seeded draw is
repeatable as long as the scan splits the input the same way, which a re-run of a lost task does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.columns import dispute_label, whole_dollars
from paylens.layouts import AMOUNT, DISPUTE_FLAG, GENERAL, PHYSICIAN_ID
from paylens.operators.relational import preview
from paylens.sources.tables import read_table
from paylens.workspace import Workspace

LABEL = "strittig"
SAMPLE_SEED = 83
SPLIT_SEED = 30
TRAIN_SHARE = 0.7


def preview_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three general payment records in record order, with their key fields."""
    general = read_table(spark, data_dir, GENERAL)
    cols = ["record_id", PHYSICIAN_ID, AMOUNT, "date_of_payment", DISPUTE_FLAG]
    return preview(general.select(*cols), 3, [F.col("record_id").asc()])


PREVIEW_PAYMENTS_SQL = """
SELECT record_id, physician_profile_id, total_amount_of_payment_usdollars, date_of_payment,
       dispute_status_for_publication
FROM general_payments ORDER BY record_id LIMIT 3
"""


def keyed_draw(key: str, seed: int) -> Column:
    """A uniform draw in [0, 1) fixed by the seed and a row key: the first 8 hex digits of
    ``md5("seed:key")`` over 2^32. Unlike ``rand``, it does not depend on how rows are split
    into partitions, so the same key is drawn the same way in any job on any cluster."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction``; by key when one is given."""
    if key:
        return df.filter(keyed_draw(key, seed) < F.lit(fraction))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of general payments (seed 83), with their labels."""
    general = read_table(spark, data_dir, GENERAL).select(
        "record_id", PHYSICIAN_ID, AMOUNT, dispute_label().alias(LABEL)
    )
    return sample_rows(general, 0.01, SAMPLE_SEED)


def downsample_class(
    df: DataFrame, label: str, fractions: dict[int, float], seed: int, key: str | None = None
) -> DataFrame:
    """Keep each row of a class with that class's probability; by key when one is given."""
    if key:
        share = None
        for value, fraction in fractions.items():
            cond = F.col(label) == F.lit(value)
            share = F.when(cond, F.lit(fraction)) if share is None else share.when(cond, F.lit(fraction))
        return df.filter(keyed_draw(key, seed) < share.otherwise(F.lit(0.0)))
    return df.sampleBy(label, fractions, seed)


def downsample_undisputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every disputed payment and about a tenth of undisputed ones."""
    general = read_table(spark, data_dir, GENERAL).select(
        "record_id", dispute_label().alias(LABEL), whole_dollars(AMOUNT).alias("auszahlung_euro")
    )
    return downsample_class(general, LABEL, {0: 0.1, 1: 1.0}, SPLIT_SEED)


def assign_split(df: DataFrame, seed: int, train_share: float = TRAIN_SHARE, key: str | None = None) -> DataFrame:
    """Add ``split``: 'train' with probability ``train_share``, else 'test', per row (or per key)."""
    draw = keyed_draw(key, seed) if key else F.rand(seed)
    return df.withColumn("split", F.when(draw < F.lit(train_share), "train").otherwise("test"))


def train_test_split(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Split the complete feature rows 70/30 and store both sets for fitting and evaluation.

    The sets are one table partitioned by ``split``, so the fitting step reads only the training
    partition and the evaluation step only the test partition.
    """
    from paylens.plans.features import model_rows

    ws = workspace or Workspace.fresh(spark)
    rows = assign_split(model_rows(read_table(spark, data_dir, GENERAL)), SPLIT_SEED)
    rows.write.mode("overwrite").partitionBy("split").format("parquet").saveAsTable(ws.qualified("feature_split"))
    return ws.table("feature_split").select("record_id", "split")
