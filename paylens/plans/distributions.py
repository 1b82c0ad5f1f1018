"""Distribution figures of payment amounts over the whole general payments table.

Plots of small payments (whole dollars under 100 or under 50) are drawn from these figures
rather than from a sample pulled onto one machine: histograms with fixed or Freedman-Diaconis
bins, Tukey box figures per dispute label (interpolated quartiles or not), approximate amount
quantiles, and a kernel density of encoded state against amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.columns import dispute_label, whole_dollars
from paylens.functions.hashing import encode32
from paylens.layouts import AMOUNT, GENERAL
from paylens.operators import distributions as D
from paylens.sources.tables import read_table

LABEL = "strittig"
QUANTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def small_amounts(general: DataFrame, below: int) -> DataFrame:
    """Label and whole-dollar amount of payments with an amount under ``below`` dollars."""
    return general.select(dispute_label().alias(LABEL), whole_dollars(AMOUNT).alias("auszahlung_euro")).filter(
        F.col("auszahlung_euro") < below
    )


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 equal-width bins of whole-dollar amounts under 100, over the whole table."""
    values = small_amounts(read_table(spark, data_dir, GENERAL), 100)
    return D.fixed_histogram(spark, values, "auszahlung_euro", 100)


def amount_histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-dollar amounts under 50 in Freedman-Diaconis bins, at most 50."""
    values = small_amounts(read_table(spark, data_dir, GENERAL), 50)
    return D.auto_histogram(spark, values, "auszahlung_euro", 50)


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, Tukey whiskers and outlier counts of amounts under 50, per dispute label."""
    values = small_amounts(read_table(spark, data_dir, GENERAL), 50)
    return D.box_stats(values, "auszahlung_euro", LABEL)


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box figures of amounts under 50 per label with quartiles that are amounts themselves, in one pass."""
    values = small_amounts(read_table(spark, data_dir, GENERAL), 50)
    return D.box_stats(values, "auszahlung_euro", LABEL, interpolate=False)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quantiles in one pass; ranks within 0.1% of the exact ones."""
    general = read_table(spark, data_dir, GENERAL)
    sketch = general.agg(F.percentile_approx(AMOUNT, QUANTILES, 10000).alias("v"))
    return sketch.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("value"))).alias("p")
    ).select(F.col("p.q").alias("q"), F.col("p.value").cast("decimal(10,2)").alias("value"))


def state_amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of encoded state against whole-dollar amount under 50, per dispute label."""
    general = read_table(spark, data_dir, GENERAL)
    points = general.select(
        dispute_label().alias(LABEL), "recipient_state", whole_dollars(AMOUNT).cast("double").alias("y")
    ).filter(F.col("y") < 50)
    # The state code is hashed once per distinct (label, state, amount), not once per payment.
    collapsed = points.groupBy(LABEL, "recipient_state", "y").agg(F.count(F.lit(1)).alias("c"))
    coded = collapsed.select(LABEL, encode32("recipient_state").alias("x"), "y", "c")
    weights = coded.groupBy(LABEL, "x", "y").agg(F.sum("c").alias("c"))
    return D.density_grid(spark, weights, LABEL, "x", "y", "c")


_VALUES_SQL = """
WITH v AS (
  SELECT CAST(CASE WHEN dispute_status_for_publication = 'No' THEN 0 ELSE 1 END AS INTEGER) AS strittig,
         CAST(trunc(total_amount_of_payment_usdollars) AS DOUBLE) AS x
  FROM general_payments
  WHERE total_amount_of_payment_usdollars IS NOT NULL AND trunc(total_amount_of_payment_usdollars) < {below})
"""

AMOUNT_HISTOGRAM_SQL = _VALUES_SQL.format(below=100) + """,
s AS (SELECT MIN(x) AS mn, MAX(x) AS mx, COUNT(*) AS n FROM v),
e AS (SELECT CAST(b.range AS INTEGER) AS bin,
             CASE WHEN mx > mn THEN mn + (b.range - 1) * ((mx - mn) / 100) ELSE mn END AS lo,
             CASE WHEN mx > mn THEN mn + b.range * ((mx - mn) / 100) ELSE mn END AS hi, mx
      FROM range(1, 101) AS b, s WHERE n > 0)
SELECT bin, lo, hi,
       (SELECT COUNT(*) FROM v WHERE CASE WHEN e.lo = e.hi THEN e.bin = 1
                                          ELSE (x >= e.lo AND x < e.hi) OR (e.bin = 100 AND x = e.mx) END) AS n
FROM e
"""

AMOUNT_BOX_STATS_SQL = _VALUES_SQL.format(below=50) + """,
q AS (SELECT strittig, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY strittig),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.strittig, b.n, b.q1, b.median, b.q3,
       MIN(x) FILTER (WHERE x >= lo AND x <= hi) AS lower_whisker,
       MAX(x) FILTER (WHERE x >= lo AND x <= hi) AS upper_whisker,
       COUNT(*) FILTER (WHERE x < lo OR x > hi) AS outliers
FROM b JOIN v ON b.strittig = v.strittig
GROUP BY b.strittig, b.n, b.q1, b.median, b.q3
"""
