"""Counts and totals of general payments: table sizes, labels and grouped payment totals.

Every summary is one aggregation (partial per task, final after one shuffle on the grouping
key), so hot keys such as a dominant nature of payment add one pre-aggregated row per task.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.columns import dispute_label, payment_month
from paylens.layouts import AMOUNT, DISPUTE_FLAG, GENERAL, OWNERSHIP, RESEARCH
from paylens.sources.tables import LINES, read_table

LABEL = "strittig"


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each payment table and of the raw release lines."""
    parts = [
        read_table(spark, data_dir, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in (GENERAL, RESEARCH, OWNERSHIP, LINES)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'general_payments' AS table_name, COUNT(*) AS rows FROM general_payments
UNION ALL SELECT 'research_payments', COUNT(*) FROM research_payments
UNION ALL SELECT 'ownership_interests', COUNT(*) FROM ownership_interests
UNION ALL SELECT 'payment_file_lines', COUNT(*) FROM payment_file_lines
"""


def summarize_disputes(df: DataFrame) -> DataFrame:
    """Total, undisputed and disputed rows in one aggregation."""
    label = dispute_label()
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(label == 0).alias("undisputed"),
        F.count_if(label == 1).alias("disputed"),
    )


def dispute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, undisputed and disputed counts of general payments in one pass."""
    return summarize_disputes(read_table(spark, data_dir, GENERAL))


_LABEL_SQL = "CASE WHEN dispute_status_for_publication = 'No' THEN 0 ELSE 1 END"

DISPUTE_SUMMARY_SQL = f"""
SELECT COUNT(*) AS total,
       COUNT(*) FILTER (WHERE {_LABEL_SQL} = 0) AS undisputed,
       COUNT(*) FILTER (WHERE {_LABEL_SQL} = 1) AS disputed
FROM general_payments
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per dispute label of general payments."""
    general = read_table(spark, data_dir, GENERAL)
    return general.groupBy(dispute_label().alias(LABEL)).agg(F.count(F.lit(1)).alias("rows"))


CLASS_BALANCE_SQL = f"""
SELECT CAST({_LABEL_SQL} AS INTEGER) AS strittig, COUNT(*) AS rows
FROM general_payments GROUP BY 1
"""


def dispute_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw dispute flag value as stored, the label the exact-match rule gives it, and its rows."""
    general = read_table(spark, data_dir, GENERAL)
    return (
        general.groupBy(F.col(DISPUTE_FLAG).alias("dispute_status"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("dispute_status", dispute_label("dispute_status").alias(LABEL), "rows")
    )


DISPUTE_LABEL_AUDIT_SQL = """
SELECT dispute_status_for_publication AS dispute_status,
       CAST(CASE WHEN dispute_status_for_publication = 'No' THEN 0 ELSE 1 END AS INTEGER) AS strittig,
       COUNT(*) AS rows
FROM general_payments GROUP BY 1
"""


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label values indexed by descending frequency with MLlib's label indexer.

    The indexer is fitted on the label column; it counts the values with one aggregation and
    keeps only the ordered distinct labels, then indexes the small per-label count table.
    """
    general = read_table(spark, data_dir, GENERAL)
    labels = general.select(dispute_label().cast("string").alias("label"))
    indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc").fit(labels)
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return indexer.transform(counts).select("label", "rows", "label_index")


LABEL_INDEX_SQL = f"""
SELECT label, rows,
       CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, label ASC) - 1 AS DOUBLE) AS label_index
FROM (SELECT CAST({_LABEL_SQL} AS VARCHAR) AS label, COUNT(*) AS rows FROM general_payments GROUP BY 1)
"""


def totals_by(df: DataFrame, key) -> DataFrame:
    """Rows, total amount (NULL when no amount) and disputed rows per group; NULL is a group."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(AMOUNT).cast("decimal(38,2)").alias("total_amount"),
        F.count_if(dispute_label() == 1).alias("disputed"),
    )


def _totals_sql(key: str) -> str:
    return f"""
SELECT {key}, COUNT(*) AS payments,
       CAST(SUM(total_amount_of_payment_usdollars) AS DECIMAL(38,2)) AS total_amount,
       COUNT(*) FILTER (WHERE {_LABEL_SQL} = 1) AS disputed
FROM general_payments GROUP BY {key}
"""


def manufacturer_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total general payments per paying manufacturer or purchasing organisation."""
    return totals_by(read_table(spark, data_dir, GENERAL), "manufacturer_or_gpo_making_payment_id")


def specialty_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total general payments per physician specialty."""
    return totals_by(read_table(spark, data_dir, GENERAL), "physician_specialty")


def nature_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total general payments per nature of payment."""
    return totals_by(read_table(spark, data_dir, GENERAL), "nature_of_payment_or_transfer_of_value")


MANUFACTURER_PAYMENT_TOTALS_SQL = _totals_sql("manufacturer_or_gpo_making_payment_id")
SPECIALTY_PAYMENT_TOTALS_SQL = _totals_sql("physician_specialty")
NATURE_PAYMENT_TOTALS_SQL = _totals_sql("nature_of_payment_or_transfer_of_value")


def monthly_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total general payments per calendar month of payment; unreadable dates form one group."""
    general = read_table(spark, data_dir, GENERAL)
    return general.groupBy(payment_month().alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum(AMOUNT).cast("decimal(38,2)").alias("total_amount")
    )


MONTHLY_PAYMENT_TOTALS_SQL = """
SELECT strftime(try_strptime(CASE WHEN regexp_full_match(date_of_payment, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                  THEN date_of_payment END, '%m/%d/%Y'), '%Y-%m') AS month,
       COUNT(*) AS payments,
       CAST(SUM(total_amount_of_payment_usdollars) AS DECIMAL(38,2)) AS total_amount
FROM general_payments GROUP BY 1
"""
