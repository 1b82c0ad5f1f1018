"""A clean copy of general payments for analysts: one row per record, with uniform ids, codes and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.layouts import AMOUNT, DISPUTE_FLAG, GENERAL, PHYSICIAN_ID
from paylens.sources.tables import read_table
from paylens.workspace import Workspace

CURATED = "general_payments_curated"
#: How dates are written, and the pattern that reads them. Spark alone would take other texts for dates too.
DATE_FORMS = {
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$": "M/d/yyyy",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$": "yyyy-MM-dd",
}


def trimmed(text: Column) -> Column:
    """``text`` without outer spaces; NULL if nothing is left."""
    return F.nullif(F.trim(text), F.lit(""))


def any_date(text: Column) -> Column:
    """The calendar day of a text in one of ``DATE_FORMS``, else NULL."""
    return F.coalesce(*(F.when(text.rlike(form), F.try_to_date(text, pattern)) for form, pattern in DATE_FORMS.items()))


def curated(general: DataFrame) -> DataFrame:
    """One clean row for each record. Copies become equal rows, which each task combines before the shuffle."""
    zip_code = F.left(trimmed(F.col("recipient_zip_code")), F.lit(5))
    status = trimmed(F.col(DISPUTE_FLAG))
    return general.select(
        "record_id",
        trimmed(F.col(PHYSICIAN_ID)).alias(PHYSICIAN_ID),
        F.upper(trimmed(F.col("recipient_state"))).alias("recipient_state"),
        F.when(zip_code.rlike("^[0-9]{5}$"), zip_code).alias("zip5"),
        trimmed(F.replace("associated_drug_or_biological_ndc_1", F.lit("-"), F.lit(""))).alias("drug_code"),
        any_date(trimmed(F.col("date_of_payment"))).alias("payment_date"),
        F.col(AMOUNT).alias("amount"),
        F.when(F.lower(status) == "yes", "Yes").when(F.lower(status) == "no", "No").otherwise(status).alias("dispute_status"),
    ).distinct()


def curate_general_payments(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write the clean table, replacing earlier contents."""
    ws = workspace or Workspace.fresh(spark)
    return ws.save(curated(read_table(spark, data_dir, GENERAL)), CURATED)


CURATE_GENERAL_PAYMENTS_SQL = f"""
WITH t AS (
  SELECT DISTINCT record_id, NULLIF(TRIM({PHYSICIAN_ID}), '') AS {PHYSICIAN_ID},
         UPPER(NULLIF(TRIM(recipient_state), '')) AS recipient_state, TRIM(recipient_zip_code) AS zip,
         NULLIF(TRIM(REPLACE(associated_drug_or_biological_ndc_1, '-', '')), '') AS drug_code,
         TRIM(date_of_payment) AS day, {AMOUNT} AS amount, NULLIF(TRIM({DISPUTE_FLAG}), '') AS status
  FROM general_payments)
SELECT record_id, {PHYSICIAN_ID}, recipient_state,
       CASE WHEN regexp_matches(zip, '^[0-9]{{5}}') THEN LEFT(zip, 5) END AS zip5, drug_code,
       CASE WHEN regexp_full_match(day, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(TRY_STRPTIME(day, '%m/%d/%Y') AS DATE)
            WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(TRY_STRPTIME(day, '%Y-%m-%d') AS DATE)
       END AS payment_date, amount,
       CASE LOWER(status) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' ELSE status END AS dispute_status
FROM t
"""
