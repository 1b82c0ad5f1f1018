"""Data-quality checks of general payments: rule violations, repeated records and column profiles.

Releases carry repeated records, padded ids, odd flag spellings and unreadable dates. These jobs
count them so that reports and features can be trusted, and write their findings as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.columns import payment_date
from paylens.layouts import AMOUNT, DISPUTE_FLAG, GENERAL, GENERAL_COLUMNS, PAYMENT_TABLES, PHYSICIAN_ID, TYPED
from paylens.operators import profile
from paylens.operators.key_filter import split_repeated
from paylens.sources.tables import read_table, register_external
from paylens.workspace import Workspace

RULES = [
    "amount_null",
    "physician_id_missing",
    "physician_id_padded",
    "dispute_flag_nonstandard",
    "date_invalid",
    "date_outside_year",
    "record_repeated",
]


def rule_counts(general: DataFrame) -> DataFrame:
    """``rule, rows``: rows breaking each rule; a row may break several.

    Rows are first collapsed per ``record_id`` (copies counted, rule hits summed), which also
    yields the repeated-record count, then summed in one global aggregation.
    """
    pid = F.col(PHYSICIAN_ID)
    flag = F.col(DISPUTE_FLAG)
    date = payment_date()
    hits = {
        "amount_null": F.col(AMOUNT).isNull(),
        "physician_id_missing": (F.col("covered_recipient_type") == F.lit("Covered Recipient Physician"))
        & (pid.isNull() | (F.btrim(pid, F.lit(" ")) == F.lit(""))),
        "physician_id_padded": pid.isNotNull() & (pid != F.btrim(pid, F.lit(" "))),
        "dispute_flag_nonstandard": flag.isNull() | ~flag.isin("Yes", "No"),
        "date_invalid": date.isNull(),
        "date_outside_year": date.isNotNull() & (F.year(date).cast("string") != F.col("program_year")),
    }
    per_record = general.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.count_if(c).alias(name) for name, c in hits.items()]
    )
    totals = per_record.agg(
        *[F.sum(name).cast("long").alias(name) for name in hits],
        F.sum(F.col("copies") - 1).cast("long").alias("record_repeated"),
    )
    return totals.select(F.stack(F.lit(len(RULES)), *[x for r in RULES for x in (F.lit(r), F.coalesce(F.col(r), F.lit(0)))]).alias("rule", "rows"))


def validate_general_payments(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Count rule violations of general payments and write them to a validation table."""
    ws = workspace or Workspace.fresh(spark)
    return ws.save(rule_counts(read_table(spark, data_dir, GENERAL)), "general_payments_validation")


VALIDATE_GENERAL_PAYMENTS_SQL = """
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(date_of_payment, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN try_strptime(date_of_payment, '%m/%d/%Y') END AS dt
  FROM general_payments)
SELECT 'amount_null' AS rule, COUNT(*) FILTER (WHERE total_amount_of_payment_usdollars IS NULL) AS rows FROM d
UNION ALL SELECT 'physician_id_missing', COUNT(*) FILTER (
  WHERE covered_recipient_type = 'Covered Recipient Physician'
    AND (physician_profile_id IS NULL OR trim(physician_profile_id, ' ') = '')) FROM d
UNION ALL SELECT 'physician_id_padded', COUNT(*) FILTER (
  WHERE physician_profile_id <> trim(physician_profile_id, ' ')) FROM d
UNION ALL SELECT 'dispute_flag_nonstandard', COUNT(*) FILTER (
  WHERE dispute_status_for_publication IS NULL OR dispute_status_for_publication NOT IN ('Yes', 'No')) FROM d
UNION ALL SELECT 'date_invalid', COUNT(*) FILTER (WHERE dt IS NULL) FROM d
UNION ALL SELECT 'date_outside_year', COUNT(*) FILTER (
  WHERE dt IS NOT NULL AND CAST(year(dt) AS VARCHAR) <> program_year) FROM d
UNION ALL SELECT 'record_repeated', COUNT(*) - COUNT(DISTINCT record_id) FROM d
"""


def row_fingerprint(df: DataFrame) -> F.Column:
    """A 96-bit fingerprint of a whole row in which NULL differs from every value.

    Spark's hashes skip NULL inputs, so each column contributes its value and its NULL flag.
    """
    parts = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        parts += [col, col.isNull()]
    return F.struct(F.xxhash64(*parts).alias("a"), F.hash(*parts).alias("b"))


def repeats(general: DataFrame) -> DataFrame:
    """Records held by more than one row and whether their copies agree in every column.

    Only the record id and a row fingerprint cross the shuffle, not the wide rows. Its two numbers are
    compared one by one, as Spark would have to sort all rows to find the least of a pair.
    """
    return (
        general.select("record_id", row_fingerprint(general).alias("fp"))
        .select("record_id", "fp.*")
        .groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("copies"), *(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in "ab"))
        .filter(F.col("copies") > 1)
        .select("record_id", "copies", ((F.col("min_a") == F.col("max_a")) & (F.col("min_b") == F.col("max_b"))).alias("identical"))
    )


def one_row_per_record(df: DataFrame) -> DataFrame:
    """One row of each ``record_id``.

    Record ids are counted first, so that only the wide rows of repeated records are shuffled. These
    are aggregated map-side: a record delivered in a huge number of copies costs one row per task,
    not one task holding all its copies (which a window per record id would need).
    """
    once, repeated = split_repeated(df, "record_id")
    return once.unionByName(repeated.dropDuplicates(["record_id"]))


def repeated_payment_records(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """List repeated general payment records; also write a copy holding one row per record."""
    ws = workspace or Workspace.fresh(spark)
    general = read_table(spark, data_dir, GENERAL)
    ws.save(one_row_per_record(general), "general_payments_unique")
    return repeats(general)


REPEATED_PAYMENT_RECORDS_SQL = """
SELECT record_id, COUNT(*) AS copies, COUNT(DISTINCT g) = 1 AS identical
FROM (SELECT record_id, g FROM general_payments AS g)
GROUP BY record_id HAVING COUNT(*) > 1
"""


def _per_column_sql(template: str) -> str:
    return "\nUNION ALL ".join(template.format(c=c) for c in GENERAL_COLUMNS)


NULL_PROFILE_SQL = _per_column_sql(
    "SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS nulls FROM general_payments"
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL values per column of general payments, in one pass."""
    return profile.null_counts(read_table(spark, data_dir, GENERAL))


def column_statistics(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Per-column statistics of general payments; also records them in the catalog for the optimizer.

    The stored table is registered by name (without copying) and analyzed with
    ``ANALYZE TABLE ... FOR ALL COLUMNS``, so cost-based planning can use its statistics.
    """
    ws = workspace or Workspace.fresh(spark)
    register_external(spark, ws.database, data_dir, [GENERAL])
    spark.sql(f"ANALYZE TABLE {ws.qualified(GENERAL)} COMPUTE STATISTICS FOR ALL COLUMNS")
    return profile.column_statistics(ws.table(GENERAL))


COLUMN_STATISTICS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS non_null, COUNT(DISTINCT {c}) AS distinct_values, "
    f"CAST(MIN({c}) AS VARCHAR) AS min_value, CAST(MAX({c}) AS VARCHAR) AS max_value, "
    + ("CAST(NULL AS INTEGER)" if c in TYPED[GENERAL] else f"CAST(MAX(length({c})) AS INTEGER)")
    + " AS max_length FROM general_payments"
    for c in GENERAL_COLUMNS
)


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of every column of the three stored payment tables."""
    rows = []
    for name in PAYMENT_TABLES:
        schema = read_table(spark, data_dir, name).schema
        rows += [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")

