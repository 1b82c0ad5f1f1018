"""Hashed feature tables of general payments, their code book and hash collisions.

The dispute model sees payments as numeric features: categorical text is hashed and scaled
(``|h| / 1e19``), the label is the exact-match dispute rule and the amount is in whole dollars.
The builds:

* ``build_payment_features``: from the clean typed table, one row per payment, ``record_id`` kept.
* ``build_payment_features_raw`` / ``_orc``: from quote-blind release lines, as plain delimited
  text tables read them (quotes kept, the ZIP code read from its second character, the "month"
  from the third character of the date on).
* ``build_payment_features_64bit``: English names, 64-bit FNV-1a codes, the quoted month prefix.

Every build is a single projection over a scan: no shuffle, so it scales with the number of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.columns import (
    RAW_NEGATIVE,
    amount_as_float,
    date_tail,
    dispute_label,
    month_key,
    whole_dollars,
    zip5,
)
from paylens.functions.hashing import encode32, encode64, fnv1a64, poly31, scaled
from paylens.layouts import AMOUNT, GENERAL, PHYSICIAN_ID
from paylens.sources.release import lines_of, plain_decimal, raw_field, raw_fields
from paylens.sources.tables import LINES, read_table
from paylens.workspace import Workspace

FEATURE_TABLE = "abrechnungen"
MODEL_FEATURES = ["fachgebiet", "krankenhaus_oder_arzt", "medikament", "bundesland", "auszahlung_monat", "auszahlung_euro"]
LABEL = "strittig"

# Release field positions (1-based) of the columns the raw builds read.
RAW_POSITIONS = {
    "covered_recipient_type": 2,
    "physician_profile_id": 6,
    "recipient_state": 14,
    "recipient_zip_code": 15,
    "physician_specialty": 20,
    "total_amount_of_payment_usdollars": 31,
    "date_of_payment": 32,
    "record_id": 46,
    "dispute_status_for_publication": 47,
    "associated_drug_or_biological_ndc_1": 53,
}


def payment_features(general: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """The nine feature columns of every general payment, from the clean typed table."""
    return general.select(
        *keep,
        encode32(PHYSICIAN_ID).alias("arzt"),
        encode32("physician_specialty").alias("fachgebiet"),
        encode32("covered_recipient_type").alias("krankenhaus_oder_arzt"),
        encode32("associated_drug_or_biological_ndc_1").alias("medikament"),
        dispute_label().alias(LABEL),
        encode32("recipient_state").alias("bundesland"),
        encode32(zip5(quoted=False)).alias("leistungsempfaenger_plz"),
        encode32(F.substring("date_of_payment", 1, 2)).alias("auszahlung_monat"),
        whole_dollars(AMOUNT).alias("auszahlung_euro"),
    )


def model_rows(general: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Label and the six model features of the payments that have an amount."""
    return (
        general.filter(F.col(AMOUNT).isNotNull())
        .select(
            *keep,
            encode32("physician_specialty").alias("fachgebiet"),
            encode32("covered_recipient_type").alias("krankenhaus_oder_arzt"),
            encode32("associated_drug_or_biological_ndc_1").alias("medikament"),
            encode32("recipient_state").alias("bundesland"),
            encode32(F.substring("date_of_payment", 1, 2)).alias("auszahlung_monat"),
            whole_dollars(AMOUNT).cast("double").alias("auszahlung_euro"),
            dispute_label().alias(LABEL),
        )
    )


def build_payment_features(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Build the clean feature table and overwrite it as Parquet; returns the stored table."""
    ws = workspace or Workspace.fresh(spark)
    return ws.overwrite_into(payment_features(read_table(spark, data_dir, GENERAL)), FEATURE_TABLE, "parquet")


def raw_general_lines(lines: DataFrame) -> DataFrame:
    """General payment lines split quote-blind into the fields the raw builds read."""
    fields = raw_fields("line")
    return lines_of(lines, GENERAL).select(
        "line_id", *[raw_field(fields, pos).alias(name) for name, pos in RAW_POSITIONS.items()]
    )


def raw_amount() -> F.Column:
    return plain_decimal(F.col(AMOUNT), 10, 2)


def raw_features(raw: DataFrame, amount: F.Column) -> DataFrame:
    """The nine feature columns from quote-blind fields, keyed by line."""
    return raw.select(
        "line_id",
        encode32(PHYSICIAN_ID).alias("arzt"),
        encode32("physician_specialty").alias("fachgebiet"),
        encode32("covered_recipient_type").alias("krankenhaus_oder_arzt"),
        encode32("associated_drug_or_biological_ndc_1").alias("medikament"),
        dispute_label(negative=RAW_NEGATIVE).alias(LABEL),
        encode32("recipient_state").alias("bundesland"),
        encode32(zip5(quoted=True)).alias("leistungsempfaenger_plz"),
        encode32(date_tail()).alias("auszahlung_monat"),
        amount.alias("auszahlung_euro"),
    )


def build_payment_features_raw(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Feature table from quote-blind general payment lines, overwritten as Parquet."""
    ws = workspace or Workspace.fresh(spark)
    raw = raw_general_lines(read_table(spark, data_dir, LINES))
    return ws.overwrite_into(raw_features(raw, raw_amount().cast("int")), "abrechnungen_raw", "parquet")


def build_payment_features_orc(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Feature table from quote-blind lines in a non-transactional ORC table, dropped and recreated."""
    ws = workspace or Workspace.fresh(spark)
    raw = raw_general_lines(read_table(spark, data_dir, LINES))
    return ws.recreate_and_overwrite(raw_features(raw, raw_amount().cast("int")), "abrechnungen_orc", "orc")


def fnv_features(raw: DataFrame) -> DataFrame:
    """English-named features with 64-bit FNV-1a codes and the quoted month prefix."""
    return raw.select(
        "line_id",
        encode64(PHYSICIAN_ID).alias("profileid"),
        encode64("physician_specialty").alias("specialty"),
        encode64("covered_recipient_type").alias("hospitalordoctor"),
        encode64("associated_drug_or_biological_ndc_1").alias("drug"),
        dispute_label(negative=RAW_NEGATIVE).alias("disputed"),
        encode64("recipient_state").alias("state"),
        encode64(zip5(quoted=True)).alias("myzip"),
        encode64(month_key(quoted=True)).alias("pmtmonth"),
        amount_as_float(raw_amount()).alias("pmtdollars"),
    )


def build_payment_features_64bit(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """English-named 64-bit feature table of all general payment lines, created as Parquet."""
    ws = workspace or Workspace.fresh(spark)
    return ws.save(fnv_features(raw_general_lines(read_table(spark, data_dir, LINES))), "cmsml", "parquet")


CODED_COLUMNS = ["physician_specialty", "covered_recipient_type", "associated_drug_or_biological_ndc_1", "recipient_state"]


def code_book(general: DataFrame, columns: list[str] = CODED_COLUMNS) -> DataFrame:
    """Every distinct value of the coded columns with its row count and both codes.

    Values are counted first (with partial aggregation) and hashed once per distinct value.
    """
    stacked = general.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias(
            "cv"
        )
    ).select("cv.column_name", "cv.value")
    counts = stacked.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select(
        "column_name",
        "value",
        "rows",
        poly31("value").alias("hash32"),
        fnv1a64("value").alias("hash64"),
    ).select("*", scaled(F.col("hash32")).alias("enc32"), scaled(F.col("hash64")).alias("enc64"))


def feature_code_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode hashed features: distinct raw values with 32- and 64-bit codes and row counts."""
    return code_book(read_table(spark, data_dir, GENERAL))


def collisions(general: DataFrame) -> DataFrame:
    """Physician ids whose 32-bit hashes have equal absolute value."""
    ids = general.select(PHYSICIAN_ID).filter(F.col(PHYSICIAN_ID).isNotNull()).distinct()
    hashed = ids.select(PHYSICIAN_ID, F.abs(poly31(PHYSICIAN_ID).cast("long")).alias("abs_hash"))
    return (
        hashed.groupBy("abs_hash")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list(PHYSICIAN_ID)).cast("array<string>").alias("ids"))
        .filter(F.col("n_ids") > 1)
    )


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physician ids that the 32-bit hashed feature merges."""
    return collisions(read_table(spark, data_dir, GENERAL))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-NULL count of every column of the clean feature table, in one pass."""
    from paylens.operators.profile import column_types_and_counts

    return column_types_and_counts(payment_features(read_table(spark, data_dir, GENERAL)))


# Hashed features encode NULL text as 0, so they are present on every row.
COLUMN_INFO_SQL = """
SELECT 'record_id' AS column_name, 'string' AS data_type, COUNT(record_id) AS non_null FROM general_payments
UNION ALL SELECT 'arzt', 'double', COUNT(*) FROM general_payments
UNION ALL SELECT 'fachgebiet', 'double', COUNT(*) FROM general_payments
UNION ALL SELECT 'krankenhaus_oder_arzt', 'double', COUNT(*) FROM general_payments
UNION ALL SELECT 'medikament', 'double', COUNT(*) FROM general_payments
UNION ALL SELECT 'strittig', 'int', COUNT(*) FROM general_payments
UNION ALL SELECT 'bundesland', 'double', COUNT(*) FROM general_payments
UNION ALL SELECT 'leistungsempfaenger_plz', 'double', COUNT(*) FROM general_payments
UNION ALL SELECT 'auszahlung_monat', 'double', COUNT(*) FROM general_payments
UNION ALL SELECT 'auszahlung_euro', 'int', COUNT(total_amount_of_payment_usdollars) FROM general_payments
"""


def complete_rows_of(general: DataFrame) -> DataFrame:
    """Payments whose features are all present: hashed features are never NULL, so an amount suffices."""
    return general.filter(F.col(AMOUNT).isNotNull()).select(
        "record_id", dispute_label().alias(LABEL), whole_dollars(AMOUNT).alias("auszahlung_euro")
    )


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The general payment rows the dispute model fits on."""
    return complete_rows_of(read_table(spark, data_dir, GENERAL))


COMPLETE_FEATURE_ROWS_SQL = """
SELECT record_id,
       CASE WHEN dispute_status_for_publication = 'No' THEN 0 ELSE 1 END AS strittig,
       CAST(trunc(total_amount_of_payment_usdollars) AS INTEGER) AS auszahlung_euro
FROM general_payments
WHERE total_amount_of_payment_usdollars IS NOT NULL
"""
