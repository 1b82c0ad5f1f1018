"""Payments compared: physicians with their peers, products with each other, payments with interests.

* ``physician_peer_comparison``: what each physician received, beside the others of the specialty. Most
  physicians may share one specialty, or have none, so ranks and medians come from running counts over
  ranges of the total and never from one window over a specialty.
* ``product_payment_totals``: totals of each drug, device or supply over the five that a payment can name.
* ``owner_payments``: payments to physicians from companies in which they hold an interest. Payments of all
  others are dropped before the shuffle, against the pairs of physician and company that hold one.

Repeated rows of a record count once. They are told apart by the few columns that a job reads, so tasks
combine them before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.layouts import AMOUNT, GENERAL, INVESTED, OWNERSHIP, PHYSICIAN_ID, RESEARCH
from paylens.operators.running import running_totals
from paylens.plans.relationships import PAYER
from paylens.sources.tables import read_table

SPECIALTY = "physician_specialty"
PRODUCTS = [f"name_of_drug_or_biological_or_device_or_medical_supply_{i}" for i in range(1, 6)]
WIDE = "decimal(38,2)"


def named(column: str) -> Column:
    """Whether an id or name is given: neither NULL nor empty."""
    return F.coalesce(F.col(column) != "", F.lit(False))


def physician_totals(general: DataFrame) -> DataFrame:
    """``physician_profile_id, physician_specialty, total_amount`` of each physician paid.

    The specialty is the one on most records of the physician, the first in byte order if several are.
    """
    records = general.filter(named(PHYSICIAN_ID)).select("record_id", PHYSICIAN_ID, SPECIALTY, AMOUNT).distinct()
    each = records.groupBy(PHYSICIAN_ID, SPECIALTY).agg(F.count("*").alias("n"), F.sum(AMOUNT).alias("amount"))
    usual = F.min(F.when(F.col(SPECIALTY).isNotNull(), F.struct((-F.col("n")).alias("n"), SPECIALTY)))
    total = F.coalesce(F.sum("amount"), F.lit(0)).cast(WIDE)
    return each.groupBy(PHYSICIAN_ID).agg(usual[SPECIALTY].alias(SPECIALTY), total.alias("total_amount"))


def compare_with_peers(totals: DataFrame) -> DataFrame:
    """Adds ``peers, specialty_rank, specialty_median`` to the totals of physicians.

    Physicians without a specialty are one group. The median comes from the counts at or below each
    total: it is the mean of the totals that hold the middle place, or the middle two.
    """
    group = F.coalesce(F.concat(F.lit("="), SPECIALTY), F.lit(""))
    grouped = totals.withColumn("_group", group)
    counted = running_totals(
        grouped.withColumn("n", F.lit(1)), ["_group"], "total_amount", ["n"], descending=True, combine=True
    )
    below = F.col("total_n") - F.col("before_n") - F.col("n")
    holds = lambda place: F.when((below < place) & (place <= below + F.col("n")), F.col("total_amount").cast("double"))
    lower, upper = (F.floor((F.col("total_n") + i) / 2) for i in (1, 2))
    medians = counted.groupBy("_group").agg(((F.max(holds(lower)) + F.max(holds(upper))) / 2).alias("specialty_median"))
    ranks = counted.select(
        "_group", "total_amount", F.col("total_n").cast("long").alias("peers"), (F.col("before_n") + 1).cast("long").alias("specialty_rank")
    )
    return grouped.join(ranks, ["_group", "total_amount"]).join(medians, "_group").select(
        *totals.columns, "peers", "specialty_rank", "specialty_median"
    )


def physician_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each physician's general payments beside those of the same specialty."""
    return compare_with_peers(physician_totals(read_table(spark, data_dir, GENERAL)))


PHYSICIAN_PEER_COMPARISON_SQL = f"""
WITH records AS (
  SELECT DISTINCT record_id, {PHYSICIAN_ID}, {SPECIALTY}, {AMOUNT} FROM general_payments WHERE {PHYSICIAN_ID} <> ''),
counts AS (SELECT {PHYSICIAN_ID}, {SPECIALTY}, COUNT(*) AS n FROM records WHERE {SPECIALTY} IS NOT NULL GROUP BY ALL),
usual AS (
  SELECT {PHYSICIAN_ID}, {SPECIALTY} FROM counts
  QUALIFY row_number() OVER (PARTITION BY {PHYSICIAN_ID} ORDER BY n DESC, encode({SPECIALTY})) = 1),
totals AS (
  SELECT r.{PHYSICIAN_ID}, u.{SPECIALTY}, CAST(COALESCE(SUM(r.{AMOUNT}), 0) AS DECIMAL(38,2)) AS total_amount
  FROM records r LEFT JOIN usual u ON u.{PHYSICIAN_ID} = r.{PHYSICIAN_ID} GROUP BY ALL)
SELECT *, COUNT(*) OVER same AS peers, rank() OVER (PARTITION BY {SPECIALTY} ORDER BY total_amount DESC) AS specialty_rank,
       median(CAST(total_amount AS DOUBLE)) OVER same AS specialty_median
FROM totals WINDOW same AS (PARTITION BY {SPECIALTY})
"""


def product_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, physicians and amounts of each product; ``sole_amount`` is that of payments naming no other.

    Totals are first taken by product and physician. So a product on most payments is spread over its
    physicians, and these are counted exactly by counting rows.
    """
    general = read_table(spark, data_dir, GENERAL)
    products = F.array_distinct(F.filter(F.array(*PRODUCTS), lambda p: F.coalesce(p != "", F.lit(False))))
    records = general.select("record_id", PHYSICIAN_ID, AMOUNT, F.array_sort(products).alias("products")).distinct()
    sole = F.when(F.size("products") == 1, F.col(AMOUNT))
    rows = records.select(PHYSICIAN_ID, AMOUNT, sole.alias("sole"), F.explode("products").alias("product"))
    each = rows.groupBy("product", PHYSICIAN_ID).agg(
        F.count("*").alias("n"), F.sum(AMOUNT).alias("amount"), F.sum("sole").alias("sole")
    )
    return each.groupBy("product").agg(
        F.sum("n").alias("payments"),
        F.count_if(named(PHYSICIAN_ID)).alias("physicians"),
        F.sum("amount").cast(WIDE).alias("total_amount"),
        F.sum("sole").cast(WIDE).alias("sole_amount"),
    )


PRODUCT_PAYMENT_TOTALS_SQL = f"""
WITH records AS (SELECT DISTINCT record_id, {PHYSICIAN_ID}, {AMOUNT}, {', '.join(PRODUCTS)} FROM general_payments),
named AS (SELECT *, list_distinct(list_filter([{', '.join(PRODUCTS)}], lambda p: p <> '')) AS products FROM records),
each AS (SELECT *, unnest(products) AS product FROM named)
SELECT product, COUNT(*) AS payments, COUNT(DISTINCT NULLIF({PHYSICIAN_ID}, '')) AS physicians,
       CAST(SUM({AMOUNT}) AS DECIMAL(38,2)) AS total_amount,
       CAST(SUM({AMOUNT}) FILTER (WHERE len(products) = 1) AS DECIMAL(38,2)) AS sole_amount
FROM each GROUP BY product
"""


def owner_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interests and payments between each physician and company that have both.

    Each table is added up on its own before the tables meet, so nothing counts more than once.
    """
    pair = [PHYSICIAN_ID, PAYER]
    owned = read_table(spark, data_dir, OWNERSHIP).filter(named(PHYSICIAN_ID))
    owners = owned.select(*pair).distinct()

    def records(table: str, amount: str, *more: str) -> DataFrame:
        rows = owned if table == OWNERSHIP else read_table(spark, data_dir, table).join(owners, pair, "left_semi")
        return rows.select("record_id", *pair, F.col(amount).alias(f"amount_{table}"), *more, F.lit(1).alias(table)).distinct()

    tables = [records(OWNERSHIP, INVESTED), records(GENERAL, AMOUNT, "physician_ownership_indicator"), records(RESEARCH, AMOUNT)]
    rows = tables[0].unionByName(tables[1], allowMissingColumns=True).unionByName(tables[2], allowMissingColumns=True)
    found = rows.groupBy(*pair).agg(
        F.count(OWNERSHIP).alias("interests"),
        F.sum(f"amount_{OWNERSHIP}").cast("decimal(38,3)").alias("invested"),
        F.count(GENERAL).alias("general_payments"),
        F.sum(f"amount_{GENERAL}").cast(WIDE).alias("general_amount"),
        F.count(RESEARCH).alias("research_payments"),
        F.sum(f"amount_{RESEARCH}").cast(WIDE).alias("research_amount"),
        F.count_if(F.col("physician_ownership_indicator") == "Yes").alias("declared"),
    )
    return found.filter((F.col("general_payments") > 0) | (F.col("research_payments") > 0))


def _owner_side(table: str, columns: str) -> str:
    """SQL of one table's figures by physician and company, each record once."""
    read = f"SELECT DISTINCT * FROM {table} WHERE {PHYSICIAN_ID} <> ''"
    return f"(SELECT {PHYSICIAN_ID}, {PAYER}, COUNT(*) AS n, {columns} FROM ({read}) GROUP BY ALL)"


OWNER_PAYMENTS_SQL = f"""
SELECT o.{PHYSICIAN_ID}, o.{PAYER}, o.n AS interests, CAST(o.amount AS DECIMAL(38,3)) AS invested,
       COALESCE(g.n, 0) AS general_payments, CAST(g.amount AS DECIMAL(38,2)) AS general_amount,
       COALESCE(r.n, 0) AS research_payments, CAST(r.amount AS DECIMAL(38,2)) AS research_amount, COALESCE(g.declared, 0) AS declared
FROM {_owner_side(OWNERSHIP, f'SUM({INVESTED}) AS amount')} o
LEFT JOIN {_owner_side(GENERAL, f"SUM({AMOUNT}) AS amount, COUNT(*) FILTER (WHERE physician_ownership_indicator = 'Yes') AS declared")} g
  USING ({PHYSICIAN_ID}, {PAYER})
LEFT JOIN {_owner_side(RESEARCH, f'SUM({AMOUNT}) AS amount')} r USING ({PHYSICIAN_ID}, {PAYER})
WHERE g.n > 0 OR r.n > 0
"""
