"""Physician rankings over general payments, research payments and ownership interests.

The classic reports join the three tables on the physician id and sum amounts per physician. A
physician id names a person, not a row, so those joins are many-to-many: each general payment is
counted once per joined research row and ownership row. The reports keep that counting, because
their published figures are defined by it, but never form the joined rows:

* ``physician_exposure`` aggregates each table per id first (sums and row counts) and joins the
  one-row-per-id aggregates; the joined sums are products of those figures.
* ``research_exceeds_general`` needs, for each general amount, the number of research payments of
  the same physician above it (and the reverse). Both tables' amounts are shuffled once by
  ``(id, amount range)``, collapsed to counts per ``(id, amount)`` and turned into running totals
  over amounts; the ranges cut at global amount quantiles keep a physician with a large share of
  all payments from landing in one task.

Both are exact and need no pair enumeration. Partial aggregation runs before every shuffle, so a
physician with a tenth of all rows costs one pre-aggregated row per task. ``physician_payment_totals``
gives the true, once-counted totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.columns import whole_dollars
from paylens.functions.hashing import encode32
from paylens.layouts import AMOUNT, GENERAL, INVESTED, OWNERSHIP, PHYSICIAN_ID, RESEARCH
from paylens.operators.relational import top_k
from paylens.operators.running import running_totals
from paylens.sources.tables import read_table

TOP = 50
MONEY = "decimal(38,2)"
INVEST = "decimal(38,3)"


def rank_physicians(general: DataFrame, k: int = TOP) -> DataFrame:
    """Sum and count of non-NULL general amounts per id (blank and NULL ids are groups), top k."""
    per_id = (
        general.filter(F.col(AMOUNT).isNotNull())
        .groupBy(PHYSICIAN_ID)
        .agg(F.sum(AMOUNT).cast(MONEY).alias("genpayments"), F.count(F.lit(1)).alias("n_payments"))
    )
    return top_k(per_id, [F.col("genpayments").desc(), F.col(PHYSICIAN_ID).asc_nulls_last()], k)


def top_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 physicians by the sum of their non-NULL general payment amounts, with counts."""
    return rank_physicians(read_table(spark, data_dir, GENERAL))


TOP_PHYSICIANS_SQL = """
SELECT physician_profile_id,
       CAST(SUM(total_amount_of_payment_usdollars) AS DECIMAL(38,2)) AS genpayments,
       COUNT(*) AS n_payments
FROM general_payments
WHERE total_amount_of_payment_usdollars IS NOT NULL
GROUP BY physician_profile_id
ORDER BY genpayments DESC, physician_profile_id ASC NULLS LAST
LIMIT 50
"""


def _ownership_per_id(ownership: DataFrame) -> DataFrame:
    return ownership.filter(F.col(PHYSICIAN_ID).isNotNull()).groupBy(PHYSICIAN_ID).agg(
        F.count(F.lit(1)).alias("no"), F.sum(INVESTED).alias("O")
    )


def exposure(
    general: DataFrame, research: DataFrame, ownership: DataFrame, k: int = TOP, fanout: bool = True
) -> DataFrame:
    """The three-way left-join totals per physician, from per-id aggregates, top k.

    For an id with general sum G over ng rows, research sum R over nr rows and invested sum O
    over no rows (a missing count taken as 1), the joined sums are G*nr*no, R*ng*no and O*ng*nr.
    With ``fanout=False`` the true totals G, R and O are returned instead.
    """
    g = (
        general.filter(F.col(AMOUNT).isNotNull() & F.col(PHYSICIAN_ID).isNotNull() & (F.col(PHYSICIAN_ID) != ""))
        .groupBy(PHYSICIAN_ID)
        .agg(F.sum(AMOUNT).alias("G"), F.count(F.lit(1)).alias("ng"))
    )
    r = research.filter(F.col(PHYSICIAN_ID).isNotNull()).groupBy(PHYSICIAN_ID).agg(
        F.count(F.lit(1)).alias("nr"), F.sum(AMOUNT).alias("R")
    )
    o = _ownership_per_id(ownership)
    mr = F.greatest(F.coalesce(F.col("nr"), F.lit(0)), F.lit(1))
    mo = F.greatest(F.coalesce(F.col("no"), F.lit(0)), F.lit(1))
    if not fanout:
        mr = mo = F.lit(1)
        g = g.withColumn("ng", F.lit(1))
    joined = g.join(r, PHYSICIAN_ID, "left").join(o, PHYSICIAN_ID, "left")
    out = joined.select(
        PHYSICIAN_ID,
        (F.col("G") * mr * mo).cast(MONEY).alias("genpayments"),
        (F.col("R") * F.col("ng") * mo).cast(MONEY).alias("researchpayments"),
        (F.col("O") * F.col("ng") * mr).cast(INVEST).alias("ownerinvest"),
    )
    return top_k(out, [F.col("genpayments").desc(), F.col(PHYSICIAN_ID).asc()], k)


def physician_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 physicians by general payments, with research and ownership sums as the joined query counts them."""
    return exposure(
        read_table(spark, data_dir, GENERAL),
        read_table(spark, data_dir, RESEARCH),
        read_table(spark, data_dir, OWNERSHIP),
    )


PHYSICIAN_EXPOSURE_SQL = """
SELECT g.physician_profile_id,
       CAST(SUM(g.total_amount_of_payment_usdollars) AS DECIMAL(38,2)) AS genpayments,
       CAST(SUM(r.total_amount_of_payment_usdollars) AS DECIMAL(38,2)) AS researchpayments,
       CAST(SUM(o.total_amount_invested_usdollars) AS DECIMAL(38,3)) AS ownerinvest
FROM general_payments g
LEFT JOIN ownership_interests o ON g.physician_profile_id = o.physician_profile_id
LEFT JOIN research_payments r ON g.physician_profile_id = r.physician_profile_id
WHERE g.total_amount_of_payment_usdollars IS NOT NULL AND g.physician_profile_id <> ''
GROUP BY g.physician_profile_id
ORDER BY genpayments DESC, g.physician_profile_id
LIMIT 50
"""


def exceeds(general: DataFrame, research: DataFrame, ownership: DataFrame, k: int = TOP) -> DataFrame:
    """Sums over (general, research) pairs of one physician where research pays more, top k.

    Per id and amount a, with ng(a) general and nr(a) research rows: above(a) counts research rows
    with a larger amount and below(a) general rows with a smaller one. Then pairs = sum ng*above,
    the general side sums a*ng*above and the research side a*nr*below.
    """
    g = general.filter(F.col(PHYSICIAN_ID).isNotNull() & F.col(AMOUNT).isNotNull()).select(
        PHYSICIAN_ID, F.col(AMOUNT).alias("amount"), F.lit(1).alias("ng"), F.lit(0).alias("nr")
    )
    r = research.filter(F.col(PHYSICIAN_ID).isNotNull() & F.col(AMOUNT).isNotNull()).select(
        PHYSICIAN_ID, F.col(AMOUNT).alias("amount"), F.lit(0).alias("ng"), F.lit(1).alias("nr")
    )
    rows = g.unionByName(r).select(PHYSICIAN_ID, "amount", F.col("ng").cast("long"), F.col("nr").cast("long"))
    ranked = running_totals(rows, [PHYSICIAN_ID], "amount", ["ng", "nr"], sample_from=rows, combine=True)
    above = F.col("total_nr") - F.col("before_nr") - F.col("nr")
    below = F.col("before_ng")
    per_id = (
        ranked.select(
            PHYSICIAN_ID,
            (F.col("ng").cast("decimal(19,0)") * above.cast("decimal(19,0)")).alias("pairs"),
            (F.col("amount") * F.col("ng") * above).alias("gen"),
            (F.col("amount") * F.col("nr") * below).alias("res"),
        )
        .groupBy(PHYSICIAN_ID)
        .agg(F.sum("pairs").alias("pairs"), F.sum("gen").alias("gen"), F.sum("res").alias("res"))
        .filter(F.col("pairs") > 0)
    )
    o = _ownership_per_id(ownership)
    mo = F.greatest(F.coalesce(F.col("no"), F.lit(0)), F.lit(1))
    out = per_id.join(o, PHYSICIAN_ID, "left").select(
        PHYSICIAN_ID,
        (F.col("gen") * mo).cast(MONEY).alias("genpayments"),
        (F.col("res") * mo).cast(MONEY).alias("researchpayments"),
        (F.col("O") * F.col("pairs")).cast(INVEST).alias("ownerinvest"),
    )
    return top_k(out, [F.col("genpayments").desc(), F.col(PHYSICIAN_ID).asc()], k)


def research_exceeds_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 physicians over pairs where a research payment exceeds a general payment."""
    return exceeds(
        read_table(spark, data_dir, GENERAL),
        read_table(spark, data_dir, RESEARCH),
        read_table(spark, data_dir, OWNERSHIP),
    )


RESEARCH_EXCEEDS_GENERAL_SQL = """
SELECT g.physician_profile_id,
       CAST(SUM(g.total_amount_of_payment_usdollars) AS DECIMAL(38,2)) AS genpayments,
       CAST(SUM(r.total_amount_of_payment_usdollars) AS DECIMAL(38,2)) AS researchpayments,
       CAST(SUM(o.total_amount_invested_usdollars) AS DECIMAL(38,3)) AS ownerinvest
FROM general_payments g
LEFT JOIN ownership_interests o ON g.physician_profile_id = o.physician_profile_id
LEFT JOIN research_payments r ON g.physician_profile_id = r.physician_profile_id
WHERE g.total_amount_of_payment_usdollars IS NOT NULL
  AND r.total_amount_of_payment_usdollars > g.total_amount_of_payment_usdollars
GROUP BY g.physician_profile_id
ORDER BY genpayments DESC, g.physician_profile_id
LIMIT 50
"""


def rank_encoded_physicians(general: DataFrame, k: int = TOP) -> DataFrame:
    """Top k hashed physicians by the sum of whole-dollar amounts; equal hashes merge.

    Amounts are summed per raw id before hashing, so the hash runs once per distinct id rather
    than once per payment.
    """
    per_id = general.groupBy(PHYSICIAN_ID).agg(F.sum(whole_dollars(AMOUNT)).alias("num"))
    per_code = per_id.withColumn("arzt", encode32(PHYSICIAN_ID)).groupBy("arzt").agg(
        F.sum("num").cast("long").alias("num")
    )
    return top_k(per_code, [F.col("num").desc_nulls_last(), F.col("arzt").asc()], k)


def top_encoded_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 hashed physicians by the sum of truncated payment amounts."""
    return rank_encoded_physicians(read_table(spark, data_dir, GENERAL))


def payment_totals(general: DataFrame, research: DataFrame, ownership: DataFrame) -> DataFrame:
    """Once-counted rows and sums of all three tables per physician id, in one aggregation.

    The three tables are projected to a common shape and unioned, so a single shuffle on the id
    replaces three aggregations and two outer joins.
    """
    zero, none_money, none_invest = F.lit(0), F.lit(None).cast("decimal(10,2)"), F.lit(None).cast("decimal(18,3)")

    def shape(df: DataFrame, kind: str, amount_col: str) -> DataFrame:
        one = F.lit(1)
        amount = F.col(amount_col)
        return df.select(
            PHYSICIAN_ID,
            (one if kind == "g" else zero).alias("g_n"),
            (amount if kind == "g" else none_money).alias("g_s"),
            (one if kind == "r" else zero).alias("r_n"),
            (amount if kind == "r" else none_money).alias("r_s"),
            (one if kind == "o" else zero).alias("o_n"),
            (amount if kind == "o" else none_invest).alias("o_s"),
        )

    rows = (
        shape(general, "g", AMOUNT)
        .unionByName(shape(research, "r", AMOUNT))
        .unionByName(shape(ownership, "o", INVESTED))
        .filter(F.col(PHYSICIAN_ID).isNotNull() & (F.col(PHYSICIAN_ID) != ""))
    )
    return rows.groupBy(PHYSICIAN_ID).agg(
        F.sum("g_n").cast("long").alias("general_rows"),
        F.sum("g_s").cast(MONEY).alias("general_total"),
        F.sum("r_n").cast("long").alias("research_rows"),
        F.sum("r_s").cast(MONEY).alias("research_total"),
        F.sum("o_n").cast("long").alias("ownership_rows"),
        F.sum("o_s").cast(INVEST).alias("invested_total"),
    )


def physician_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """True per-physician totals and counts across general, research and ownership tables."""
    return payment_totals(
        read_table(spark, data_dir, GENERAL),
        read_table(spark, data_dir, RESEARCH),
        read_table(spark, data_dir, OWNERSHIP),
    )


PHYSICIAN_PAYMENT_TOTALS_SQL = """
WITH ids AS (
  SELECT physician_profile_id AS id FROM general_payments
  UNION SELECT physician_profile_id FROM research_payments
  UNION SELECT physician_profile_id FROM ownership_interests),
g AS (SELECT physician_profile_id AS id, COUNT(*) AS n, SUM(total_amount_of_payment_usdollars) AS s
      FROM general_payments GROUP BY 1),
r AS (SELECT physician_profile_id AS id, COUNT(*) AS n, SUM(total_amount_of_payment_usdollars) AS s
      FROM research_payments GROUP BY 1),
o AS (SELECT physician_profile_id AS id, COUNT(*) AS n, SUM(total_amount_invested_usdollars) AS s
      FROM ownership_interests GROUP BY 1)
SELECT ids.id AS physician_profile_id,
       COALESCE(g.n, 0) AS general_rows, CAST(g.s AS DECIMAL(38,2)) AS general_total,
       COALESCE(r.n, 0) AS research_rows, CAST(r.s AS DECIMAL(38,2)) AS research_total,
       COALESCE(o.n, 0) AS ownership_rows, CAST(o.s AS DECIMAL(38,3)) AS invested_total
FROM ids
LEFT JOIN g ON ids.id = g.id
LEFT JOIN r ON ids.id = r.id
LEFT JOIN o ON ids.id = o.id
WHERE ids.id IS NOT NULL AND ids.id <> ''
"""
