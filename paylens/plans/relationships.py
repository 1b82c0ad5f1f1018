"""Payment relationships: how concentrated payers are, how physicians' payments move, where
disputes cluster.

* ``payer_concentration``: per paying manufacturer, the share of its general payment amount that
  goes to its ten best-paid physicians. A large payer can pay most physicians in the table, so
  the top ten per payer are found in two stages: per ``(payer, physician hash bucket)`` first, then
  among those few candidates per payer. Each stage is a window over a bounded number of rows per
  task, and the result is exact because every payer's top ten are among its buckets' top tens.
* ``physician_monthly_trend``: per physician and calendar month, payments and amount with the
  change from the physician's previous month with payments. The window runs over one
  physician's months, at most a few dozen rows.
* ``dispute_rate_by_nature``: disputed share per nature and form of payment with a 95% Wilson
  score interval, so small groups are not over-read.
* ``late_record_summary``: payments whose valid payment date falls outside their program year,
  per payer and publication date, to size late reporting.
* ``recipient_state_drift``: physicians whose recipient state differs between their general,
  research and ownership records (text as stored), with the states seen.
* ``ownership_value_change``: per physician and payer, invested amount against the current value
  of the interests, and their ratio.
* ``payer_nature_mix``: per payer, each nature of payment's share of the payer's general amount;
  the share divides by a per-payer total over at most a few dozen natures.
* ``teaching_hospital_totals``: general and research payments per teaching hospital and payer,
  the hospital counterpart of the physician reports, in one aggregation over both tables.
* ``research_study_totals``: research payments per study and principal investigator (the five
  investigator columns turned into rows), beside the investigator's own general payments,
  joined as one pre-aggregated row per physician.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.columns import dispute_label, payment_date, payment_month
from paylens.layouts import AMOUNT, GENERAL, INVESTED, OWNERSHIP, PHYSICIAN_ID, RESEARCH
from paylens.sources.tables import read_table

PAYER = "manufacturer_or_gpo_making_payment_id"
TOP = 10
BUCKETS = 64
Z95 = 1.959963984540054


def top_per_group(df: DataFrame, group: str, member: str, value: str, k: int, buckets: int = BUCKETS) -> DataFrame:
    """The ``k`` members with the largest ``value`` per group (ties by member), skew-safe.

    ``df`` holds one row per (group, member). Stage one ranks within (group, hash bucket of the
    member); stage two ranks the at most ``k * buckets`` survivors per group.
    """
    order = [F.col(value).desc(), F.col(member).asc()]
    bucket = F.pmod(F.xxhash64(member), F.lit(buckets))
    first = Window.partitionBy(group, "_bucket").orderBy(*order)
    survivors = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .filter(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    second = Window.partitionBy(group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(second)).filter(F.col("rank") <= k)


def payer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payer: total amount, physicians paid, and the amount and share of its top ten physicians.

    The payer-physician sums are ranked in two stages as in ``top_per_group``; the first stage
    also yields each (payer, bucket) total and count, which the bucket's first-ranked row carries
    into the per-payer totals, so the sums are computed once.
    """
    general = read_table(spark, data_dir, GENERAL)
    paid = general.filter(F.col(AMOUNT).isNotNull() & F.col(PHYSICIAN_ID).isNotNull() & (F.col(PHYSICIAN_ID) != ""))
    per_pair = paid.groupBy(PAYER, PHYSICIAN_ID).agg(F.sum(AMOUNT).alias("amount"))
    order = [F.col("amount").desc(), F.col(PHYSICIAN_ID).asc()]
    bucket = Window.partitionBy(PAYER, "_bucket")
    survivors = (
        per_pair.withColumn("_bucket", F.pmod(F.xxhash64(PHYSICIAN_ID), F.lit(BUCKETS)))
        .select(
            "*",
            F.row_number().over(bucket.orderBy(*order)).alias("_r"),
            F.sum("amount").over(bucket).alias("_bucket_amount"),
            F.count(F.lit(1)).over(bucket).alias("_bucket_physicians"),
        )
        .filter(F.col("_r") <= TOP)
    )
    ranked = survivors.withColumn("_rank", F.row_number().over(Window.partitionBy(PAYER).orderBy(*order)))
    first = F.col("_r") == 1
    totals = ranked.groupBy(PAYER).agg(
        F.sum(F.when(first, F.col("_bucket_amount"))).cast("decimal(38,2)").alias("total_amount"),
        F.sum(F.when(first, F.col("_bucket_physicians"))).cast("long").alias("physicians"),
        F.sum(F.when(F.col("_rank") <= TOP, F.col("amount"))).cast("decimal(38,2)").alias("top10_amount"),
    )
    return totals.select(
        PAYER,
        "total_amount",
        "physicians",
        "top10_amount",
        F.when(
            F.col("total_amount") != 0, F.col("top10_amount").cast("double") / F.col("total_amount").cast("double")
        ).alias("top10_share"),
    )


PAYER_CONCENTRATION_SQL = """
WITH p AS (
  SELECT manufacturer_or_gpo_making_payment_id AS payer, physician_profile_id AS pid,
         SUM(total_amount_of_payment_usdollars) AS amount
  FROM general_payments
  WHERE total_amount_of_payment_usdollars IS NOT NULL AND physician_profile_id IS NOT NULL
    AND physician_profile_id <> ''
  GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY payer ORDER BY amount DESC, pid) AS rk FROM p)
SELECT payer AS manufacturer_or_gpo_making_payment_id,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total_amount, COUNT(*) AS physicians,
       CAST(SUM(amount) FILTER (WHERE rk <= 10) AS DECIMAL(38,2)) AS top10_amount,
       CASE WHEN SUM(amount) <> 0
            THEN CAST(CAST(SUM(amount) FILTER (WHERE rk <= 10) AS DECIMAL(38,2)) AS DOUBLE)
                 / CAST(CAST(SUM(amount) AS DECIMAL(38,2)) AS DOUBLE) END AS top10_share
FROM r GROUP BY payer
"""


def physician_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per physician and month of a valid payment date: payments, amount and change from the
    physician's previous month with payments."""
    general = read_table(spark, data_dir, GENERAL)
    monthly = (
        general.filter(F.col(PHYSICIAN_ID).isNotNull() & (F.col(PHYSICIAN_ID) != ""))
        .withColumn("month", payment_month())
        .filter(F.col("month").isNotNull())
        .groupBy(PHYSICIAN_ID, "month")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum(AMOUNT).cast("decimal(38,2)").alias("amount"))
    )
    prev = Window.partitionBy(PHYSICIAN_ID).orderBy("month")
    return monthly.select(
        PHYSICIAN_ID,
        "month",
        "payments",
        "amount",
        F.lag("month").over(prev).alias("previous_month"),
        (F.col("amount") - F.lag("amount").over(prev)).cast("decimal(38,2)").alias("change"),
    )


PHYSICIAN_MONTHLY_TREND_SQL = """
WITH m AS (
  SELECT physician_profile_id,
         strftime(try_strptime(CASE WHEN regexp_full_match(date_of_payment, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                    THEN date_of_payment END, '%m/%d/%Y'), '%Y-%m') AS month,
         total_amount_of_payment_usdollars AS a
  FROM general_payments WHERE physician_profile_id IS NOT NULL AND physician_profile_id <> ''),
g AS (SELECT physician_profile_id, month, COUNT(*) AS payments, CAST(SUM(a) AS DECIMAL(38,2)) AS amount
      FROM m WHERE month IS NOT NULL GROUP BY 1, 2)
SELECT physician_profile_id, month, payments, amount,
       LAG(month) OVER w AS previous_month,
       CAST(amount - LAG(amount) OVER w AS DECIMAL(38,2)) AS change
FROM g WINDOW w AS (PARTITION BY physician_profile_id ORDER BY month)
"""


def dispute_rate_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disputed share per nature and form of payment, with a 95% Wilson score interval.

    A record that was delivered several times is one payment, disputed if any copy is. Rows without
    a record id count each by itself.
    """
    keys = ["nature_of_payment_or_transfer_of_value", "form_of_payment_or_transfer_of_value"]
    disputed, known = dispute_label() == 1, F.col("record_id").isNotNull()
    copies = F.count(F.lit(1)).alias("rows"), F.count_if(disputed).alias("disputed")
    records = read_table(spark, data_dir, GENERAL).groupBy(*keys, "record_id").agg(*copies)
    groups = records.groupBy(*keys).agg(
        F.sum(F.when(known, 1).otherwise(F.col("rows"))).alias("payments"),
        F.sum(F.when(known, F.least("disputed", F.lit(1))).otherwise(F.col("disputed"))).alias("disputed"),
    )
    n, p, z = F.col("payments"), F.col("disputed") / F.col("payments"), F.lit(Z95)
    centre = (p + z * z / (2 * n)) / (1 + z * z / n)
    half = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)
    return groups.select(
        "nature_of_payment_or_transfer_of_value",
        "form_of_payment_or_transfer_of_value",
        "payments",
        "disputed",
        p.alias("dispute_rate"),
        (centre - half).alias("rate_low"),
        (centre + half).alias("rate_high"),
    )


DISPUTE_RATE_BY_NATURE_SQL = f"""
WITH g AS (
  SELECT nature_of_payment_or_transfer_of_value, form_of_payment_or_transfer_of_value,
         COUNT(DISTINCT record_id) + COUNT(*) FILTER (WHERE record_id IS NULL) AS payments,
         COUNT(DISTINCT record_id) FILTER (WHERE dispute_status_for_publication IS DISTINCT FROM 'No')
           + COUNT(*) FILTER (WHERE record_id IS NULL AND dispute_status_for_publication IS DISTINCT FROM 'No') AS disputed
  FROM general_payments GROUP BY 1, 2),
q AS (SELECT *, disputed / payments AS p, {Z95} AS z FROM g)
SELECT nature_of_payment_or_transfer_of_value, form_of_payment_or_transfer_of_value, payments, disputed,
       p AS dispute_rate,
       (p + z * z / (2 * payments)) / (1 + z * z / payments)
         - z * sqrt(p * (1 - p) / payments + z * z / (4 * payments * payments)) / (1 + z * z / payments) AS rate_low,
       (p + z * z / (2 * payments)) / (1 + z * z / payments)
         + z * sqrt(p * (1 - p) / payments + z * z / (4 * payments * payments)) / (1 + z * z / payments) AS rate_high
FROM q
"""


def late_record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments dated outside their program year, per payer and publication date."""
    general = read_table(spark, data_dir, GENERAL)
    date = payment_date()
    late = general.filter(date.isNotNull() & (F.year(date).cast("string") != F.col("program_year")))
    return late.groupBy(PAYER, "payment_publication_date").agg(
        F.count(F.lit(1)).alias("late_payments"),
        F.sum(AMOUNT).cast("decimal(38,2)").alias("late_amount"),
        F.min(date).alias("earliest_date"),
        F.max(date).alias("latest_date"),
    )


LATE_RECORD_SUMMARY_SQL = """
WITH d AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(date_of_payment, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN try_strptime(date_of_payment, '%m/%d/%Y') END AS DATE) AS dt
  FROM general_payments)
SELECT manufacturer_or_gpo_making_payment_id, payment_publication_date, COUNT(*) AS late_payments,
       CAST(SUM(total_amount_of_payment_usdollars) AS DECIMAL(38,2)) AS late_amount,
       MIN(dt) AS earliest_date, MAX(dt) AS latest_date
FROM d WHERE dt IS NOT NULL AND CAST(year(dt) AS VARCHAR) <> program_year
GROUP BY 1, 2
"""


def recipient_state_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physicians whose set of recipient states differs between the tables that list them.

    The (table, physician, state) rows are de-duplicated with partial aggregation first, so each
    physician's lists hold its distinct states (a few at most), never its rows.
    """
    def pairs(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        return df.select(F.lit(name).alias("table"), PHYSICIAN_ID, "recipient_state").filter(
            F.col(PHYSICIAN_ID).isNotNull() & (F.col(PHYSICIAN_ID) != "") & F.col("recipient_state").isNotNull()
        )

    seen = pairs(GENERAL).unionByName(pairs(RESEARCH)).unionByName(pairs(OWNERSHIP)).distinct()
    return (
        seen.groupBy(PHYSICIAN_ID, "table")
        .agg(F.array_sort(F.collect_list("recipient_state")).alias("listed"))
        .groupBy(PHYSICIAN_ID)
        .agg(F.collect_set("listed").alias("sets"))
        .filter(F.size("sets") > 1)
        .withColumn("state_values", F.array_sort(F.array_distinct(F.flatten("sets"))))
        .select(PHYSICIAN_ID, F.size("state_values").cast("long").alias("states"), "state_values")
    )


RECIPIENT_STATE_DRIFT_SQL = """
WITH p AS (
  SELECT 1 AS t, physician_profile_id, recipient_state FROM general_payments
  UNION SELECT 2, physician_profile_id, recipient_state FROM research_payments
  UNION SELECT 3, physician_profile_id, recipient_state FROM ownership_interests),
s AS (
  SELECT t, physician_profile_id, list_sort(list(recipient_state)) AS listed
  FROM p WHERE physician_profile_id IS NOT NULL AND physician_profile_id <> '' AND recipient_state IS NOT NULL
  GROUP BY 1, 2)
SELECT physician_profile_id, CAST(len(list_distinct(flatten(list(listed)))) AS BIGINT) AS states,
       list_sort(list_distinct(flatten(list(listed)))) AS state_values
FROM s GROUP BY 1 HAVING COUNT(DISTINCT listed) > 1
"""


INVESTIGATOR_IDS = [f"principal_investigator_{n}_profile_id" for n in range(1, 6)]


def research_study_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and principal investigator: research payments and amount, and the investigator's
    general payments and amount. A research record delivered more than once counts once; general
    payments count as often as they are stored."""
    research = read_table(spark, data_dir, RESEARCH).select("record_id", "name_of_study", AMOUNT, *INVESTIGATOR_IDS)
    listed = research.dropDuplicates(["record_id"]).select(
        "name_of_study",
        F.col(AMOUNT).alias("amount"),
        F.explode(F.array_distinct(F.array(*[F.col(c) for c in INVESTIGATOR_IDS]))).alias("investigator"),
    ).filter(F.col("investigator").isNotNull() & (F.col("investigator") != ""))
    per_study = listed.groupBy("name_of_study", "investigator").agg(
        F.count(F.lit(1)).alias("research_payments"), F.sum("amount").cast("decimal(38,2)").alias("research_amount")
    )
    general = (
        read_table(spark, data_dir, GENERAL)
        .filter(F.col(PHYSICIAN_ID).isNotNull())
        .groupBy(F.col(PHYSICIAN_ID).alias("investigator"))
        .agg(F.count(F.lit(1)).alias("general_payments"), F.sum(AMOUNT).cast("decimal(38,2)").alias("general_amount"))
    )
    return per_study.join(general, "investigator", "left").select(
        "name_of_study",
        "investigator",
        "research_payments",
        "research_amount",
        F.coalesce(F.col("general_payments"), F.lit(0)).cast("long").alias("general_payments"),
        "general_amount",
    )


RESEARCH_STUDY_TOTALS_SQL = """
WITH listed AS (
  SELECT DISTINCT r.rid, name_of_study, total_amount_of_payment_usdollars AS amount, inv AS investigator
  FROM (SELECT DISTINCT ON (record_id) record_id AS rid, * FROM research_payments) r,
       unnest([principal_investigator_1_profile_id, principal_investigator_2_profile_id,
               principal_investigator_3_profile_id, principal_investigator_4_profile_id,
               principal_investigator_5_profile_id]) AS t(inv)
  WHERE inv IS NOT NULL AND inv <> ''),
s AS (SELECT name_of_study, investigator, COUNT(*) AS research_payments,
             CAST(SUM(amount) AS DECIMAL(38,2)) AS research_amount
      FROM listed GROUP BY 1, 2),
g AS (SELECT physician_profile_id AS investigator, COUNT(*) AS general_payments,
             CAST(SUM(total_amount_of_payment_usdollars) AS DECIMAL(38,2)) AS general_amount
      FROM general_payments WHERE physician_profile_id IS NOT NULL GROUP BY 1)
SELECT s.name_of_study, s.investigator, s.research_payments, s.research_amount,
       COALESCE(g.general_payments, 0) AS general_payments, g.general_amount
FROM s LEFT JOIN g ON s.investigator = g.investigator
"""


def ownership_value_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per physician and payer: interests, amount invested, value of the interests and their ratio.

    The ratio is taken over the interests that state both amounts. Repeated records count each time.
    """
    ownership = read_table(spark, data_dir, OWNERSHIP)
    per_pair = ownership.groupBy(PHYSICIAN_ID, PAYER).agg(
        F.count(F.lit(1)).alias("interests"),
        F.sum(INVESTED).cast("decimal(38,3)").alias("invested"),
        F.sum("value_of_interest").cast("decimal(38,3)").alias("value"),
        F.sum(F.when(F.col("value_of_interest").isNotNull(), F.col(INVESTED))).cast("double").alias("_invested"),
        F.sum(F.when(F.col(INVESTED).isNotNull(), F.col("value_of_interest"))).cast("double").alias("_value"),
    )
    ratio = F.when(F.col("_invested") != 0, F.col("_value") / F.col("_invested"))
    return per_pair.withColumn("value_to_invested", ratio).drop("_invested", "_value")


OWNERSHIP_VALUE_CHANGE_SQL = """
SELECT physician_profile_id, manufacturer_or_gpo_making_payment_id, COUNT(*) AS interests,
       CAST(SUM(total_amount_invested_usdollars) AS DECIMAL(38,3)) AS invested,
       CAST(SUM(value_of_interest) AS DECIMAL(38,3)) AS value,
       CAST(SUM(value_of_interest) FILTER (total_amount_invested_usdollars IS NOT NULL) AS DOUBLE)
         / NULLIF(CAST(SUM(total_amount_invested_usdollars) FILTER (value_of_interest IS NOT NULL) AS DOUBLE), 0)
         AS value_to_invested
FROM ownership_interests GROUP BY 1, 2
"""


def payer_nature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payer and nature of payment: payments, amount and share of the payer's amount."""
    general = read_table(spark, data_dir, GENERAL)
    per_nature = general.groupBy(PAYER, "nature_of_payment_or_transfer_of_value").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(AMOUNT).cast("decimal(38,2)").alias("amount")
    )
    payer_total = F.sum("amount").over(Window.partitionBy(PAYER))
    return per_nature.select(
        "*",
        F.when(payer_total != 0, F.col("amount").cast("double") / payer_total.cast("double")).alias("share"),
    )


PAYER_NATURE_MIX_SQL = """
WITH n AS (
  SELECT manufacturer_or_gpo_making_payment_id, nature_of_payment_or_transfer_of_value, COUNT(*) AS payments,
         CAST(SUM(total_amount_of_payment_usdollars) AS DECIMAL(38,2)) AS amount
  FROM general_payments GROUP BY 1, 2)
SELECT *, CASE WHEN SUM(amount) OVER w <> 0 THEN CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER w AS DOUBLE) END AS share
FROM n WINDOW w AS (PARTITION BY manufacturer_or_gpo_making_payment_id)
"""


def teaching_hospital_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per teaching hospital (CCN) and payer: general and research payments and amounts."""

    def rows(name: str, general: bool) -> DataFrame:
        df = read_table(spark, data_dir, name)
        amount = F.col(AMOUNT)
        none = F.lit(None).cast("decimal(10,2)")
        return df.filter(F.col("teaching_hospital_ccn").isNotNull()).select(
            "teaching_hospital_ccn",
            PAYER,
            F.lit(1 if general else 0).alias("g_n"),
            (amount if general else none).alias("g_s"),
            F.lit(0 if general else 1).alias("r_n"),
            (none if general else amount).alias("r_s"),
        )

    both = rows(GENERAL, True).unionByName(rows(RESEARCH, False))
    return both.groupBy("teaching_hospital_ccn", PAYER).agg(
        F.sum("g_n").cast("long").alias("general_payments"),
        F.sum("g_s").cast("decimal(38,2)").alias("general_amount"),
        F.sum("r_n").cast("long").alias("research_payments"),
        F.sum("r_s").cast("decimal(38,2)").alias("research_amount"),
    )


TEACHING_HOSPITAL_TOTALS_SQL = """
WITH b AS (
  SELECT teaching_hospital_ccn, manufacturer_or_gpo_making_payment_id, 1 AS g_n,
         total_amount_of_payment_usdollars AS g_s, 0 AS r_n, CAST(NULL AS DECIMAL(10,2)) AS r_s
  FROM general_payments WHERE teaching_hospital_ccn IS NOT NULL
  UNION ALL
  SELECT teaching_hospital_ccn, manufacturer_or_gpo_making_payment_id, 0, CAST(NULL AS DECIMAL(10,2)), 1,
         total_amount_of_payment_usdollars
  FROM research_payments WHERE teaching_hospital_ccn IS NOT NULL)
SELECT teaching_hospital_ccn, manufacturer_or_gpo_making_payment_id,
       SUM(g_n) AS general_payments, CAST(SUM(g_s) AS DECIMAL(38,2)) AS general_amount,
       SUM(r_n) AS research_payments, CAST(SUM(r_s) AS DECIMAL(38,2)) AS research_amount
FROM b GROUP BY 1, 2
"""
