"""One entry for every physician that the three payment tables mention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.layouts import GENERAL, OWNERSHIP, PAYMENT_TABLES, RESEARCH
from paylens.operators.key_filter import split_repeated
from paylens.plans.curation import trimmed
from paylens.sources.tables import read_table
from paylens.workspace import Workspace

DIRECTORY = "physician_directory"
DETAILS = ("first_name", "last_name", "specialty", "state")
RECIPIENT = ("physician_profile_id", "physician_first_name", "physician_last_name", "physician_specialty", "recipient_state")
INVESTIGATORS = [tuple(f"principal_investigator_{n}_{c}" for c in ("profile_id", *DETAILS)) for n in range(1, 6)]
#: What is counted for each physician, and the table whose recipients it counts.
COUNTS = {"general_payments": GENERAL, "research_payments": RESEARCH, "interests": OWNERSHIP, "investigations": None}
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def mentions(table: DataFrame, name: str) -> DataFrame:
    """``id, first_name, last_name, specialty, state, counted`` of each mention in a table, each record once.

    ``counted`` is what the mention adds one to; a record that names an investigator twice counts once.
    """
    recipient = next(count for count, source in COUNTS.items() if source == name)
    groups = [RECIPIENT, *(INVESTIGATORS if name == RESEARCH else ())]
    once, repeated = split_repeated(table.select("record_id", *(c for columns in groups for c in columns)), "record_id")
    records = once.unionByName(repeated.distinct())
    people = F.array(*(F.struct(*(F.col(c).alias(as_) for c, as_ in zip(columns, ("id", *DETAILS)))) for columns in groups))
    investigators = F.array(*(F.col(columns[0]) for columns in groups[1:])).cast("array<string>")
    each = records.select(investigators.alias("investigators"), F.posexplode(people).alias("place", "person"))

    values = {c: trimmed(F.col(f"person.{c}")) for c in ("id", *DETAILS)}
    values["state"] = F.translate(values["state"], LOWER, UPPER)
    first = F.array_position(F.transform("investigators", trimmed), values["id"]) == F.col("place")
    counted = F.when(F.col("place") == 0, recipient).when(first, "investigations")
    return each.select(*(v.alias(c) for c, v in values.items()), counted.alias("counted")).filter("id IS NOT NULL")


def directory(people: DataFrame) -> DataFrame:
    """Each physician's most frequent details, the first in byte order of equals, and counts.

    Mentions with the same details are counted first, in each task before any is shuffled, so that only one
    row for each spelling of a physician is taken apart into its details.
    """
    mentions = people.groupBy(*people.columns).agg(F.count("*").alias("mentions"))
    facts = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in (*DETAILS, "counted")))
    rows = mentions.select("id", "mentions", F.explode(facts).alias("fact")).select("id", "mentions", "fact.*")
    # Missing details count 0 but keep their rows, so physicians without any detail have an entry.
    counts = rows.groupBy("id", "kind", "value").agg(F.sum(F.when(F.col("value").isNull(), 0).otherwise(F.col("mentions"))).alias("n"))
    usual = lambda kind: F.min(F.when((F.col("kind") == kind) & (F.col("n") > 0), F.struct((-F.col("n")).alias("n"), "value")))["value"]
    total = lambda name: F.coalesce(F.max(F.when((F.col("kind") == "counted") & (F.col("value") == name), F.col("n"))), F.lit(0))
    return counts.groupBy(F.col("id").alias("physician_profile_id")).agg(
        *(usual(kind).alias(kind) for kind in DETAILS), *(total(name).alias(name) for name in COUNTS)
    )


def physician_directory(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write the directory of all physicians paid, leading research or holding an interest."""
    ws = workspace or Workspace.fresh(spark)
    general, *others = (mentions(read_table(spark, data_dir, name), name) for name in PAYMENT_TABLES)
    for more in others:
        general = general.unionByName(more)
    return ws.save(directory(general), DIRECTORY)


def _mentions_sql(table: str, columns: tuple[str, ...], counted: str) -> str:
    """SQL of the mentions in one group of columns, before copies of records are dropped."""
    clean = [f"NULLIF(TRIM({c}), '') AS {name}" for c, name in zip(columns, ("id", *DETAILS))]
    return f"SELECT DISTINCT '{columns[0]}' AS place, '{counted}' AS counted, record_id, {', '.join(clean)} FROM {table}"


_ALL_MENTIONS = " UNION ALL ".join(
    [_mentions_sql(source, RECIPIENT, count) for count, source in COUNTS.items() if source]
    + [_mentions_sql(RESEARCH, columns, "investigations") for columns in INVESTIGATORS]
)
_USUAL = " ".join(
    f"""LEFT JOIN (
  SELECT id, {c} FROM people WHERE {c} IS NOT NULL GROUP BY id, {c}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY COUNT(*) DESC, encode({c})) = 1) USING (id)"""
    for c in DETAILS
)
_COUNTED = ", ".join(f"COUNT(DISTINCT record_id) FILTER (WHERE counted = '{c}') AS {c}" for c in COUNTS)
PHYSICIAN_DIRECTORY_SQL = f"""
WITH people AS (
  SELECT * REPLACE (TRANSLATE(state, '{LOWER}', '{UPPER}') AS state) FROM ({_ALL_MENTIONS}) WHERE id IS NOT NULL),
counts AS (SELECT id, {_COUNTED} FROM people GROUP BY id)
SELECT id AS physician_profile_id, {', '.join(DETAILS)}, {', '.join(COUNTS)} FROM counts {_USUAL}
"""
