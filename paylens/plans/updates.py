"""Bringing stored payments up to a later publication of the same program year.

Publishers reissue a whole release with records added, corrected and withdrawn. An update compares the
stored records with the release, keeps the earlier versions of corrected and withdrawn records in a
history table, and then shows readers the new release.

Readers see a view over one of two tables. An update fills the table out of use and turns the view to
it last, in one catalog operation, so they always see a whole release. The history is partitioned by
update: one that stopped halfway and runs again writes its partition again instead of adding to it.

Only record ids, row fingerprints and amounts are shuffled to compare the releases. Whole rows move just
where a record was corrected or withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.layouts import AMOUNT, GENERAL
from paylens.operators.key_filter import split_by_keys
from paylens.plans.quality import one_row_per_record, row_fingerprint
from paylens.sources.tables import read_table
from paylens.workspace import Workspace

STORED = "payments"
SLOTS = ("a", "b")


class RepeatedRecordsError(ValueError):
    """A release holds several rows for one record, so it can't be matched with the stored ones."""


def compare_releases(before: DataFrame, after: DataFrame) -> DataFrame:
    """``record_id, status, amount_before, amount_after, rows`` for each record of two releases.

    ``status`` is added, removed, changed (any column differs; NULL equals only NULL) or unchanged.
    ``rows`` is the most rows that either release has for the record.
    """

    def side(df: DataFrame, when: str) -> DataFrame:
        columns = {"a": F.col("print.a"), "b": F.col("print.b"), "amount": F.col(AMOUNT)}
        prints = df.select("record_id", AMOUNT, row_fingerprint(df).alias("print"))
        return prints.select("record_id", *(c.alias(f"{name}_{when}") for name, c in columns.items()))

    # Plain numbers are aggregated by hashing; for structs, Spark would sort all records.
    both = side(before, "before").unionByName(side(after, "after"), allowMissingColumns=True)
    values = [f"{name}_{when}" for when in ("before", "after") for name in ("a", "b", "amount")]
    counts = [F.count(f"a_{when}").alias(when) for when in ("before", "after")]
    found = both.groupBy("record_id").agg(*(F.max(c).alias(c) for c in values), *counts)
    status = (
        F.when(F.col("before") == 0, "added")
        .when(F.col("after") == 0, "removed")
        .when((F.col("a_before") != F.col("a_after")) | (F.col("b_before") != F.col("b_after")), "changed")
        .otherwise("unchanged")
    )
    return found.select("record_id", status.alias("status"), "amount_before", "amount_after", F.greatest("before", "after").alias("rows"))


def _state(ws: Workspace, table: str) -> tuple[str | None, int]:
    """The slot that the view shows, and the number of updates so far."""
    if not ws.exists(table):
        return None, 0
    found = {row["key"]: row["value"] for row in ws.spark.sql(f"SHOW TBLPROPERTIES {ws.qualified(table)}").collect()}
    return found["slot"], int(found["updates"])


def apply_release_update(ws: Workspace, release: DataFrame, table: str = STORED) -> DataFrame:
    """Make the stored ``table`` equal to ``release``; what became of each record.

    Returns ``record_id, status, amount_before, amount_after``, also stored as ``<table>_changes``. The
    earlier versions of changed and removed records are added to ``<table>_history`` with the number of
    the update. The first release is stored as it is, all records added. A release that is stored
    already changes nothing. The release must have one row per record; otherwise nothing is written
    and ``RepeatedRecordsError`` is raised. Its columns are matched by name with the stored ones.
    """
    slot, updates = _state(ws, table)
    stored = release.limit(0) if slot is None else ws.table(table)
    release = release.select(*stored.columns)
    changes = ws.save(compare_releases(stored, release), f"{table}_changes")
    if not changes.filter("rows > 1").isEmpty():
        raise RepeatedRecordsError("the release has several rows for one record_id")

    if slot is None or not changes.filter("status <> 'unchanged'").isEmpty():
        free = SLOTS[slot == SLOTS[0]]
        ws.save(release, f"{table}_{free}")
        replaced = changes.filter(F.col("status").isin("changed", "removed")).select("record_id")
        _, candidates = split_by_keys(stored, replaced, "record_id")
        ws.replace_partition(candidates.join(replaced, "record_id", "left_semi"), f"{table}_history", "update_number", updates + 1)
        ws.spark.sql(
            f"CREATE OR REPLACE VIEW {ws.qualified(table)} TBLPROPERTIES ('slot' = '{free}', 'updates' = '{updates + 1}') "
            f"AS SELECT * FROM {ws.qualified(f'{table}_{free}')}"
        )
    return changes.drop("rows")


def update_general_payments(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Bring the workspace's stored payments up to the general payments in ``data_dir``, one row per record."""
    ws = workspace or Workspace.fresh(spark)
    release = ws.save(one_row_per_record(read_table(spark, data_dir, GENERAL)), f"{STORED}_release")
    return apply_release_update(ws, release)
