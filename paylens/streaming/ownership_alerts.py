"""Alerts for payments that hide an interest of the physician in the company that pays.

General payments are read as a stream. A payment raises an alert if the physician or the family holds an
interest in the paying company and the payment doesn't say so. Each batch of payments writes its own
partition of the alerts table, so a batch that runs again after a failure replaces what it wrote. Copies
of a record that arrive later are told by the alerts of earlier batches, not by state that grows with all
payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.layouts import AMOUNT, GENERAL, INVESTED, OWNERSHIP, PHYSICIAN_ID, schema
from paylens.plans.relationships import PAYER
from paylens.sources.tables import read_table, table_path
from paylens.workspace import Workspace

ALERTS = "ownership_alerts"
INTERESTS = "interests_by_company"
STATE_DIR = "stream_state/ownership_alerts"
PAIR = [PHYSICIAN_ID, PAYER]
ALERT_COLUMNS = ["record_id", *PAIR, "amount", "interests", "invested"]


def interests_by_company(ownership: DataFrame) -> DataFrame:
    """Number of interests and money invested for each physician and company, each record once."""
    records = ownership.filter(F.col(PHYSICIAN_ID) != "").select("record_id", *PAIR, INVESTED).distinct()
    return records.groupBy(*PAIR).agg(
        F.count("*").alias("interests"), F.sum(INVESTED).cast("decimal(38,3)").alias("invested")
    )


def undeclared(payments: DataFrame, interests: DataFrame) -> DataFrame:
    """Payments that don't declare an interest which the physician holds, each record once."""
    silent = payments.filter(~F.col("physician_ownership_indicator").eqNullSafe(F.lit("Yes")))
    return silent.select("record_id", *PAIR, F.col(AMOUNT).alias("amount")).join(interests, PAIR).select(ALERT_COLUMNS).distinct()


def write_alerts(ws: Workspace, batch: DataFrame, batch_id: int) -> None:
    """Append the alerts of one batch of payments, without those raised before it."""
    session = batch.sparkSession
    found = undeclared(batch, session.table(ws.qualified(INTERESTS)))
    if session.catalog.tableExists(ws.qualified(ALERTS)):
        session.catalog.refreshTable(ws.qualified(ALERTS))
        earlier = session.table(ws.qualified(ALERTS)).filter(F.col("batch_id") < batch_id)
        # Written first, since a table can't be replaced in part while it is read.
        path = ws.path(f"{STATE_DIR}_batches/{batch_id}")
        found.join(earlier.select("record_id"), "record_id", "left_anti").select(ALERT_COLUMNS).write.mode("overwrite").parquet(path)
        found = session.read.parquet(path)
    ws.replace_partition(found, ALERTS, "batch_id", batch_id)


def ownership_alerts(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read the payments that arrived since the last call with this workspace; return all alerts so far."""
    ws = workspace or Workspace.fresh(spark)
    ws.save(interests_by_company(read_table(spark, data_dir, OWNERSHIP)), INTERESTS)
    # As a pattern, the path may name a single file as well as a folder.
    path = table_path(data_dir, GENERAL)
    payments = spark.readStream.schema(schema(GENERAL)).option("maxFilesPerTrigger", max_files_per_trigger)
    writer = payments.parquet(f"{path[:-1]}[{path[-1]}]").writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(lambda batch, batch_id: write_alerts(ws, batch, batch_id))
    writer.option("checkpointLocation", ws.path(STATE_DIR)).start().awaitTermination()
    if not ws.exists(ALERTS):
        return undeclared(spark.createDataFrame([], schema(GENERAL)), ws.table(INTERESTS))
    spark.catalog.refreshTable(ws.qualified(ALERTS))
    return ws.table(ALERTS).select(ALERT_COLUMNS)


OWNERSHIP_ALERTS_SQL = f"""
WITH owned AS (SELECT DISTINCT record_id, {PHYSICIAN_ID}, {PAYER}, {INVESTED} FROM {OWNERSHIP} WHERE {PHYSICIAN_ID} <> ''),
interests AS (
  SELECT {PHYSICIAN_ID}, {PAYER}, COUNT(*) AS interests, CAST(SUM({INVESTED}) AS DECIMAL(38,3)) AS invested
  FROM owned GROUP BY ALL)
SELECT DISTINCT record_id, {PHYSICIAN_ID}, {PAYER}, {AMOUNT} AS amount, interests, invested
FROM {GENERAL} JOIN interests USING ({PHYSICIAN_ID}, {PAYER})
WHERE physician_ownership_indicator IS DISTINCT FROM 'Yes'
"""
