"""Continuous ingest of release lines into the typed payment tables.

Release lines land as Parquet files in a folder. A Structured Streaming query picks new files up
in arrival order, parses each micro-batch with the same quote-aware rules as the batch load, and
appends the records to the three typed tables and the rejected lines to a quarantine table.

Exactly-once results across stops, restarts and lost executors come from two pieces:

* the stream's checkpoint folder records which files each batch covered and which batches were
  committed, so a restarted query resumes after the last committed batch;
* every output table is partitioned by ``batch_id`` and each batch replaces only its own
  partition (dynamic partition overwrite). A batch that ran but was not committed before a
  failure is run again with the same id and the same files, and its rerun replaces its
  earlier partial output instead of adding to it.

Headers are recognised per line (line number 1), so no state is kept between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.layouts import PAYMENT_TABLES, schema
from paylens.sources import release
from paylens.workspace import Workspace

LINES_SCHEMA = "line_id bigint, file_name string, line_number bigint, line string"
QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = (
    "line_id bigint, file_name string, line_number bigint, field_count int, expected_count int, line string"
)
STATE_DIR = "stream_state/release_lines"


def ensure_tables(ws: Workspace) -> None:
    """Declare the typed tables and the quarantine, each partitioned by micro-batch."""
    for table in PAYMENT_TABLES:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema(table).fields)
        ws.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {ws.qualified(table)} ({cols}, batch_id bigint) "
            "USING parquet PARTITIONED BY (batch_id)"
        )
    ws.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {ws.qualified(QUARANTINE)} ({QUARANTINE_SCHEMA}, batch_id bigint) "
        "USING parquet PARTITIONED BY (batch_id)"
    )


def write_batch(ws: Workspace, batch: DataFrame, batch_id: int) -> None:
    """Parse one micro-batch and replace its partition in every output table."""
    parsed = release.parse_release(batch).filter(~F.col("is_header")).persist()
    try:
        for table in PAYMENT_TABLES:
            fits = parsed.filter((F.col("target") == table) & (F.col("field_count") == F.col("expected_count")))
            ws.replace_partition(fits.select(*release.typed_columns(F.col("fields"), table)), table, "batch_id", batch_id)
        bad = parsed.filter(F.col("field_count") != F.col("expected_count")).select(
            "line_id", "file_name", "line_number", "field_count", "expected_count", "line"
        )
        ws.replace_partition(bad, QUARANTINE, "batch_id", batch_id)
    finally:
        parsed.unpersist()


def start_release_ingest(
    spark: SparkSession,
    landing: str,
    ws: Workspace,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) the ingest of line files landing in ``landing``.

    With ``available_now`` the query processes what has landed and stops; otherwise it keeps
    running, one micro-batch per trigger.
    """
    ensure_tables(ws)
    reader = spark.readStream.format("parquet").schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.load(landing)
        .writeStream.foreachBatch(lambda df, bid: write_batch(ws, df, bid))
        .option("checkpointLocation", ws.path(STATE_DIR))
        .queryName(f"release_ingest_{ws.database}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_release_lines(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Ingest all line files that have landed in ``data_dir`` since the last call with this workspace."""
    ws = workspace or Workspace.fresh(spark)
    start_release_ingest(spark, data_dir, ws).awaitTermination()
    return ingest_counts(spark, ws)


def ingest_counts(spark: SparkSession, ws: Workspace) -> DataFrame:
    """``table_name, loaded, rejected`` from what the ingest has committed so far."""
    parts = []
    rejected = ws.table(QUARANTINE).groupBy(F.col("file_name")).agg(F.count(F.lit(1)).alias("n"))
    rejected = rejected.select(release.route("file_name").alias("table_name"), "n").groupBy("table_name").agg(
        F.sum("n").alias("rejected")
    )
    for table in PAYMENT_TABLES:
        parts.append(ws.table(table).agg(F.count(F.lit(1)).alias("loaded")).select(F.lit(table).alias("table_name"), "loaded"))
    loaded = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return loaded.join(rejected, "table_name", "left").select(
        "table_name", "loaded", F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected")
    )
