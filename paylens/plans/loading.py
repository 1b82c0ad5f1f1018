"""Loading a release: route files, expose quote-blind text tables, parse, quarantine and store.

A release arrives as a folder of CSV files or as a table of their lines (``payment_file_lines``).
Loading parses every line once, in parallel, and stages the parsed records in the workspace, one
partition per target table; the typed tables, their columnar copies, the quarantine and the load
counts are all read from there, so a lost executor never forces a re-parse of the release and the
plan stays short. The staged records are dropped after the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.layouts import COLUMNS, FILE_PATTERNS, GENERAL, OWNERSHIP, PAYMENT_TABLES, RESEARCH, TYPED
from paylens.plans import reports
from paylens.plans.features import FEATURE_TABLE, payment_features
from paylens.sources import release
from paylens.sources.files import read_release_lines
from paylens.sources.tables import LINES, read_table, table_path
from paylens.workspace import Workspace

RAW_COLUMNS = [
    "line_id",
    "covered_recipient_type",
    "physician_profile_id",
    "recipient_state",
    "recipient_zip_code",
    "physician_specialty",
    "total_amount_of_payment_usdollars",
    "date_of_payment",
    "record_id",
    "dispute_status_for_publication",
    "associated_drug_or_biological_ndc_1",
]


def route_release_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each release file with the table its lines load into and its line count."""
    lines = read_table(spark, data_dir, LINES)
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")).select(
        "file_name", release.route("file_name").alias("target"), "lines"
    )


def _sql_text(pattern: str) -> str:
    """A regex as the body of a SQL string literal, backslashes kept."""
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


ROUTE_RELEASE_FILES_SQL = """
SELECT file_name,
       CASE WHEN regexp_full_match(file_name, 'OP_DTL_GNRL_P.*\\.csv') THEN 'general_payments'
            WHEN regexp_full_match(file_name, 'OP_DTL_RSRCH_P.*\\.csv') THEN 'research_payments'
            WHEN regexp_full_match(file_name, '.*OWNRSHP_.*\\.csv') THEN 'ownership_interests' END AS target,
       COUNT(*) AS lines
FROM payment_file_lines GROUP BY file_name
"""


def raw_view_sql(table: str, lines_path: str) -> str:
    """SQL of a view that reads one table's lines quote-blind, in its release layout."""
    typed = TYPED[table]
    cols = []
    for i, name in enumerate(COLUMNS[table]):
        piece = f"get(split(line, ',', -1), {i})"
        t = typed.get(name)
        if t is None:
            cols.append(f"{piece} AS `{name}`")
        elif t.typeName() == "decimal":
            cols.append(
                f"CASE WHEN {piece} RLIKE '{_sql_text(release.PLAIN_DECIMAL)}' THEN try_cast({piece} AS {t.simpleString()}) END AS `{name}`"
            )
        else:
            cols.append(f"CASE WHEN {piece} RLIKE '^[+-]?[0-9]+$' THEN try_cast({piece} AS {t.simpleString()}) END AS `{name}`")
    return (
        f"SELECT line_id, {', '.join(cols)} FROM parquet.`{lines_path}` "
        f"WHERE file_name RLIKE '{_sql_text(release.glob_regex(FILE_PATTERNS[table]))}'"
    )


def register_raw_tables(spark: SparkSession, data_dir: str, ws: Workspace) -> None:
    """Register the three quote-blind text tables as catalog views over the lines; nothing is copied."""
    for table in PAYMENT_TABLES:
        spark.sql(f"CREATE OR REPLACE VIEW {ws.qualified(table + '_raw')} AS {raw_view_sql(table, table_path(data_dir, LINES))}")


def load_release_raw(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """General payment lines as quote-blind text tables read them: every comma splits, quotes stay."""
    ws = workspace or Workspace.fresh(spark)
    register_raw_tables(spark, data_dir, ws)
    return ws.table(GENERAL + "_raw").select(*RAW_COLUMNS)


LOAD_RELEASE_RAW_SQL = """
WITH l AS (SELECT line_id, string_split(line, ',') AS f FROM payment_file_lines
           WHERE regexp_full_match(file_name, 'OP_DTL_GNRL_P.*\\.csv'))
SELECT line_id, f[2] AS covered_recipient_type, f[6] AS physician_profile_id, f[14] AS recipient_state,
       f[15] AS recipient_zip_code, f[20] AS physician_specialty,
       CASE WHEN regexp_full_match(f[31], '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(f[31] AS DECIMAL(10,2)) END
         AS total_amount_of_payment_usdollars,
       f[32] AS date_of_payment, f[46] AS record_id, f[47] AS dispute_status_for_publication,
       f[53] AS associated_drug_or_biological_ndc_1
FROM l
"""


# Quote-aware field counts of record lines in SQL: every field starts with its comma once the
# line is read with a comma in front.
_FIELD_COUNTS_SQL = """
WITH routed AS (
  SELECT line_id, file_name, line_number, line,
         CASE WHEN regexp_full_match(file_name, 'OP_DTL_GNRL_P.*\\.csv') THEN 'general_payments'
              WHEN regexp_full_match(file_name, 'OP_DTL_RSRCH_P.*\\.csv') THEN 'research_payments'
              WHEN regexp_full_match(file_name, '.*OWNRSHP_.*\\.csv') THEN 'ownership_interests' END AS target
  FROM payment_file_lines),
counted AS (
  SELECT line_id, file_name, line_number, target,
         CAST(len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"|$)|[^,]*)', 1)) AS INTEGER) AS field_count,
         CAST(CASE target WHEN 'general_payments' THEN 75 WHEN 'research_payments' THEN 176
                          WHEN 'ownership_interests' THEN 29 END AS INTEGER) AS expected_count
  FROM routed WHERE target IS NOT NULL AND line_number <> 1)
"""

QUARANTINE_MALFORMED_LINES_SQL = _FIELD_COUNTS_SQL + """
SELECT line_id, file_name, line_number, field_count, expected_count FROM counted
WHERE field_count <> expected_count
"""

LOAD_RELEASE_CLEAN_SQL = _FIELD_COUNTS_SQL + """
SELECT t.table_name,
       COUNT(c.line_id) FILTER (WHERE c.field_count = c.expected_count) AS loaded,
       COUNT(c.line_id) FILTER (WHERE c.field_count <> c.expected_count) AS rejected
FROM (VALUES ('general_payments'), ('research_payments'), ('ownership_interests')) AS t(table_name)
LEFT JOIN counted c ON c.target = t.table_name
GROUP BY t.table_name
"""


REJECTED = ["line_id", "file_name", "line_number", "field_count", "expected_count"]
STAGED = "release_parsed"
HEADERS = "release_headers"


def malformed(parsed: DataFrame) -> DataFrame:
    """Record lines (headers excluded) whose quote-aware field count differs from the layout's."""
    return parsed.filter(~F.col("is_header") & (F.col("field_count") != F.col("expected_count")))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Set aside record lines that do not parse to their layout's field count, in a quarantine table."""
    ws = workspace or Workspace.fresh(spark)
    bad = malformed(release.parse_release(read_table(spark, data_dir, LINES)))
    return ws.save(bad.select(*REJECTED, "line"), "quarantine").select(*REJECTED)


def stage_release(spark: SparkSession, lines: DataFrame, ws: Workspace) -> DataFrame:
    """Parse every record line once and store the parsed records (headers dropped).

    The text of a line is kept only where the line is rejected. Lines read from files don't have their
    number yet. Their headers are found among the stored lines, where ids no longer change: each is
    the first line of its file's first split.
    """
    from_files = ["opens"] if "opens" in lines.columns else []
    parsed = release.parse_release(lines, *from_files).filter(~F.col("is_header")).drop("is_header")
    rejected = F.col("field_count") != F.col("expected_count")
    staged = ws.save(parsed.withColumn("line", F.when(rejected, F.col("line"))), STAGED, partition_by="target")
    if not from_files:
        return staged
    first = staged.filter("opens IS NOT NULL").groupBy("opens").agg(F.min("line_id").alias("line_id"))
    headers = ws.save(first.select("line_id"), HEADERS)
    return staged.drop("opens").join(headers, "line_id", "left_anti")


def typed_rows(staged: DataFrame, table: str) -> DataFrame:
    fits = staged.filter((F.col("target") == table) & (F.col("field_count") == F.col("expected_count")))
    return fits.select(*release.typed_columns(F.col("fields"), table))


def load_counts(spark: SparkSession, staged: DataFrame) -> DataFrame:
    """Lines loaded and rejected per target table; every table gets a row."""
    counts = staged.groupBy("target").agg(
        F.count_if(F.col("field_count") == F.col("expected_count")).alias("loaded"),
        F.count_if(F.col("field_count") != F.col("expected_count")).alias("rejected"),
    )
    names = spark.createDataFrame([(t,) for t in PAYMENT_TABLES], "table_name string")
    return names.join(counts, names.table_name == counts.target, "left").select(
        "table_name",
        F.coalesce(F.col("loaded"), F.lit(0)).cast("long").alias("loaded"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
    )


# Quote-aware CSV text that keeps values exactly, leading and trailing spaces included.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def store_typed_tables(staged: DataFrame, ws: Workspace) -> dict[str, DataFrame]:
    """Write each typed table twice: as a Parquet copy ``<table>_p`` (what jobs read) and as
    quote-aware CSV text ``<table>`` in the release layout, written from the Parquet copy."""
    out = {}
    for table in PAYMENT_TABLES:
        columnar = ws.save(typed_rows(staged, table), table + "_p", "parquet")
        columnar.write.format("csv").options(**CSV_OPTIONS).mode("overwrite").saveAsTable(ws.qualified(table))
        out[table] = columnar
    return out


def load_release(spark: SparkSession, lines: DataFrame, ws: Workspace) -> tuple[dict[str, DataFrame], DataFrame]:
    """Store the typed tables, the quarantine and the load counts of a release."""
    staged = stage_release(spark, lines, ws)
    tables = store_typed_tables(staged, ws)
    ws.save(staged.filter(F.col("field_count") != F.col("expected_count")).select(*REJECTED, "line"), "quarantine")
    counts = ws.save(load_counts(spark, staged), "load_counts")
    spark.sql(f"DROP TABLE {ws.qualified(STAGED)}")
    return tables, counts


def load_release_clean(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Load the release into the three typed tables with quote-aware parsing; rows loaded and rejected."""
    ws = workspace or Workspace.fresh(spark)
    _, counts = load_release(spark, read_table(spark, data_dir, LINES), ws)
    return counts


def load_release_folder(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Load the release files (CSV) in a folder into the three typed tables; rows loaded and rejected.

    The first line of each file is its header, whatever it says. Rejected lines go to the table
    ``quarantine`` with the name of their file.
    """
    ws = workspace or Workspace.fresh(spark)
    _, counts = load_release(spark, read_release_lines(spark, data_dir), ws)
    return counts


REPORTS = ("top_encoded_physicians", "top_physicians", "physician_exposure", "research_exceeds_general")


def release_to_reports(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The whole chain: load the release, build the feature table, write the four top-50 reports."""
    ws = workspace or Workspace.fresh(spark)
    tables, _ = load_release(spark, read_table(spark, data_dir, LINES), ws)
    general, research, ownership = tables[GENERAL], tables[RESEARCH], tables[OWNERSHIP]
    ws.overwrite_into(payment_features(general), FEATURE_TABLE, "parquet")
    built = {
        "top_encoded_physicians": reports.rank_encoded_physicians(general),
        "top_physicians": reports.rank_physicians(general),
        "physician_exposure": reports.exposure(general, research, ownership),
        "research_exceeds_general": reports.exceeds(general, research, ownership),
    }
    sizes = None
    for name in REPORTS:
        stored = ws.save(built[name], name)
        size = stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        sizes = size if sizes is None else sizes.unionByName(size)
    return sizes

