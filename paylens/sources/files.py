"""Release files on storage, catalog tables and small helpers around them.

Two readings of a delimited release file:

* ``read_delimited`` (quote-blind): the file is read as text lines and each line is split at every
  comma; quotes stay in the values, a header line is a row like any other, missing fields are
  NULL, extra fields are ignored and typed fields that do not parse are NULL. This is what a plain
  delimited text table gives. Spark's CSV reader cannot do it (with quoting off it turns empty
  fields into NULL), so it is ``spark.read.text`` plus ``split``.
* ``read_csv`` (quote-aware): Spark's CSV reader with the header skipped and doubled quotes as
  the escape, against the typed layout.

``load_release_files`` routes a release folder's files to the three tables by name pattern with
``pathGlobFilter``, so each table reads only its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.layouts import FILE_PATTERNS, PAYMENT_TABLES, schema
from paylens.sources.release import plain_decimal

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_delimited(spark: SparkSession, path: str, layout: StructType, sep: str = ",", glob: str | None = None) -> DataFrame:
    """Quote-blind read of delimited text against a positional layout."""
    reader = spark.read.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    pieces = F.split(F.col("value"), sep if sep != "|" else "\\|", -1)
    cols = []
    for i, field in enumerate(layout.fields):
        v = F.get(pieces, i)
        t = field.dataType
        if t.typeName() == "string":
            cols.append(v.alias(field.name))
        elif t.typeName() == "decimal":
            cols.append(plain_decimal(v, t.precision, t.scale).alias(field.name))
        else:
            cols.append(F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast(t)).alias(field.name))
    return reader.load(path).select(*cols)


def read_csv(spark: SparkSession, path: str, layout: StructType, header: bool = True, glob: str | None = None) -> DataFrame:
    """Quote-aware read of CSV files against a typed layout; empty fields are NULL."""
    options = dict(CSV_READ_OPTIONS, header="true" if header else "false")
    reader = spark.read.schema(layout).options(**options)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.csv(path)


def load_release_files(spark: SparkSession, folder: str, quote_aware: bool = True) -> dict[str, DataFrame]:
    """The three payment tables of a release folder, each reading only the files named for it."""
    out = {}
    for table in PAYMENT_TABLES:
        glob = FILE_PATTERNS[table]
        if quote_aware:
            out[table] = read_csv(spark, folder, schema(table), glob=glob)
        else:
            out[table] = read_delimited(spark, folder, schema(table), glob=glob)
    return out


def read_release_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files of a folder: ``line_id, file_name, line_number, line, opens``.

    Only a line feed ends a line; a carriage return belongs to it. Files are split and read in parallel,
    so ``line_number`` is not known and NULL. ``line_id`` grows along each split, and ``opens`` names the
    file where the split is its first: the least id there is that of the file's first line.
    """
    opens = F.when(F.col("_metadata.file_block_start") == 0, F.col("_metadata.file_path"))
    return spark.read.option("lineSep", "\n").text(folder).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("long").alias("line_number"),
        F.col("value").alias("line"),
        opens.alias("opens"),
    )


def use_database(spark: SparkSession, name: str) -> None:
    """Create the namespace if needed and make it the current one."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    spark.catalog.setCurrentDatabase(name)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a table or view registered in the catalog."""
    return spark.table(name)


def from_rows(spark: SparkSession, rows: list, schema_: StructType | str | list[str] | None = None) -> DataFrame:
    """A table from literal rows, with a schema, column names, or inferred types."""
    return spark.createDataFrame(rows, schema_)


def register_csv_table(spark: SparkSession, name: str, path: str, layout: StructType) -> None:
    """Expose quote-aware CSV files as a typed catalog table without copying them."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in layout.fields)
    opts = ", ".join(f"'{k}' '{v}'" for k, v in CSV_READ_OPTIONS.items() if k != "mode")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING csv OPTIONS ({opts}) LOCATION '{path}'")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists; files of an external table stay, a managed table's go with it."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def table_stats(spark: SparkSession, name: str) -> None:
    """Record table and column statistics in the catalog for cost-based planning."""
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def cached_view(df: DataFrame, name: str) -> DataFrame:
    """Keep a table in executor memory (spilling to disk) and name it for SQL."""
    cached = df.persist()
    cached.createOrReplaceTempView(name)
    return cached
