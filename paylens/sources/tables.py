"""Reading the stored tables of a release: typed payment tables, raw lines, scores and requests.

Every job reads its inputs through these helpers from a folder that holds one Parquet dataset per
table (``<folder>/<table>.parquet``). Parquet keeps the scans columnar: Catalyst prunes the
columns a job does not use and pushes its filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.layouts import PAYMENT_TABLES

LINES = "payment_file_lines"
SCORING_REQUESTS = "scoring_requests"
MODEL_SCORES = "model_scores"
EXPERIMENT_PARAMS = "experiment_params"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table by name."""
    return spark.read.parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet directory, glob or filesystem URI."""
    return spark.read.parquet(path)


def read_parquet_strings(spark: SparkSession, path: str) -> DataFrame:
    """Scan Parquet written without string annotations, reading binary columns as text."""
    df = spark.read.parquet(path)
    binary = [f.name for f in df.schema.fields if f.dataType.typeName() == "binary"]
    return df.withColumns({c: df[c].cast("string") for c in binary}) if binary else df


def register_external(spark: SparkSession, database: str, folder: str, names=PAYMENT_TABLES) -> None:
    """Expose stored tables in a catalog database by name, without copying their files."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in names:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet "
            f"LOCATION '{table_path(folder, name)}'"
        )
