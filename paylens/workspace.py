"""Where jobs write their tables, models and stream state.

A workspace is a folder on storage that every executor can reach, plus a catalog database whose
managed tables live in that folder. Jobs take a workspace so that their outputs never land on a
machine-local disk: the default base folder is the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), falling back to the session's warehouse folder. Tables are written
with Spark's writers and registered by name, so later steps and other sessions read them with
``spark.table``; re-running a job replaces what it wrote before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by the session: the checkpoint folder, else the warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


class Workspace:
    """A shared output folder and the catalog database that names the tables in it."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/tables'")

    @classmethod
    def fresh(cls, spark: SparkSession, base: str | None = None, prefix: str = "paylens") -> "Workspace":
        """A new, empty workspace under ``base`` (default: the session's shared folder)."""
        tag = uuid.uuid4().hex[:12]
        root = f"{(base or shared_folder(spark)).rstrip('/')}/{prefix}-{tag}"
        return cls(spark, root, f"{prefix}_{tag}")

    @classmethod
    def lasting(cls, spark: SparkSession, root: str, database: str = "paylens") -> "Workspace":
        """A workspace that later sessions open again, given a catalog that outlives the session."""
        return cls(spark, root, database)

    def path(self, name: str) -> str:
        """A location for files that are not catalog tables, such as models and stream state."""
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database}`.`{name}`")

    def save(self, df: DataFrame, name: str, fmt: str = "parquet", partition_by: str | None = None) -> DataFrame:
        """Create or replace a managed table from a query and return a reader of it."""
        df.write.format(fmt).mode("overwrite").saveAsTable(self.qualified(name), partitionBy=partition_by)
        return self.table(name)

    def append(self, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
        """Append rows to a table, creating it on first use."""
        df.write.format(fmt).mode("append").saveAsTable(self.qualified(name))
        return self.table(name)

    def overwrite_into(self, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
        """Replace the rows of an existing typed table, matching columns by position.

        The table is declared from the query's schema when it does not exist yet, the way a
        table is declared once and then refreshed with ``INSERT OVERWRITE``.
        """
        if not self.exists(name):
            self.spark.createDataFrame([], df.schema).write.format(fmt).saveAsTable(self.qualified(name))
        df.write.insertInto(self.qualified(name), overwrite=True)
        return self.table(name)

    def replace_partition(self, df: DataFrame, name: str, column: str, value: int) -> None:
        """Replace exactly the rows of one partition of a table partitioned by the bigint ``column``.

        The table is declared on first use. Writing the same partition again, as a restarted job
        does, leaves its rows in the table once.
        """
        types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({types}, {column} bigint) USING parquet PARTITIONED BY ({column})"
        )
        view = f"_{name}_{column}_{value}"
        df.createOrReplaceTempView(view)
        try:
            df.sparkSession.sql(
                f"INSERT OVERWRITE TABLE {self.qualified(name)} PARTITION ({column} = {int(value)}) SELECT * FROM {view}"
            )
        finally:
            df.sparkSession.catalog.dropTempView(view)

    def recreate_and_overwrite(self, df: DataFrame, name: str, fmt: str) -> DataFrame:
        """Drop the table, declare it again in ``fmt`` and overwrite its rows."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        return self.overwrite_into(df, name, fmt)
