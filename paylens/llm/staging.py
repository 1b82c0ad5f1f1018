"""Tables written between the steps of a job, on storage that every executor reads.

A staged table cuts the lineage, so losing an executor later repeats only the steps after it, and
its known size lets Spark choose between a broadcast and a shuffle join. The tables stay under the
session's checkpoint folder, since lazy results still read them after the operator returns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paylens.workspace import shared_folder


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, in the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return a reader of it."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
