import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from paylens.plans import directory


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_sql(spark, odd, folder):
    data = odd.replace("odd", folder)
    assert assert_same(directory.physician_directory(spark, data), data, directory.PHYSICIAN_DIRECTORY_SQL) > 0


def test_the_order_of_investigators_does_not_matter(spark, odd):
    research = spark.read.parquet(f"{odd}/research_payments.parquet")
    turned = {a: b for one, other in zip(directory.INVESTIGATORS, directory.INVESTIGATORS[::-1]) for a, b in zip(one, other)}
    other = research.select([F.col(turned.get(c, c)).alias(c) for c in research.columns])
    entries = lambda table: {tuple(r) for r in directory.directory(directory.mentions(table, "research_payments")).collect()}
    assert entries(research) == entries(other)


def test_usual_details(spark):
    # Made-up mentions of two physicians.
    rows = [("1", "Bo", None, None, "TX", "interests"), ("1", "Al", None, None, "NY", None), ("1", "Al", None, None, "TX", "investigations"), ("1", "Bo", None, None, "", "interests"), ("2",) + (None,) * 5]
    people = spark.createDataFrame(rows, "id string, first_name string, last_name string, specialty string, state string, counted string")
    assert {tuple(r) for r in directory.directory(people).collect()} == {("1", "Al", None, None, "TX", 0, 0, 2, 1), ("2", None, None, None, None, 0, 0, 0, 0)}


def test_records_delivered_once_stay_in_their_task(spark):
    columns = ("record_id", *directory.RECIPIENT)
    table = spark.range(0, 2000, 1, 4).select(*(F.col("id").cast("string").alias(c) for c in columns))
    found = directory.mentions(table, "general_payments").select("id", F.spark_partition_id().alias("task")).collect()
    assert len(found) == 2000 and all(r["task"] == int(r["id"]) // 500 for r in found)
