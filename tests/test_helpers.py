from pyspark.sql import functions as F

from paylens import layouts
from paylens.functions.columns import amount_as_float, date_tail, month_key, payment_month, zip5
from paylens.functions.hashing import encode32, encode_columns
from paylens.operators.relational import (
    filter_below,
    filter_exceeds,
    filter_not_blank,
    row_count,
    sort_desc,
    value_counts,
)
from paylens.sources import files


def test_catalog_helpers(spark, scratch, sf0001):
    files.use_database(spark, "paylens_helpers")
    assert spark.catalog.currentDatabase() == "paylens_helpers"
    folder = scratch / "csv_table"
    folder.mkdir()
    # Made-up ownership record, quoted the way release files quote text.
    line = ",".join(['"x"'] * (layouts.field_count(layouts.OWNERSHIP) - 1) + ['"06/29/2018"'])
    (folder / "part.csv").write_text("header\n" + line + "\n")
    files.register_csv_table(spark, "ownership_text", str(folder), layouts.schema(layouts.OWNERSHIP))
    files.table_stats(spark, "ownership_text")
    assert files.read_catalog_table(spark, "ownership_text").count() == 1
    view = files.cached_view(files.from_rows(spark, [("a", 1), ("b", 2)], ["k", "v"]), "small_view")
    assert spark.sql("SELECT SUM(v) FROM small_view").first()[0] == 3
    view.unpersist()
    files.drop_table(spark, "ownership_text")
    assert not spark.catalog.tableExists("paylens_helpers.ownership_text")
    assert (folder / "part.csv").exists()
    spark.catalog.setCurrentDatabase("default")


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [('"12345-6789"', '"06/30/2017"', "06/30/2017", "10.10"), (None, None, "2017-01-02", None)],
        "zq string, dq string, d string, a string",
    )
    r = df.select(
        zip5("zq", quoted=True), zip5("d", quoted=False), date_tail("dq"), month_key("dq", quoted=True),
        month_key("d", quoted=False), payment_month("d"), amount_as_float(F.col("a").cast("decimal(10,2)")),
    ).collect()
    assert tuple(r[0])[:6] == ("12345", "06/30", '6/30/2017"', '"06', "6", "2017-06")
    assert abs(r[0][6] - 10.1) < 1e-6 and r[0][6] != 10.1
    assert tuple(r[1]) == (None, "2017-", None, None, None, None, None)


def test_relational_helpers(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", None), ("", 1), ("a", 2)], "k string, v int")
    assert [r["k"] for r in sort_desc(df, "v", "k").collect()] == ["a", "b", "a", "", "c"]
    assert [tuple(r) for r in value_counts(df, "k").collect()][0] == ("a", 2)
    assert filter_not_blank(df, "k").count() == 4
    assert filter_below(df, "v", 3).count() == 2
    assert row_count(df).first()["rows"] == 5
    pairs = spark.createDataFrame([(2, 1), (1, 2), (None, 1), (3, None)], "a int, b int")
    assert [tuple(r) for r in filter_exceeds(pairs, "a", "b").collect()] == [(2, 1)]


def test_encode_columns_replaces_text(spark):
    df = spark.createDataFrame([("CA", "a")], "s string, t string")
    out = encode_columns(df, ["s", "t"]).first()
    assert out["s"] == 2142 / 1e19 and out["t"] == 97 / 1e19
    assert df.select(encode32("s")).first()[0] == out["s"]


def test_describe_table(spark):
    from paylens.operators.profile import describe_table

    df = spark.createDataFrame([], "a string, b decimal(10,2), c int")
    assert [tuple(r) for r in describe_table(df).collect()] == [(1, "a", "string"), (2, "b", "decimal(10,2)"), (3, "c", "int")]
