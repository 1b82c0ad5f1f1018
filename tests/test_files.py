from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from paylens.functions.columns import RAW_NEGATIVE, dispute_label
from paylens.plans.sampling import assign_split, sample_rows
from paylens.sources import files

LAYOUT = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("amt", DecimalType(10, 2)),
        StructField("flag", StringType()),
    ]
)
# Made-up release lines with a header, a comma inside quotes, blank ids, a short line and
# doubled quotes.
LINES = [
    "id,name,amt,flag",
    '"1","Acme",10.50,"No"',
    '"2","Acme, Inc.",20.00,"No"',
    ',"Hosp",5.00,"Yes"',
    '"","Hosp",6.00,"No"',
    '"5","Short"',
    '"6","A ""B"", C",7.00,"No"',
]


def _write(scratch, name):
    folder = scratch / name
    folder.mkdir()
    (folder / "part.csv").write_text("\n".join(LINES) + "\n")
    return str(folder)


def test_quote_blind_read(spark, scratch):
    df = files.read_delimited(spark, _write(scratch, "blind"), LAYOUT)
    rows = [tuple(r) + (lab,) for r, lab in zip(df.collect(), [r[0] for r in df.select(dispute_label("flag", RAW_NEGATIVE)).collect()])]
    assert rows == [
        ("id", "name", None, "flag", 1),
        ('"1"', '"Acme"', Decimal("10.50"), '"No"', 0),
        ('"2"', '"Acme', None, "20.00", 1),
        ("", '"Hosp"', Decimal("5.00"), '"Yes"', 1),
        ('""', '"Hosp"', Decimal("6.00"), '"No"', 0),
        ('"5"', '"Short"', None, None, 1),
        ('"6"', '"A ""B""', None, "7.00", 1),
    ]


def test_quote_aware_read(spark, scratch):
    rows = [tuple(r) for r in files.read_csv(spark, _write(scratch, "aware"), LAYOUT).collect()]
    assert rows == [
        ("1", "Acme", Decimal("10.50"), "No"),
        ("2", "Acme, Inc.", Decimal("20.00"), "No"),
        (None, "Hosp", Decimal("5.00"), "Yes"),
        (None, "Hosp", Decimal("6.00"), "No"),
        ("5", "Short", None, None),
        ("6", 'A "B", C', Decimal("7.00"), "No"),
    ]


def test_release_folder_routing(spark, scratch):
    folder = scratch / "release"
    folder.mkdir()
    from paylens import layouts

    ownership_line = ",".join(['"x"'] * layouts.field_count(layouts.OWNERSHIP))
    (folder / "OP_DTL_OWNRSHP_P2017.csv").write_text("header\n" + ownership_line + "\n")
    (folder / "OP_README.txt").write_text("prose, not records\n")
    tables = files.load_release_files(spark, str(folder))
    assert tables[layouts.OWNERSHIP].count() == 1
    assert tables[layouts.GENERAL].count() == 0


def test_keyed_draws_ignore_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id").cast("string").alias("k"))
    a = {r["k"] for r in sample_rows(df, 0.1, 83, key="k").collect()}
    b = {r["k"] for r in sample_rows(df.repartition(7), 0.1, 83, key="k").collect()}
    assert a == b and 350 < len(a) < 650
    s1 = {(r["k"], r["split"]) for r in assign_split(df, 30, key="k").collect()}
    s2 = {(r["k"], r["split"]) for r in assign_split(df.repartition(3), 30, key="k").collect()}
    assert s1 == s2
