"""Column profiles computed in one pass over a table.

Each profile is a single aggregation whose one wide result row is turned into one row per column
with ``stack``; no job per column, and nothing but that one row reaches the Spark driver.
Exact distinct counts group ``(column index, value)`` pairs with partial aggregation before the
shuffle, so a low-cardinality column costs a handful of rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def _stack(df: DataFrame, names: list[str], value_cols: list[str], out_names: list[str]) -> DataFrame:
    """Turn a one-row frame with per-column values into one row per column name."""
    width = len(value_cols)
    parts = []
    for i, n in enumerate(names):
        parts.append(F.lit(n))
        parts.extend(F.col(f"`{c}_{i}`") for c in value_cols)
    return df.select(F.stack(F.lit(len(names)), *parts).alias("column_name", *out_names[: width]))


def describe_table(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type`` of a table's columns, from its schema (no data read)."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def null_counts(df: DataFrame) -> DataFrame:
    """``column_name, nulls``: NULL values per column; empty strings are values."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"nulls_{i}") for i, c in enumerate(df.columns)]
    return _stack(df.agg(*aggs), df.columns, ["nulls"], ["nulls"])


def column_types_and_counts(df: DataFrame) -> DataFrame:
    """``column_name, data_type, non_null`` for every column."""
    aggs = [F.count(F.col(f"`{c}`")).alias(f"non_null_{i}") for i, c in enumerate(df.columns)]
    counts = _stack(df.agg(*aggs), df.columns, ["non_null"], ["non_null"])
    types = {name: t for name, t in df.dtypes}
    type_col = None
    for name, t in types.items():
        cond = F.col("column_name") == F.lit(name)
        type_col = F.when(cond, F.lit(t)) if type_col is None else type_col.when(cond, F.lit(t))
    return counts.select("column_name", type_col.alias("data_type"), "non_null")


def _as_text(col, dtype) -> F.Column:
    """Text of a minimum or maximum; a decimal's text keeps its scale in plain notation ('12.50')."""
    return col.cast("string")


def column_statistics(df: DataFrame) -> DataFrame:
    """``column_name, non_null, distinct_values, min_value, max_value, max_length`` per column.

    Minimum and maximum use each column's own order (numeric for numbers, byte order for text)
    and are written as text; ``max_length`` is in characters, NULL for numeric columns.

    One pass stacks ``(column index, value as text)`` pairs and counts rows per pair with partial
    aggregation; per column, the groups then give the non-NULL count (sum of group sizes), the
    exact distinct count (number of groups), and for text the byte-order minimum and maximum and
    the longest value. Numeric columns take their minimum and maximum from one small numeric
    aggregation, since text order is not numeric order.
    """
    fields = df.schema.fields
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("c"), F.col(f"`{f.name}`").cast("string").alias("v"))
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("p")
    ).filter(F.col("p.v").isNotNull())
    groups = pairs.groupBy("p.c", "p.v").agg(F.count(F.lit(1)).alias("n"))
    per_column = groups.groupBy("c").agg(
        F.sum("n").cast("long").alias("non_null"),
        F.count(F.lit(1)).cast("long").alias("distinct_values"),
        F.min("v").alias("min_text"),
        F.max("v").alias("max_text"),
        F.max(F.length("v")).alias("max_text_length"),
    )
    numeric = [(i, f) for i, f in enumerate(fields) if isinstance(f.dataType, NumericType)]
    names = spark_map([(i, f.name) for i, f in enumerate(fields)])
    is_numeric = F.col("c").isin([i for i, _ in numeric]) if numeric else F.lit(False)
    out = per_column
    if numeric:
        ranges = df.agg(
            *[x for i, f in numeric for x in (F.min(f"`{f.name}`").cast("string").alias(f"lo_{i}"), F.max(f"`{f.name}`").cast("string").alias(f"hi_{i}"))]
        ).select(
            F.explode(
                F.array(*[F.struct(F.lit(i).alias("c"), F.col(f"lo_{i}").alias("lo"), F.col(f"hi_{i}").alias("hi")) for i, _ in numeric])
            ).alias("r")
        ).select("r.*")
        out = per_column.join(F.broadcast(ranges), "c", "left")
    else:
        out = out.select("*", F.lit(None).cast("string").alias("lo"), F.lit(None).cast("string").alias("hi"))
    everything = df.sparkSession.range(len(fields)).select(F.col("id").cast("int").alias("c"))
    return everything.join(out, "c", "left").select(
        names[F.col("c")].alias("column_name"),
        F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
        F.when(is_numeric, F.col("lo")).otherwise(F.col("min_text")).alias("min_value"),
        F.when(is_numeric, F.col("hi")).otherwise(F.col("max_text")).alias("max_value"),
        F.when(is_numeric, F.lit(None)).otherwise(F.col("max_text_length")).cast("int").alias("max_length"),
    )


def spark_map(pairs: list[tuple[int, str]]) -> F.Column:
    """A literal map column from column index to column name."""
    return F.create_map(*[x for i, n in pairs for x in (F.lit(i), F.lit(n))])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
