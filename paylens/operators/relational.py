"""Projections, filters and ranked limits used by the reports.

``top_k`` keeps ``orderBy`` directly above ``limit`` so that Spark plans a per-partition top-k
(``TakeOrderedAndProject``) instead of a full sort: only ``k`` rows per partition reach the final
merge, whatever the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, cols: Sequence[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Select columns and rename some of them."""
    out = df.select(*cols)
    return out.withColumnsRenamed(rename) if rename else out


def filter_label(df: DataFrame, col: str, value: int) -> DataFrame:
    """Keep the rows of one class."""
    return df.filter(F.col(col) == F.lit(value))


def filter_below(df: DataFrame, col: str, bound) -> DataFrame:
    """Strict upper bound; NULL values are dropped."""
    return df.filter(F.col(col) < F.lit(bound))


def filter_null(df: DataFrame, col: str, keep_null: bool = False) -> DataFrame:
    return df.filter(F.col(col).isNull() if keep_null else F.col(col).isNotNull())


def filter_not_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop NULL and empty values; anything else, spaces included, is kept."""
    return df.filter(F.col(col).isNotNull() & (F.col(col) != F.lit("")))


def filter_exceeds(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where ``a`` is present and strictly greater than ``b`` (NULL on either side drops)."""
    return df.filter(F.col(a).isNotNull() & (F.col(a) > F.col(b)))


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``rows``: the number of rows, from one aggregation."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def complete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any (or any listed) column."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in the given order, planned as a distributed top-k."""
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int = 3, order: Sequence[Column] | None = None) -> DataFrame:
    """First ``n`` rows, in a stated order when one is given."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def sort_desc(df: DataFrame, by: str, tie: str) -> DataFrame:
    """Full sort, largest first (NULL last), ties broken by ``tie`` ascending."""
    return df.orderBy(F.col(by).desc_nulls_last(), F.col(tie).asc())


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per raw value (NULL is a group), most frequent first."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col(col).asc_nulls_last())
