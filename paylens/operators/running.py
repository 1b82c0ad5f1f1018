"""Running totals per key that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(value)`` sends every row of a key to one task, so a key
holding a third of the data becomes one straggler task. Here the ordering value is cut into
ranges at approximate quantiles of the whole column (a bounded list of boundaries, fetched once),
and the window runs per ``(key, range)``. A second, small window over the per-range totals gives
each range the sum of all ranges before it, and one join adds that offset back. The result is
exact; only the work split depends on the approximate boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most ranges that one expression tells apart.
MOST_RANGES = 512


def default_ranges(df: DataFrame) -> int:
    """As many ranges as a shuffle has partitions, so a key that holds most rows fills them all."""
    return min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MOST_RANGES)


def range_boundaries(df: DataFrame, order: str, ranges: int, accuracy: int = 10000) -> list:
    """Sorted distinct approximate quantiles that cut ``order`` into about ``ranges`` parts."""
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    row = df.select(F.percentile_approx(F.col(order), probs, accuracy).alias("b")).first()
    values = row["b"] if row is not None and row["b"] is not None else []
    return sorted(set(v for v in values if v is not None))


def range_index(col: Column, boundaries: Sequence) -> Column:
    """Number of boundaries strictly below the value, as a balanced comparison tree."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(col > F.lit(boundaries[mid - 1]), build(mid, hi)).otherwise(build(lo, mid - 1))

    return build(0, len(boundaries)).cast("int")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Sequence[str],
    descending: bool = False,
    ranges: int | None = None,
    sample_from: DataFrame | None = None,
    combine: bool = False,
) -> DataFrame:
    """Add ``before_<s>`` and ``total_<s>`` for each column ``s`` in ``sums``.

    ``df`` holds one row per ``(keys, order)`` value with non-NULL ``order``. ``before_<s>`` sums
    ``s`` over the rows of the same key that come strictly earlier in the order (ascending, or
    descending when asked); ``total_<s>`` sums it over the whole key.

    The range boundaries are quantiles of ``order`` in ``df``, or in ``sample_from`` when given:
    typically the raw rows that ``df`` aggregates, whose quantiles cost one scan instead of a
    second evaluation of the aggregation. Boundaries only balance the work; results are exact
    whatever they are.

    With ``combine``, ``df`` may repeat ``(keys, order)`` and the ``sums`` are added up per value
    first, before any of them is shuffled: a value that one key repeats many times moves as one row
    per task.
    """
    keys = list(keys)
    boundaries = range_boundaries(df if sample_from is None else sample_from, order, ranges or default_ranges(df))
    part = range_index(F.col(order), boundaries)
    if descending:
        part = F.lit(len(boundaries)) - part
    with_part = df.withColumn("_range", part)
    if combine:
        with_part = with_part.groupBy(*keys, "_range", order).agg(*[F.sum(s).alias(s) for s in sums])

    order_col = F.col(order).desc() if descending else F.col(order).asc()
    inner = Window.partitionBy(*keys, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = with_part.withColumns({f"_in_{s}": F.coalesce(F.sum(s).over(inner), F.lit(0)) for s in sums})

    per_range = with_part.groupBy(*keys, "_range").agg(*[F.sum(s).alias(f"_r_{s}") for s in sums])
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = per_range.select(
        *keys,
        "_range",
        *[F.coalesce(F.sum(f"_r_{s}").over(earlier), F.lit(0)).alias(f"_off_{s}") for s in sums],
        *[F.sum(f"_r_{s}").over(whole).alias(f"total_{s}") for s in sums],
    )
    joined = within.join(offsets, on=[*keys, "_range"], how="inner")
    return joined.select(
        *(df.columns if not combine else [*keys, order, *sums]),
        *[(F.col(f"_in_{s}") + F.col(f"_off_{s}")).alias(f"before_{s}") for s in sums],
        *[F.col(f"total_{s}") for s in sums],
    )
