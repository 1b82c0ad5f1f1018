"""Histogram, box-plot and kernel-density figures computed over whole tables.

Plots of payment amounts need only a few numbers per bin, box or grid cell. Those numbers are
computed where the data lives: one aggregation finds the range (a single row of statistics that
the Spark driver reads), bin indexes are then literal arithmetic inside the scan, and counts per
bin are a grouped aggregation. Nothing but the figures leaves the executors.

Quantiles are exact (``percentile``, linear interpolation at position ``(n-1)*q``), which keeps
a per-value count map per group: cheap for whole-dollar amounts, whose distinct values are few.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SQRT_2PI = math.sqrt(2.0 * math.pi)


def bin_index(value: F.Column, lo: float, width: float, bins: int) -> F.Column:
    """1-based equal-width bin of ``value``; bin i is [lo+(i-1)w, lo+iw) and the last bin is closed.

    The quotient is corrected against the same double-precision bounds that ``histogram`` reports,
    so a value on an edge always falls into the bin whose lower edge it equals.
    """
    if width <= 0:
        return F.lit(1)
    v = value.cast("double")
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)) + 1, F.lit(1)), F.lit(bins))
    lower = F.lit(lo) + (guess - 1) * F.lit(width)
    upper = F.lit(lo) + guess * F.lit(width)
    fixed = F.when((v < lower) & (guess > 1), guess - 1).when((v >= upper) & (guess < bins), guess + 1).otherwise(guess)
    return fixed.cast("int")


def histogram(spark: SparkSession, values: DataFrame, col: str, bins: int, lo: float, hi: float) -> DataFrame:
    """``bin, lo, hi, n`` for ``bins`` equal-width bins over [lo, hi], empty bins included."""
    width = (hi - lo) / bins
    counts = values.groupBy(bin_index(F.col(col), lo, width, bins).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if width > 0:
        edges = edges.select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        )
    else:
        edges = edges.select("bin", F.lit(float(lo)).alias("lo"), F.lit(float(lo)).alias("hi"))
    return edges.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def range_stats(values: DataFrame, col: str, quartiles: bool = False):
    """Single-row statistics: count, min, max and, if asked, the exact first and third quartiles."""
    aggs = [F.count(F.col(col)).alias("n"), F.min(col).cast("double").alias("mn"), F.max(col).cast("double").alias("mx")]
    if quartiles:
        aggs.append(F.percentile(F.col(col), [0.25, 0.75]).alias("q"))
    return values.agg(*aggs).first()


def fixed_histogram(spark: SparkSession, values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram between the smallest and largest value; no values, no rows."""
    stats = range_stats(values, col)
    if stats["n"] == 0:
        return _empty_histogram(spark)
    return histogram(spark, values, col, bins, stats["mn"], stats["mx"])


def auto_bins(n: int, mn: float, mx: float, q1: float, q3: float, max_bins: int) -> int:
    """Freedman-Diaconis bin count: width 2*IQR*n^(-1/3), between 1 and ``max_bins``."""
    width = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    if width <= 0 or mx - mn <= 0:
        return 1
    return int(min(max(math.ceil((mx - mn) / width), 1), max_bins))


def auto_histogram(spark: SparkSession, values: DataFrame, col: str, max_bins: int) -> DataFrame:
    """Equal-width histogram with the Freedman-Diaconis bin count."""
    stats = range_stats(values, col, quartiles=True)
    if stats["n"] == 0:
        return _empty_histogram(spark)
    q1, q3 = stats["q"]
    bins = auto_bins(stats["n"], stats["mn"], stats["mx"], q1, q3, max_bins)
    return histogram(spark, values, col, bins, stats["mn"], stats["mx"])


def _empty_histogram(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "bin int, lo double, hi double, n long")


def box_stats(values: DataFrame, col: str, by: str, interpolate: bool = True) -> DataFrame:
    """Tukey box figures per group: ``by, n, q1, median, q3, lower_whisker, upper_whisker, outliers``.

    Rows are counted once per distinct value; all figures come from those counts, which are few for
    whole-dollar amounts. Quartiles interpolate between values, or else are values themselves.
    Whiskers are the most extreme values within 1.5 IQR of the box; outliers lie beyond.
    """
    counts = values.groupBy(by, F.col(col).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    group = Window.partitionBy(by)
    ranked = counts.select(by, "v", "c", F.sum("c").over(group).alias("n"), F.sum("c").over(group.orderBy("v")).alias("upto"))
    names = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    if interpolate:
        quartiles = {k: F.percentile("v", F.lit(q), F.col("c")).over(group) for k, q in names.items()}
    else:
        quartiles = {k: F.min(F.when(F.col("upto") >= q * F.col("n"), F.col("v"))).over(group) for k, q in names.items()}
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = F.col("v").between(F.col("q1") - reach, F.col("q3") + reach)
    return ranked.withColumns(quartiles).groupBy(by, "n", *names).agg(
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("c"))).alias("outliers"),
    )


def _phi(z: F.Column) -> F.Column:
    return F.exp(-(z * z) / 2.0) / F.lit(SQRT_2PI)


def density_grid(
    spark: SparkSession, weights: DataFrame, by: str, x: str, y: str, w: str, grid: int = 100
) -> DataFrame:
    """Gaussian kernel density per group on a ``grid`` x ``grid`` lattice over the data range.

    ``weights`` holds distinct points with their multiplicity ``w``. Bandwidths follow Scott's
    rule per axis (``s * n^(-1/6)``, ``s`` the sample standard deviation of the points counted
    with multiplicity). The product kernel is separable, so the sum is taken one axis at a time:
    per (group, grid x, distinct y) and then per (group, grid x, grid y). Work grows with the
    number of distinct points times the grid size, not with the number of rows. Groups with
    fewer than two points or a zero bandwidth get no rows. The per-group figures read by the
    Spark driver are one row per group.
    """
    wc = F.col(w)
    first = weights.groupBy(by).agg(
        F.sum(wc).alias("n"),
        (F.sum(wc * F.col(x)) / F.sum(wc)).alias("mx"),
        (F.sum(wc * F.col(y)) / F.sum(wc)).alias("my"),
        F.min(x).alias("x0"),
        F.max(x).alias("x1"),
        F.min(y).alias("y0"),
        F.max(y).alias("y1"),
    )
    spread = (
        weights.join(F.broadcast(first.select(by, "mx", "my")), by, "inner")
        .groupBy(by)
        .agg(
            F.sum(wc * (F.col(x) - F.col("mx")) * (F.col(x) - F.col("mx"))).alias("ssx"),
            F.sum(wc * (F.col(y) - F.col("my")) * (F.col(y) - F.col("my"))).alias("ssy"),
        )
    )
    params = []
    for s in first.join(spread, by, "inner").collect():
        n = s["n"]
        if n < 2:
            continue
        sx = (s["ssx"] / (n - 1)) ** 0.5
        sy = (s["ssy"] / (n - 1)) ** 0.5
        if s["x0"] == s["x1"] or s["y0"] == s["y1"]:
            continue
        shrink = n ** (-1.0 / 6.0)
        params.append((s[by], n, sx * shrink, sy * shrink, s["x0"], s["x1"], s["y0"], s["y1"]))
    if not params:
        return spark.createDataFrame([], f"{by} int, i int, j int, x double, y double, density double")

    step = grid - 1
    lattice = spark.createDataFrame(params, f"{by} int, n long, hx double, hy double, x0 double, x1 double, y0 double, y1 double")
    cells = F.explode(F.sequence(F.lit(0), F.lit(step))).alias("k")
    grid_x = F.broadcast(
        lattice.select(by, "hx", "x0", "x1", cells).select(
            by, F.col("k").alias("i"), "hx", (F.col("x0") + F.col("k") * (F.col("x1") - F.col("x0")) / step).alias("gx")
        )
    )
    grid_y = F.broadcast(
        lattice.select(by, "n", "hx", "hy", "y0", "y1", cells).select(
            by, F.col("k").alias("j"), "n", "hx", "hy", (F.col("y0") + F.col("k") * (F.col("y1") - F.col("y0")) / step).alias("gy")
        )
    )
    along_x = (
        weights.join(grid_x, by, "inner")
        .groupBy(by, "i", "gx", y)
        .agg(F.sum(wc * _phi((F.col("gx") - F.col(x)) / F.col("hx"))).alias("cx"))
    )
    dens = (
        along_x.join(grid_y, by, "inner")
        .groupBy(by, "i", "j", "gx", "gy", "n", "hx", "hy")
        .agg(F.sum(F.col("cx") * _phi((F.col("gy") - F.col(y)) / F.col("hy"))).alias("s"))
    )
    return dens.select(
        by,
        "i",
        "j",
        F.col("gx").alias("x"),
        F.col("gy").alias("y"),
        (F.col("s") / (F.col("n") * F.col("hx") * F.col("hy"))).alias("density"),
    )
