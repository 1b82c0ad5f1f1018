"""Mixing the documents of several sources to target weights, with repeats where a source is short.

Each source gets a target size from its weight, and each of its documents a number of expected
copies, which grows with the length of the text: long texts are scarce, and teach what short ones
can't. A document first gets the whole copies that are certain; the rest of the target is filled by
Pareto order sampling: every document draws random odds, divided by the odds of its own inclusion
probability, and those with the smallest ratio are taken until the target is met. The draws come
from a hash of the document's key, so reruns agree, and a document can be judged from its own row
and one row about its source and length: no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from paylens.llm.staging import stage

#: The order ratio is cut into this many steps; a source's cut-off falls on one of them.
STEPS = 1 << 16


def _level(total: Column, limits: Column, limit: str, weight: str, within: WindowSpec, *ties: str) -> Column:
    """The ``u`` for which ``least(u * weight, limit)`` adds up to ``total`` over a window's rows.

    ``limits`` is the sum of all limits. Rows reach their limit in order of limit by weight. Of the
    levels that follow if a row and all after it stay below theirs, the right one is the highest.
    """
    order = within.orderBy(F.try_divide(limit, weight).desc(), *ties).rowsBetween(Window.unboundedPreceding, 0)
    return F.try_divide(total - limits + F.sum(limit).over(order), F.sum(weight).over(order))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeat: float) -> DataFrame:
    """Adds ``target`` to ``mix_source, source_size``: the total shared by weight, at most ``max_repeat`` sizes.

    Sources take the weights in turn in code point order, NULL last. What a source cannot use is
    shared out again among the others. One short row per source goes through one task.
    """
    every = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(every.orderBy(F.col("mix_source").asc_nulls_last())) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), turn % len(weights))
    ranked = sizes.withColumns({"_weight": weight, "_limit": max_repeat * F.col("source_size").cast("double")})
    ranked = ranked.withColumn("_total", F.sum("source_size").over(every).cast("double"))
    level = _level(F.col("_total"), max_repeat * F.col("_total"), "_limit", "_weight", every, "mix_source")
    unit = F.max("_level").over(every)
    return ranked.withColumn("_level", level).select(*sizes.columns, F.least(unit * F.col("_weight"), "_limit").alias("target"))


def length_class(size: Column) -> Column:
    """Number of binary digits of a size; 0 for none."""
    return F.when(size > 0, F.length(F.bin(size))).otherwise(0)


def _step(key: str, seed: int) -> Column:
    """Place of a document in its source's order: its random odds over its inclusion odds, in steps."""
    draw = (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    random, chosen = draw * (1 - F.col("share")), (1 - draw) * F.col("share")
    return F.floor(F.lit(STEPS) * random / (random + chosen)).cast("int")


def plan_mix(
    sized: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    weights: tuple[float, ...] = (1, 2, 3),
    max_repeat: int = 3,
    length_power: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """One row per source and class of length:
    ``mix_source, mix_length, source_size, target, whole, share, last_step``.

    ``whole`` copies of every such document are certain, ``share`` is the probability of one more,
    and ``last_step`` is the place in the source's order up to which documents get it. Expected
    copies grow with the length to the power of ``length_power``, up to ``max_repeat``. ``sized`` is
    read twice.
    """
    sized = sized.select(key, F.col(source).cast("string").alias("_source"), F.coalesce(size, F.lit(0)).cast("long").alias("_size"))
    sized = sized.withColumn("_length", length_class(F.col("_size")))
    totals = sized.groupBy(F.col("_source").alias("mix_source"), F.col("_length").alias("mix_length")).agg(F.sum("_size").alias("words"))
    totals = stage(totals, "source-lengths")
    targets = source_targets(totals.groupBy("mix_source").agg(F.sum("words").alias("source_size")), weights, max_repeat)

    # Within a source, the target is shared by the classes of length just as the total is by the sources.
    own = Window.partitionBy("mix_source")
    favour = F.pow(F.lit(2.0), length_power * F.col("mix_length"))
    classes = totals.join(targets.withColumnRenamed("mix_source", "_of"), F.col("mix_source").eqNullSafe(F.col("_of"))).drop("_of")
    classes = classes.withColumns({"_weight": favour * F.col("words"), "_limit": max_repeat * F.col("words").cast("double")})
    level = _level(F.col("target"), max_repeat * F.col("source_size"), "_limit", "_weight", own, "mix_length")
    copies = F.when(F.col("words") > 0, F.least(F.max("_level").over(own) * favour, F.lit(float(max_repeat)))).otherwise(0.0)
    classes = classes.withColumn("_level", level).withColumn("_copies", copies).withColumn("whole", F.floor("_copies").cast("int"))
    certain = F.sum(F.col("whole") * F.col("words")).over(own)
    classes = classes.withColumns({"share": F.col("_copies") - F.col("whole"), "wanted": F.col("target") - certain})
    classes = stage(classes.select("mix_source", "mix_length", "source_size", "target", "whole", "share", "wanted"), "source-shares")

    same = F.col("_source").eqNullSafe(F.col("mix_source")) & (F.col("_length") == F.col("mix_length"))
    steps = sized.join(classes.filter("share > 0"), same).groupBy("mix_source", _step(key, seed).alias("step"))
    steps = steps.agg(F.sum("_size").alias("words"), F.first("wanted").alias("wanted"))
    upto = F.sum("words").over(own.orderBy("step"))
    nearest = steps.withColumn("miss", F.abs(upto - F.col("wanted"))).filter(F.col("miss") < F.col("wanted"))
    cuts = nearest.groupBy(F.col("mix_source").alias("_of")).agg(F.min_by("step", F.struct("miss", "step")).alias("last_step"))
    planned = classes.join(cuts, F.col("mix_source").eqNullSafe(F.col("_of")), "left").drop("_of", "wanted")
    return stage(planned.withColumn("last_step", F.coalesce("last_step", F.lit(-1))), "source-mix")


def apply_mix(
    docs: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size", seed: int = 0
) -> DataFrame:
    """``docs`` with the columns of the plan and ``copies``, how often the mix takes each.

    Use the ``seed`` of the plan and the same sizes. Rows that repeat a key and a size get equal
    numbers of copies. A NULL source is a source of its own; a document without words is not taken.
    """
    placed = docs.withColumn("_length", length_class(F.coalesce(size, F.lit(0)))).drop(*plan.columns, "copies")
    same = F.col(source).eqNullSafe(F.col("mix_source")) & (F.col("_length") == F.col("mix_length"))
    extra = (F.col("share") > 0) & (_step(key, seed) <= F.col("last_step"))
    joined = placed.join(plan, same, "left").drop("_length")
    return joined.withColumn("copies", F.col("whole") + F.when(extra, 1).otherwise(0))
