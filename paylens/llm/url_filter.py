"""Filtering URLs by host rules and by templates of their paths that lead to bad pages.

The paths of a host form a tree of segments. Numbers in a segment are variable parts; segment
values that few pages share, and branches whose share of bad pages does not differ from that of
their siblings, are merged into a wildcard. What remains are templates such as ``/en/*``. A
template is rejected if the share of bad pages among its labelled ones, smoothed with the share in
the whole table, is above a limit. Fixed rules for hosts and path starts come first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.staging import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(df: DataFrame, url: str = "url") -> DataFrame:
    """``df`` with ``host`` and ``path``, both empty if the URL is NULL or has no ``://``."""
    address = F.col(url)
    start = F.locate("://", F.coalesce(address, F.lit("")))
    rest = F.when(start > 0, F.substring(address, start + 3, F.char_length(address))).otherwise("")
    part = lambda group: F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", group)
    return df.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def matching_rule(rules: tuple[str, ...]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits the columns ``host`` and ``path``, or NULL."""

    def fits(rule: str) -> Column:
        host, _, path = rule.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)

    ordered = sorted(rules, key=len, reverse=True)
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in ordered), F.lit(None).cast("string"))


def _shape() -> Column:
    """The segments of a path with their numbers as wildcards."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    return F.array_join(F.transform(segments, lambda s: F.regexp_replace(s, "[0-9]+", "*")), "/")


def template_tree(shapes: DataFrame, min_pages: int, min_difference: float) -> DataFrame:
    """``shapes`` with ``template``, its path after variable and similar branches are merged.

    ``shapes`` has ``host, shape, pages, labelled, bad``. The tree is walked from the root, a level
    at a time. A branch keeps its own name if at least ``min_pages`` pages have it and its share of
    bad pages lies ``min_difference`` standard errors or more from that of its siblings together.
    The walk ends where no node is left that has ``min_pages`` pages, some of them good and some
    bad: nothing below can be told apart any more, and all further segments are wildcards.
    """
    tree, depth = shapes.withColumn("template", F.lit("")), 0
    counts = ("pages", "labelled", "bad")
    while True:
        tree = tree.withColumn("segment", F.get(F.split("shape", "/"), F.lit(depth)))
        branches = tree.filter("segment <> ''").groupBy("host", "template", "segment").agg(*(F.sum(c).alias(c) for c in counts))
        parents = branches.groupBy("host", "template").agg(*(F.sum(c).alias(f"all_{c}") for c in counts))
        mixed = (F.col("all_pages") >= min_pages) & (F.col("all_bad") > 0) & (F.col("all_bad") < F.col("all_labelled"))
        parents = stage(parents.filter(mixed), "url-parents")
        if parents.isEmpty():
            break
        others, others_bad = F.col("all_labelled") - F.col("labelled"), F.col("all_bad") - F.col("bad")
        rate = F.try_divide("all_bad", "all_labelled")
        error = F.sqrt(rate * (1 - rate) * (F.try_divide(F.lit(1), "labelled") + F.try_divide(F.lit(1), others)))
        apart = F.abs(F.try_divide("bad", "labelled") - F.try_divide(others_bad, others)) >= min_difference * error
        named = branches.join(parents, ["host", "template"]).filter((F.col("pages") >= min_pages) & apart)
        named = named.select("host", "template", "segment", F.lit(True).alias("named"))
        tree = tree.join(stage(named, "url-branches"), ["host", "template", "segment"], "left")
        part = F.when(F.coalesce("segment", F.lit("")) == "", "").otherwise(
            F.concat(F.lit("/"), F.when(F.col("named"), F.col("segment")).otherwise("*"))
        )
        tree = stage(tree.withColumn("template", F.concat("template", part)).drop("segment", "named"), "url-tree")
        depth += 1
    segments = F.when(F.col("shape") == "", 0).otherwise(F.size(F.split("shape", "/")))
    rest = F.repeat(F.lit("/*"), F.greatest(segments - depth, F.lit(0)))
    return tree.withColumn("template", F.concat("template", rest)).drop("segment")


def filter_urls(
    pages: DataFrame,
    allow: tuple[str, ...] = (),
    block: tuple[str, ...] = (),
    url: str = "url",
    bad: str = "bad",
    max_bad: float = 0.5,
    prior_pages: float = 20.0,
    min_pages: int = 25,
    min_difference: float = 3.0,
) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, template``; no row is dropped.

    ``bad`` is a boolean column, NULL where a page has no label. ``verdict`` is that of the longest
    fitting rule, else ``block`` for pages of a rejected template and ``allow`` for all others, which
    includes NULL and unreadable URLs. Input columns with the names of the result's are replaced.
    """
    added = ["host", "path", "rule", "verdict", "template"]
    parsed = split_url(pages.drop(*(c for c in added if c != url)), url).withColumn("_shape", _shape())
    parsed = stage(parsed, "parsed-urls")
    shapes = parsed.groupBy("host", F.col("_shape").alias("shape")).agg(
        F.count("*").alias("pages"), F.count(bad).alias("labelled"), F.count_if(bad).alias("bad")
    )
    tree = template_tree(stage(shapes, "url-shapes"), min_pages, min_difference)
    labelled, bad_pages = tree.agg(F.sum("labelled"), F.sum("bad")).first()
    prior = (bad_pages or 0) / max(labelled or 0, 1)
    rejected = (
        tree.groupBy("host", "template")
        .agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b"))
        .withColumn("rejected", (F.col("b") + prior * prior_pages) / (F.col("n") + prior_pages) > max_bad)
    )
    judged = tree.select("host", "shape", "template").join(rejected, ["host", "template"])
    judged = stage(judged.select(F.col("host").alias("_host"), F.col("shape").alias("_s"), "template", "rejected"), "url-templates")
    verdicts = reduce(lambda found, rule: found.when(F.col("rule") == rule, "block"), block, F.when(F.lit(False), ""))
    return (
        parsed.join(judged, (F.col("host") == F.col("_host")) & (F.col("_shape") == F.col("_s")), "left")
        .withColumn("rule", matching_rule((*allow, *block)))
        .withColumn("verdict", verdicts.when(F.col("rule").isNull() & F.col("rejected"), "block").otherwise("allow"))
        .select(*(c for c in parsed.columns if c not in ("_shape", "host", "path")), *added)
    )
