"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step before it kept, written
as Parquet and read again, and returns documents with the same columns; the last returns the places
of their pieces in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import bin_packing, exact_copies, near_copies, quality_rules, source_mix
from paylens.llm.queries import tokenizer_path
from paylens.llm.staging import stage
from paylens.llm.text import word_count
from paylens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a source that mostly does."""
    return quality_rules.apply_host_rules(quality_rules.measure(docs)).filter("kept").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_copies.mark_copies(docs).filter("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    copies = near_copies.near_copies(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(stage(copies, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources have their target shares of the words."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    plan = source_mix.plan_mix(stage(sized.drop("document"), "document-sizes"))
    mixed = source_mix.apply_mix(sized, plan).filter("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return bin_packing.pack_documents(bin_packing.token_counts(docs.select("doc_id", "text"), tokenizer_path()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
