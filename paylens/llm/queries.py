"""The corpus operators applied to whole stored tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import (
    bin_packing,
    exact_copies,
    lexical_search,
    masked_scoring,
    near_copies,
    quality_rules,
    repeated_spans,
    source_mix,
    token_shards,
    url_filter,
    warc_archive,
)
from paylens.llm.staging import fresh_path, stage
from paylens.llm.text import word_count
from paylens.sources.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and the verdict of each document, with its source as the host."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    measured = quality_rules.measure(docs).drop("text")
    columns = ("doc_id", *quality_rules.MEASURES, "base_failed", "kept")
    return quality_rules.apply_host_rules(measured, host="source").select(*columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to and the one that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    columns = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    return exact_copies.mark_copies(docs).select(*columns)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed.

    A page's path carries the id of the document it shows; that document's label, if it has one,
    labels the page: bad if toxic or of low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    shown = F.expr("try_cast(regexp_extract(url, '/([0-9]+)', 1) AS bigint)")
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("shown"))
    labels = labels.agg(F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    labelled = pages.withColumn("shown", shown).join(labels, "shown", "left").drop("shown")
    verdicts = url_filter.filter_urls(
        labelled, allow=("example.net/en/", "org/fr/"), block=("net/", "example.com/de/")
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "template")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 1, 2 and 3 in turn."""
    docs = read_table(spark, data_dir, "documents")
    sized = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    mixed = source_mix.apply_mix(sized, source_mix.plan_mix(sized))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What WARC archives of all pages hold: each page's payload size, digest and record type."""
    path = fresh_path(spark, "page-archives")
    warc_archive.write_archives(read_table(spark, data_dir, "pages"), path, date="2024-01-01T00:00:00Z")
    records = warc_archive.read_archives(spark, path)
    page = lambda column: F.expr(f"try_cast(regexp_extract({column}, 'page:([^>]*)', 1) AS bigint)")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "valid",
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A stored tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of 512 to 4,096 places."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bin_packing.pack_documents(bin_packing.token_counts(docs, tokenizer_path()))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, as read back from binary shards."""
    path = fresh_path(spark, "token-shards")
    token_shards.write_shards(read_table(spark, data_dir, "documents"), path, tokenizer_path())
    return token_shards.read_documents(spark, path)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of each document under a network trained on all documents."""
    return masked_scoring.score_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes that occur elsewhere too."""
    return repeated_spans.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lexical_search.search(docs, read_table(spark, data_dir, "benchmark"))
