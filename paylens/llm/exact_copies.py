"""Exact copies of texts, found with a blocked Bloom filter over the hashes of all texts.

The first pass marks the filter bits that two or more documents set. The second tests every
document: if one of its bits was set once only, its text is unique, and the row passes straight
through. Only the rows that may be repeated are compared, by the SHA-256 of their whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.staging import stage

#: Bits and bytes of one block, the size of Spark's bitmap functions.
BLOCK_BITS, BLOCK_BYTES = 32768, 4096
BITS_PER_ROW = 16


def _positions(key: Column) -> Column:
    """The bits of a text within its block: two independent draws."""
    return F.array(*(F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(BLOCK_BITS)) for salt in (1, 2)))


def repeated_bits(hashed: DataFrame, blocks: int) -> DataFrame:
    """Bitmaps ``(block, bits)`` of the filter bits that at least two rows set."""
    bit = F.explode(F.array_distinct(_positions(F.col("text_sha256")))).alias("bit")
    counts = hashed.select(_block(blocks).alias("block"), bit).groupBy("block", "bit").count()
    return counts.filter("count > 1").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("text_sha256"), F.lit(blocks))


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) != 0


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", filter_bytes: int = 256 << 20) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest ``key`` stays. A NULL text counts as empty. Rows that
    repeat a key and its text share its verdict; a NULL key stays only if the whole group has none.
    Input columns with the names of the result's are replaced.

    ``filter_bytes`` bounds the broadcast filter. In a corpus too large for it, more unique rows are
    compared than need be; the result is the same.
    """
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    rows = docs.drop(*added).withColumn("text_sha256", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    hashed = stage(rows.select(F.col(key).alias("_key"), "text_sha256"), "text-hashes")
    blocks = min(hashed.count() * BITS_PER_ROW // BLOCK_BITS + 1, max(filter_bytes // BLOCK_BYTES, 1))
    bits = stage(repeated_bits(hashed, blocks), "repeated-bits")

    def tested(df: DataFrame) -> DataFrame:
        """``df`` with ``_maybe``: whether another row may have the same text."""
        known = F.broadcast(bits.withColumnRenamed("block", "_block").withColumnRenamed("bits", "_bits"))
        hits = [_is_set(F.col("_bits"), _positions(F.col("text_sha256"))[i]) for i in (0, 1)]
        joined = df.join(known, _block(blocks) == F.col("_block"), "left")
        return joined.withColumn("_maybe", F.coalesce(hits[0] & hits[1], F.lit(False))).drop("_block", "_bits")

    groups = (
        tested(hashed)
        .filter("_maybe")
        .groupBy(F.col("text_sha256").alias("_sha"))
        .agg(F.max("_key").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    groups = stage(groups, "copy-groups")
    marked = tested(rows)
    unique = marked.filter("NOT _maybe").withColumns(
        {"keep_id": F.col(key), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}
    )
    compared = marked.filter("_maybe").join(groups, F.col("text_sha256") == F.col("_sha"), "left")
    compared = compared.withColumns(
        {
            "keep_id": F.when(F.col("_sha").isNull(), F.col(key)).otherwise(F.col("keep_id")),
            "group_size": F.coalesce("group_size", F.lit(1).cast("long")),
        }
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("keep_id")))
    columns = [c for c in rows.columns if c != "text_sha256"] + added
    return unique.select(columns).unionByName(compared.select(columns))
