"""Telling the few rows that may hold one of some keys from all others, without moving them.

The keys set bits in a table of 64-bit words, each at the place that its hash names. The table is small
enough to send to every task. A row whose bit is not set surely holds none of the keys, so wide rows need
to be shuffled only where theirs is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the filter at most. However many keys there are, it grows no larger.
WORDS = 1 << 20


def _place(key: str) -> tuple[Column, Column]:
    """The word and the bit in it that stand for a key; NULL has a place too."""
    hashed = F.xxhash64(key)
    return F.pmod(F.shiftright(hashed, 6), F.lit(WORDS)), F.pmod(hashed, F.lit(64)).cast("int")


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``key`` is not among ``keys``, and those whose key may be.

    All rows with equal keys are on the same side. A few rows with other keys are on the second side too.
    """
    word, bit = _place(key)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = keys.groupBy(word.alias("_word")).agg(F.bit_or(one).alias("_bits"))
    tested = rows.join(F.broadcast(words), word == F.col("_word"), "left")
    is_set = F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1
    return tuple(tested.filter(side).select(*(F.col(f"`{c}`") for c in rows.columns)) for side in (~is_set, is_set))


def split_repeated(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``key`` no other row has, and the rest, with all rows that share one."""
    return split_by_keys(rows, rows.groupBy(key).count().filter("count > 1"), key)
