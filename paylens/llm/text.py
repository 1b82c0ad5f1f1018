"""Column expressions over whole texts: words, hashed word windows and their counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: the blank and the characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text in order; a NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def window_hashes(tokens: Column, width: int) -> Column:
    """A 64-bit hash of every run of ``width`` consecutive words; empty if there are fewer."""
    return F.when(
        F.size(tokens) >= width,
        F.transform(
            F.sequence(F.lit(1), F.size(tokens) - (width - 1)),
            lambda i: F.xxhash64(F.slice(tokens, i, width)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def repeated_words(hashes: Column, width: int) -> Column:
    """Words that lie in a window found at least twice, given the hashes of all windows in order."""

    def covered(positions: Column) -> Column:
        steps = F.transform(
            positions,
            lambda p, i: F.when(i == 0, F.lit(width)).otherwise(
                F.least(F.lit(width), p - F.get(positions, i - 1))
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(order: Column) -> Column:
        same = lambda entry, other: F.coalesce(entry["h"] == F.get(order, other)["h"], F.lit(False))
        found = F.filter(order, lambda entry, i: same(entry, i - 1) | same(entry, i + 1))
        return bind(F.array_sort(F.transform(found, lambda entry: entry["i"])), covered)

    def count(windows: Column) -> Column:
        order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(bind(order, repeated))

    return bind(hashes, count)
