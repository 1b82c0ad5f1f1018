"""Release files delivered as text lines: routing, quote-blind fields and quote-aware records.

A release is a set of CSV files whose physical lines are stored one per row
(``line_id, file_name, line_number, line``). Files are routed to a payment table by name. Two
readings of a line exist:

* **Quote-blind** (``raw_fields``): split at every comma, quotes kept, no header skipped. This is
  how plain delimited text tables read the files; a comma inside a quoted value shifts every
  later field, and the dispute flag keeps its quotes (``"No"``).
* **Quote-aware** (``csv_fields``): commas inside double quotes do not split, surrounding quotes
  are removed, a doubled quote inside quotes is one quote, a quote left open runs to the end of
  the line, and empty fields are NULL. Only lines with exactly the layout's field count load.

Both are column expressions (``split`` and ``regexp_extract_all``), so parsing runs inside the
JVM, in parallel over the lines, with no Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.layouts import COLUMNS, FILE_PATTERNS, PAYMENT_TABLES, TYPED, field_count

# One CSV field after its separating comma: a quoted value (doubled quotes inside, possibly left
# open to the end of the line) or a run of characters up to the next comma. Lines are read with a
# comma in front, so every field, the first and empty ones included, starts with its own comma and
# no match is empty. Possessive quantifiers keep the regex engine from backtracking on long text.
CSV_FIELD = r',("(?:[^"]++|"")*+(?:"|$)|[^,]*)'
QUOTED_BODY = r'^"((?:[^"]++|"")*+)"?$'
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def glob_regex(pattern: str) -> str:
    """Anchored regex for a file-name glob where ``*`` matches any text."""
    return "^" + ".*".join(re.escape(p) for p in pattern.split("*")) + "$"


def route(file_name: Column | str = "file_name") -> Column:
    """The payment table a release file loads into, NULL for files that hold no records."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    out = None
    for table in PAYMENT_TABLES:
        cond = c.rlike(glob_regex(FILE_PATTERNS[table]))
        out = F.when(cond, F.lit(table)) if out is None else out.when(cond, F.lit(table))
    return out


def expected_fields(target: Column | str = "target") -> Column:
    c = F.col(target) if isinstance(target, str) else target
    out = None
    for table in PAYMENT_TABLES:
        cond = c == F.lit(table)
        n = F.lit(field_count(table))
        out = F.when(cond, n) if out is None else out.when(cond, n)
    return out


def lines_of(lines: DataFrame, table: str) -> DataFrame:
    """The lines of the files that route to one table."""
    return lines.filter(F.col("file_name").rlike(glob_regex(FILE_PATTERNS[table])))


def raw_fields(line: Column | str = "line") -> Column:
    """Quote-blind fields: every comma splits, quotes and spaces are kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, ",", -1)


def raw_field(fields: Column, position: int) -> Column:
    """The 1-based field of a quote-blind split, NULL when the line is shorter."""
    return F.get(fields, position - 1)


def plain_decimal(text: Column, precision: int, scale: int) -> Column:
    """A plain decimal number as ``decimal(precision, scale)``; anything else, or overflow, is NULL."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))


def csv_tokens(line: Column | str = "line") -> Column:
    """Quote-aware raw tokens of a line, quotes still in place; an empty line has one token."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(CSV_FIELD), 1)


def csv_value(token: Column) -> Column:
    """The value of one token: quotes removed, doubled quotes undone, empty text as NULL."""
    body = F.when(
        token.startswith('"'), F.replace(F.regexp_extract(token, QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    ).otherwise(token)
    return F.when(body != F.lit(""), body)


def csv_fields(line: Column | str = "line") -> Column:
    """Quote-aware field values of a line."""
    return F.transform(csv_tokens(line), csv_value)


def typed_columns(fields: Column, table: str) -> list[Column]:
    """The layout's columns from an array of parsed values; bad numbers become NULL."""
    typed = TYPED[table]
    out = []
    for i, name in enumerate(COLUMNS[table]):
        v = F.get(fields, i)
        t = typed.get(name)
        if t is None:
            out.append(v.alias(name))
        elif t.typeName() == "decimal":
            out.append(plain_decimal(F.trim(v), t.precision, t.scale).alias(name))
        else:
            out.append(F.when(F.trim(v).rlike(r"^[+-]?[0-9]+$"), F.trim(v).try_cast(t)).alias(name))
    return out


def parse_release(lines: DataFrame, *keep: str) -> DataFrame:
    """Route and parse record lines: ``line_id, file_name, line_number, target, fields, field_count,
    expected_count, is_header, line`` and the columns to ``keep``. Lines of files that hold no records
    are dropped."""
    routed = lines.withColumn("target", route()).filter(F.col("target").isNotNull())
    return routed.select(
        "line_id",
        "file_name",
        "line_number",
        "target",
        csv_fields("line").alias("fields"),
        F.col("line_number").eqNullSafe(1).alias("is_header"),
        "line",
        *keep,
    ).select(
        "*",
        F.size("fields").alias("field_count"),
        expected_fields("target").alias("expected_count"),
    )
