"""Conversations as training texts, with typed content parts, attachments and a loss mask.

A message holds parts in order: text, images, audio clips and documents. A visitor turns each part
into what the text shows for it. Text is escaped so that it cannot spell a control string, and an
attachment becomes a placeholder, recorded with its reference and the number of tokens that a model
puts in its place. Everything is a column expression, so whole conversations stay in the JVM.

A conversation is one training text, hence one row: its messages are sorted in a single task, which
spills, and the joined text must fit Spark's 2 GB for a value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.llm.text import bind

START, SAYS, END = "<|start|>", "<|says|>", "<|end|>"
#: The attachments that a text can hold, each shown as its name in control brackets.
ATTACHMENTS = ("image", "audio", "document")
PART = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

#: Control strings begin like this: ours, and those of the common chat templates. Backslashes after
#: the bracket are part of the match, so escaping adds one and unescaping takes one away.
ESCAPABLE = r"<\\*(?=\||/?s>)|\[\\*(?=/?INST\])"
ESCAPED = r"(<\\*)\\(?=\||/?s>)|(\[\\*)\\(?=/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` gives it back. NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), ESCAPABLE, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


@dataclass(frozen=True)
class PartVisitor:
    """What the formatted text shows for each type of part, and how many tokens an attachment takes.

    ``visit`` calls the method named like the part's type. Override one to fit another model. A part
    of any other type, or of none, is read as text. Unknown measures count as the least size.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def text(self, part: Column) -> tuple[Column, Column]:
        return escape(part["text"]), F.lit(None)

    def image(self, part: Column) -> tuple[Column, Column]:
        side = lambda pixels: F.greatest(F.ceil(F.coalesce(pixels, F.lit(1)) / self.patch_pixels), F.lit(1))
        return self.placeholder("image"), side(part["width"]) * side(part["height"])

    def audio(self, part: Column) -> tuple[Column, Column]:
        seconds = F.coalesce(part["seconds"], F.lit(0.0))
        return self.placeholder("audio"), F.greatest(F.ceil(seconds * self.tokens_per_second), F.lit(1))

    def document(self, part: Column) -> tuple[Column, Column]:
        pages = F.greatest(F.coalesce(part["pages"], F.lit(1)), F.lit(1))
        return self.placeholder("document"), pages * self.tokens_per_page

    @staticmethod
    def placeholder(kind: str) -> Column:
        return F.lit(f"<|{kind}|>")

    def visit(self, part: Column) -> Column:
        """``struct(shown, type, uri, tokens)``; ``tokens`` is NULL for text."""

        def seen(kind: str) -> Column:
            shown, tokens = getattr(self, kind)(part)
            return F.struct(
                shown.alias("shown"), F.lit(kind).alias("type"), part["uri"].alias("uri"), tokens.cast("long").alias("tokens")
            )

        result = seen("text")
        for kind in ATTACHMENTS:
            result = F.when(part["type"] == kind, seen(kind)).otherwise(result)
        return result


def text_part(text: Column) -> Column:
    """The parts of a message that is plain text."""
    fields = [F.lit("text").alias("type"), text.alias("text")]
    return F.array(F.struct(*fields, *(F.lit(None) for _ in range(5))).cast(PART))


def _spans(parts: Column) -> Column:
    """Place and size in bytes of each text among the visited ``parts`` of a message."""
    before = lambda i: F.aggregate(F.slice(parts, 1, i), F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["shown"]))
    placed = F.transform(
        parts,
        lambda p, i: F.struct(
            before(i).alias("start"), F.octet_length(p["shown"]).cast("long").alias("length"), p["tokens"].isNull().alias("text")
        ),
    )
    texts = F.filter(placed, lambda s: s["text"] & (s["length"] > 0))
    return F.transform(texts, lambda s: F.struct(s["start"], s["length"]))


def format_chats(
    messages: DataFrame, key: str = "conv_id", learn: tuple[str, ...] = ("assistant",), visitor: PartVisitor = PartVisitor()
) -> DataFrame:
    """One training text for each conversation of ``messages (key, turn, role, parts)``.

    Returns the key and

    * ``formatted``, the text;
    * ``loss``, the places in it that a model learns to write: ``struct(start, length)`` in bytes of
      UTF-8, from 0, for every text of the roles in ``learn``, without markers and attachments;
    * ``attachments``, ``struct(type, uri, tokens)`` in the order of their placeholders;
    * ``attachment_tokens``, the tokens by which the placeholders grow.

    Messages follow their ``turn``, NULL first; equal turns follow what is shown. A missing role, text
    or list of parts is empty, repeated rows are repeated messages, and rows with a NULL key are one
    conversation. Other columns are left out.
    """
    visited = F.transform(F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>")), visitor.visit)
    rows = messages.select(F.col(key).alias("_key"), F.col("turn").alias("_turn"), F.col("role").alias("_role"), visited.alias("_parts"))
    head = F.concat(F.lit(START), escape(F.col("_role")), F.lit(SAYS))
    body = F.array_join(F.transform("_parts", lambda p: p["shown"]), "")
    learned = F.coalesce(F.col("_role").isin(*learn), F.lit(False))
    files = F.filter("_parts", lambda p: p["tokens"].isNotNull())
    rows = rows.select(
        "_key",
        "_turn",
        F.octet_length(head).alias("_head"),
        F.concat(head, body, F.lit(END)).alias("_shown"),
        F.when(learned, _spans(F.col("_parts"))).otherwise(F.array()).alias("_spans"),
        F.transform(files, lambda p: F.struct(p["type"], p["uri"], p["tokens"])).alias("_files"),
    )
    order = Window.partitionBy("_key").orderBy("_turn", "_shown")
    before = F.sum(F.octet_length("_shown")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(before, F.lit(0)) + F.col("_head")
    placed = rows.withColumns({"_place": F.row_number().over(order), "_start": start})
    spans = F.transform("_spans", lambda s: F.struct((s["start"] + F.col("_start")).alias("start"), s["length"].alias("length")))
    entry = F.struct("_place", "_shown", spans.alias("_spans"), "_files")
    chats = placed.groupBy("_key").agg(F.sort_array(F.collect_list(entry)).alias("_rows"))
    field = lambda name: F.transform("_rows", lambda r: r[name])
    chats = chats.select(
        F.col("_key").alias(key),
        F.array_join(field("_shown"), "").alias("formatted"),
        F.flatten(field("_spans")).alias("loss"),
        F.flatten(field("_files")).alias("attachments"),
    )
    tokens = F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])
    return chats.withColumn("attachment_tokens", tokens)


def read_turns(formatted: Column) -> Column:
    """The messages of a formatted text: ``array<struct(role, texts)>``.

    An attachment stands between two of the ``texts``, so there is one more of them.
    """
    between = rf"<\|(?:{'|'.join(ATTACHMENTS)})\|>"

    def read(turn: Column) -> Column:
        role, body = (F.get(F.split(turn, r"<\|says\|>"), i) for i in (0, 1))
        texts = F.transform(F.split(body, between), unescape)
        return F.struct(unescape(F.substring(role, len(START) + 1, 2**31 - 1)).alias("role"), texts.alias("texts"))

    turns = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), read)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""

    def cut(data: Column) -> Column:
        piece = lambda s: F.substring(data, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string")
        return F.array_join(F.transform(loss, lambda s: unescape(piece(s))), "")

    return bind(formatted.cast("binary"), cut)
