from __future__ import annotations

from pyspark.sql import functions as F

from paylens.llm.chat_format import PART, format_chats, learned_text, read_turns, text_part

SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{PART}>"


def part(kind: str | None, text: str | None = None, uri: str | None = None, **measures) -> tuple:
    return (kind, text, uri, *(measures.get(name) for name in ("width", "height", "seconds", "pages")))


def test_attachments_become_placeholders_in_order(spark):
    # A made-up chat about made-up files.
    asked = [part("text", "Look: "), part("image", uri="a.png", width=57, height=28), part("text", " and "), part("audio", uri="b.wav", seconds=2.0)]
    answered = [part("text", "é <|image|>"), part("document", uri="c.pdf", pages=3), part("text", "done")]
    rows = [(1, 0, "user", asked), (1, 1, "assistant", answered)]
    chat = format_chats(spark.createDataFrame(rows, SCHEMA)).first()
    assert chat.formatted == (
        "<|start|>user<|says|>Look: <|image|> and <|audio|><|end|>"
        "<|start|>assistant<|says|>é <\\|image|><|document|>done<|end|>"
    )
    assert [tuple(a) for a in chat.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 50), ("document", "c.pdf", 3072)]
    assert chat.attachment_tokens == 3125
    data = chat.formatted.encode()
    assert [data[s.start : s.start + s.length].decode() for s in chat.loss] == ["é <\\|image|>", "done"]


def test_texts_come_back_whatever_they_spell(spark):
    # Made-up texts that spell control strings, escaped ones and parts of them.
    texts = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|", "<", "[", "\\", "<<|", "[[INST]", "a\n\n", "", None, "s>", "/s>", "😀<|says|>é"]
    roles = ["user", "assistant", "<|end|>", None]
    rows = [(i % 3, i, role, text) for i, (role, text) in enumerate((r, t) for r in roles for t in texts)]
    plain = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    chats = format_chats(plain.withColumn("parts", text_part(F.col("text"))))
    chats = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    for chat in chats.collect():
        mine = [row for row in rows if row[0] == chat.conv_id]
        assert [(t.role, t.texts) for t in chat.turns] == [(role or "", [text or ""]) for *_, role, text in mine]
        assert chat.learned == "".join(text or "" for *_, role, text in mine if role == "assistant")


def test_odd_messages(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, None, None), (None, 2, "user", []), (5, 1, "user", [part(None, "x")]), (5, 1, "user", [part(None, "x")])]
    rows += [(5, None, "assistant", [part("image"), part("video", "y")])]
    extra = spark.createDataFrame(rows, SCHEMA).withColumns({"_key": F.lit(0), "formatted": F.lit("z")})
    found = {r.conv_id: r for r in format_chats(extra).collect()}
    assert found[None].formatted == "<|start|><|says|><|end|><|start|>user<|says|><|end|>"
    said = "<|start|>user<|says|>x<|end|>"
    assert found[5].formatted == f"<|start|>assistant<|says|><|image|>y<|end|>{said}{said}"
    assert found[5].attachment_tokens == 1


def test_a_long_conversation(spark):
    rows = spark.range(20000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), text_part(F.repeat(F.lit("wörd "), 20)).alias("parts")
    )
    chat = format_chats(rows).select(F.size("loss"), F.length(learned_text(F.col("formatted"), F.col("loss")))).first()
    assert tuple(chat) == (10000, 10000 * 100)
