"""Chat formatting with typed content parts.

A turn is a list of parts. A visitor turns each part into text: text parts are escaped, images,
audio and documents become numbered placeholders whose references and token counts are recorded.
Turns stand between control strings, and the segments of a conversation say which text a model is
trained to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|turn|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
# Tokens that a placeholder stands for, per unit: an image patch, a second of audio, a page.
UNIT_TOKENS = {"image": 1, "audio": 25, "document": 600}
# Every control string of common templates begins with one of these characters.
ESCAPES = [("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;")]
PART = "struct<kind:string,text:string,ref:string,units:int>"


def escaped(text: Column) -> Column:
    """``text`` without any character that could begin a control string; null as ''."""
    out = F.coalesce(text, F.lit(""))
    for plain, safe in ESCAPES:
        out = F.replace(out, F.lit(plain), F.lit(safe))
    return out


def unescaped(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def text_parts(text: Column) -> Column:
    """A text as the only part of a turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("units")).cast(PART))


def _visit(part: Column, number: Column) -> Column:
    """The text that stands for a part; a part of unknown kind is written as its text."""
    place = F.concat(F.lit("<|"), part["kind"], F.lit(":"), number.cast("string"), F.lit("|>"))
    return F.when(part["kind"].isin(*UNIT_TOKENS), place).otherwise(escaped(part["text"]))


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, segments, attachments) of every conversation.

    ``turns`` has conv_id, turn, role and ``parts`` (an array of kind, text, ref, units). The text
    of a conversation is its segments joined; ``learned`` marks those that a model is trained on,
    the contents of assistant turns. ``attachments`` lists turn, part, kind, ref and tokens in
    order; a placeholder names the part's number in its turn. Turns follow their number, then role
    and text; repeated rows are repeated turns, and a null number comes first. A null role or text
    counts as '', a null conv_id is one conversation. Further columns are ignored.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    tokens = F.create_map(*[F.lit(x) for kv in UNIT_TOKENS.items() for x in kv])
    body = F.array_join(F.transform(parts, _visit), "")
    held = F.filter(F.transform(parts, lambda p, i: F.struct(
        i.alias("part"), p["kind"].alias("kind"), p["ref"].alias("ref"),
        (F.coalesce(p["units"], F.lit(1)) * F.try_element_at(tokens, p["kind"])).alias("tokens"))), lambda a: a["tokens"].isNotNull())
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(" "))
    rows = turns.select("conv_id", F.struct(F.col("turn").alias("turn"), role.alias("role"), body.alias("body"), held.alias("held")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(START), t["role"], F.lit("\n")), F.lit(False)),
        segment(t["body"], t["role"] == LEARNED_ROLE), segment(F.lit(END), F.lit(False)))))
    attachments = F.flatten(F.transform("turns", lambda t, n: F.transform(t["held"], lambda a: F.struct(
        n.alias("turn"), a["part"].alias("part"), a["kind"].alias("kind"), a["ref"].alias("ref"), a["tokens"].alias("tokens")))))
    return whole.select("conv_id", segments.alias("segments"), attachments.alias("attachments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say: ``formatted``, the ``turns`` in it and the ``learned`` text."""
    joined = F.array_join(F.col("segments.text"), "")
    turn = lambda x: F.struct(
        unescaped(F.substring_index(F.substr(x, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(x, F.locate("\n", x) + 1)).alias("text"))
    rows = formatted.withColumn("formatted", joined)
    pieces = F.split("formatted", r"<\|end\|>\n")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescaped(s["text"])), "")
    return rows.select("conv_id", "formatted", F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn).alias("turns"), learned.alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), read them back and digest what was read."""
    read = read_back(format_conversations(turns.withColumn("parts", text_parts(F.col("text")))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
