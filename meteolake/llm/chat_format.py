"""Chat turns with typed parts, written as one training text per conversation.

A turn's parts are text, images, audio or documents.  Each part is visited in order: text
is escaped, and an attachment becomes a numbered placeholder, recorded with its reference
and the tokens it expands to.  The loss covers the assistant's texts.

Marks look like <|turn|>.  In a text, a backslash follows every <, so neither a text nor several
that stand side by side can form a mark, and unescape() gives back the exact text.

Turns are ordered by turn (null first), role, then content.  A null text or role counts as
empty, null parts as none.  Rows with a null conv_id form one conversation.  Rows that repeat are
turns of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PARTS = "array<struct<kind:string,text:string,reference:string,units:int>>"
#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def visit(parts: Column) -> tuple[Column, Column]:
    """The flattened text of a turn's parts, and its attachments in order."""
    kinds = list(TOKENS_PER_UNIT)
    per_unit = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    attached = F.filter(parts, lambda p: p["kind"].isin(kinds))
    attachments = F.transform(attached, lambda p, i: F.struct(
        i.alias("number"), p["kind"].alias("kind"), p["reference"].alias("reference"),
        (F.element_at(per_unit, p["kind"]) * F.coalesce(p["units"], F.lit(1))).alias("tokens")))
    number = lambda i: F.size(F.filter(F.slice(parts, 1, i), lambda p: p["kind"].isin(kinds)))
    flat = F.transform(parts, lambda p, i: F.when(
        p["kind"].isin(kinds), F.concat(F.lit("<|"), p["kind"], F.lit(":"), number(i).cast("string"), F.lit("|>"))
    ).otherwise(escape(F.coalesce(p["text"], F.lit("")))))
    return F.array_join(flat, ""), attachments


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: formatted text, loss spans and attachments.

    Needs conv_id, turn, role and parts; without parts, the column text is a turn's only part.
    Spans count characters of the formatted text.  `tokens` sums what attachments expand to.
    """
    only = F.array(F.struct(F.lit("text").alias("kind"), F.col("text").cast("string").alias("text"), F.lit(None).alias("reference"),
                            F.lit(None).alias("units"))) if "parts" not in turns.columns else F.coalesce("parts", F.array())
    flat, attachments = visit(F.filter(only.cast(PARTS), lambda p: p.isNotNull()))
    role = F.coalesce(F.col("role"), F.lit(""))
    head = F.concat(F.lit(TURN), escape(role), F.lit(TEXT))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = (turns.select("conv_id", "turn", role.alias("role"), head.alias("head"), flat.alias("body"), attachments.alias("attachments"))
            .withColumn("number", F.row_number().over(order))
            .withColumn("start", F.coalesce(F.sum(F.char_length("head") + F.char_length("body") + len(END)).over(before), F.lit(0))))
    loss = F.when(F.col("role") == "assistant", F.struct(
        (F.col("start") + F.char_length("head")).alias("start"), F.char_length("body").cast("long").alias("length")))
    written = F.struct("number", F.concat("head", "body", F.lit(END)).alias("text"), loss.alias("loss"), "attachments")
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(written)).alias("turns"))
            .select("conv_id", F.array_join("turns.text", "").alias("formatted"),
                    F.filter("turns.loss", lambda x: x.isNotNull()).alias("loss_spans"),
                    F.flatten(F.transform("turns", lambda t: F.transform(t["attachments"], lambda a: F.struct(
                        t["number"].alias("turn_number"), a["number"].alias("number"), a["kind"].alias("kind"),
                        a["reference"].alias("reference"), a["tokens"].alias("tokens"))))).alias("attachments"))
            .withColumn("tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0)))))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: array of struct<role, text>, unescaped."""
    written = F.filter(F.split(formatted, r"<\|turn\|>"), lambda x: x != "")
    return F.transform(written, lambda x: F.struct(
        unescape(F.substring_index(x, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(x, TEXT, -1), END, 1)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss, unescaped, nothing between."""
    return F.array_join(F.transform(spans, lambda x: unescape(F.substring(formatted, (x["start"] + 1).cast("int"), x["length"].cast("int")))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of what is read back from each formatted conversation, and of the text under its loss."""
    back = format_chats(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                      loss_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
