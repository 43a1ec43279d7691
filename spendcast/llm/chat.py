"""Chat formatting with a grammar round trip.

A conversation is rendered as ``<|im_start|>role NEWLINE text<|im_end|> NEWLINE`` per
turn. The parser reads rendered text back and ends a turn at its first end mark; a turn whose recovered role and text differ
from the source is escaped, after which they are equal. Everything runs as column
expressions.

Escaping puts one more backslash between ``<`` and ``|`` wherever only backslashes stand
between them, so escaped text holds no ``<|`` and the parser removes one backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|nl|>"
_START = r"<\|im_start\|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns in formatted text: an array of (role, text), read by the grammar alone."""
    def turn(part: Column) -> Column:
        part = F.substring_index(part, END, 1)
        line = F.instr(part, "\n")
        body = F.substring(part, line + 1, F.length(part))
        return F.struct(
            unescape(F.replace(F.substring(part, F.lit(1), line - 1), F.lit(NEWLINE), F.lit("\n"))).alias("role"),
            unescape(body).alias("text"))

    return F.transform(F.filter(F.split(formatted, _START), lambda part, at: at > 0), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format every conversation: ``conv_id, formatted, loss_spans``.

    ``turns`` has one row per turn (``conv_id, turn, role, text``). Turns are ordered by
    ``turn`` (null first), ties by role and text, and repeated rows stay. A null role or
    text counts as empty; turns with a null ``conv_id`` form one conversation. ``loss_spans``
    marks the assistant's texts as (start, length) in code points. Other columns are ignored.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    plain = render_turn(F.col("role"), F.col("text"))
    same = parse_turns(plain) == F.array(F.struct("role", "text"))
    said = said.withColumn("same", same).select(
        "conv_id", "turn", "role", "text",
        F.when(F.col("same"), F.col("role")).otherwise(
            F.replace(escape(F.col("role")), F.lit("\n"), F.lit(NEWLINE))).alias("safe_role"),
        F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))).alias("safe_text"))
    rendered = said.withColumn("rendered", render_turn(F.col("safe_role"), F.col("safe_text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rendered.select(
        "conv_id", "role", "rendered", F.row_number().over(order).alias("at"), F.length("safe_text").alias("chars"),
        (F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, 0))
         - F.length("safe_text") - len(END) - 1).alias("start"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("at", "rendered", "role", "start", "chars"))).alias("parts"))
    said_by_assistant = F.filter("parts", lambda p: p["role"] == "assistant")
    return whole.select(
        "conv_id", F.array_join(F.col("parts.rendered"), "").alias("formatted"),
        F.transform(said_by_assistant, lambda p: F.struct(p["start"].alias("start"), p["chars"].alias("chars")))
        .alias("loss_spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what the formatted text holds when read back."""
    done = format_conversations(turns).withColumn("turns", parse_turns(F.col("formatted")))
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["chars"]))), "")
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.withColumn("loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
