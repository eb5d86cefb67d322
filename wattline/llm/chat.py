"""Formatting conversations as training text, with Spark expressions only.

A conversation's turns are collected and sorted.  Adjacent turns of one role
share a single header.  The text keeps a mark between them, so every turn can
be read back.  Control strings inside texts get a tilde after their first
character (and one more if they already have some), which unescaping removes.

    <|turn|>user<|text|>Hello<|end|>
    <|turn|>assistant<|text|>Hi.<|more|>How can I help?<|end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>\n"
# This template's own marks, and those of other common chat templates.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(~*)" + CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])~(~*)" + CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``conv_id``, the ``formatted`` text, and its ``pieces``.

    The pieces joined are the formatted text; those with ``learn`` set are the
    loss mask: the texts of ``learn_from``.  Turns are ordered by ``turn``,
    then role, then text; repeated rows are turns of their own.  A null text or
    role counts as empty.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    row = F.struct(F.col("turn"), role.alias("role"),
                   F.coalesce(F.col("text"), F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    all_turns = F.col("turns")

    def piece(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def pieces(x: Column, i: Column) -> Column:
        same = (i > 0) & (F.get(all_turns, i - 1)["role"] == x["role"])
        closes = F.coalesce(F.get(all_turns, i + 1)["role"] != x["role"], F.lit(True))
        head = F.when(same, F.lit(MORE)).otherwise(F.concat(F.lit(TURN), escape(x["role"]), F.lit(TEXT)))
        return F.array(piece(head, F.lit(False)),
                       piece(escape(x["text"]), x["role"] == learn_from),
                       piece(F.when(closes, F.lit(END)).otherwise(F.lit("")), F.lit(False)))

    return (sorted_turns.select("conv_id", F.flatten(F.transform(all_turns, pieces)).alias("pieces"))
            .select("conv_id", F.array_join(F.col("pieces")["text"], "").alias("formatted"), "pieces"))


def read_turns(formatted: Column) -> Column:
    """The turns (role and text) of a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        # A text may be empty, so the parts are split without dropping any.
        parts = F.split(block, r"<\|text\|>", 2)
        role = unescape(F.substring(parts[0], len(TURN) + 1, 1 << 30))
        return F.transform(F.split(parts[1], r"<\|more\|>", -1),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: turns and their digest as read back from the formatted
    text, length and digest of what the loss mask covers, and total length."""
    learnt = F.array_join(F.transform(F.filter("pieces", lambda p: p["learn"]),
                                      lambda p: unescape(p["text"])), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                                 F.lit("\n"))), "")
    return (format_conversations(turns)
            .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                    learnt.alias("learnt"))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                    F.length("learnt").cast("bigint").alias("loss_chars"),
                    F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
