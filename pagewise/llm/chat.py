"""Format conversations as training text, and read them back.

A conversation becomes one string.  Adjacent turns of one role share a
section: ``<|turn|>role<|text|>first text<|next|>second text<|end|>``.
Control strings that occur inside a text, those of this template and of other
common ones, get a backslash after their first character; one that has
backslashes there gets one more.  Reading removes one again.

The loss mask says which characters a model learns from: all texts of the
assistant and nothing else.  It is stored as one pair for each turn: the
number of characters to pass over, then the number to learn from.

Everything is made of Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
LEARNT_ROLE = "assistant"

#: First character of a control string, backslashes, and its rest.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss`` (array of ``skip``, ``learn``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are sorted by number, ties by role and text; repeated rows
    are turns of their own.  A null role or text counts as empty.
    """
    fields = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    sorted_turns = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(fields)).alias("turns")))

    def piece(t: Column, i: Column) -> Column:
        opening = F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))
        before = (F.when(i == 0, opening)
                  .when(F.get("turns", i - 1)["role"] == t["role"], F.lit(NEXT))
                  .otherwise(F.concat(F.lit(END), opening)))
        return F.struct(before.alias("before"), escape(t["text"]).alias("text"),
                        (t["role"] == LEARNT_ROLE).alias("learnt"))

    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    return pieces.select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"])), ""),
                 F.lit(END)).alias("formatted"),
        F.transform("pieces", lambda p: F.struct(
            (F.length(p["before"]) + F.when(p["learnt"], 0).otherwise(F.length(p["text"]))).alias("skip"),
            F.when(p["learnt"], F.length(p["text"])).otherwise(0).alias("learn"))).alias("loss"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted``, ``turns`` (array of ``role``, ``text``) and
    ``learnt`` (array of texts).

    ``turns`` comes from the template's marks, ``learnt`` from the characters
    under the loss mask.
    """
    sections = F.slice(F.split("formatted", r"<\|turn\|>"), 2, 1 << 30)

    def section_turns(section: Column) -> Column:
        role = unescape(F.substring_index(section, TEXT, 1))
        body = F.substring_index(F.substring_index(section, TEXT, -1), END, 1)
        return F.transform(F.split(body, r"<\|next\|>"),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    nothing = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))

    def read(s: Column, run: Column) -> Column:
        text = F.col("formatted").substr(s["at"] + run["skip"], run["learn"])
        return F.struct((s["at"] + run["skip"] + run["learn"]).alias("at"),
                        F.when(run["learn"] > 0, F.concat(s["texts"], F.array(unescape(text))))
                        .otherwise(s["texts"]).alias("texts"))

    return formatted.select("conv_id", "formatted", F.flatten(F.transform(sections, section_turns)).alias("turns"),
                            F.aggregate("loss", nothing, read, lambda s: s["texts"]).alias("learnt"))
