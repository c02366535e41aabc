"""Rebuild conversations from logs of events and format them for training, with a loss mask.

The format marks every turn: <|im_start|>role, a line break, the text, <|im_end|> and a line break.
Marks inside texts are escaped with a backslash and can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put a backslash between < and |, after those already there, so that no mark is left in the text."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Fold a log into final messages: (conversation, turn, message, role, text).

    `events` has conversation, turn, message (tells messages of one turn apart), seq, kind, role and text.
    Kinds: "delta" adds text to the message, "edit" replaces its text, "regenerate" discards the answer so
    far and begins anew with its text.  Events are applied by seq; an event that is repeated exactly is a
    replay and counts once.  Null texts are empty; a message has the role of its last event with a role.
    """
    log = F.array_sort(F.collect_set(F.struct("seq", F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"))))
    anew = F.array_max(F.transform(F.filter("log", lambda e: e["kind"] != "delta"), lambda e: e["seq"]))
    return (events.groupBy("conversation", "turn", "message")
            .agg(log.alias("log"), F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"))
            .withColumn("anew", anew)
            .select("conversation", "turn", "message", "role", F.array_join(F.transform(
                F.filter("log", lambda e: F.col("anew").isNull() | (e["seq"] >= F.col("anew"))), lambda e: e["text"]), "").alias("text")))


def format_conversations(messages: DataFrame) -> DataFrame:
    """Return (conversation, formatted, mask) for messages (conversation, turn, role, text).

    Turns are in order of turn, then role and text; null turns come first.  Roles are percent-encoded.
    `mask` has for each turn (skip, take): how many characters of the turn to skip from its start mark, and
    how many then count for the loss: the texts of the assistant, and 0 for others.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def head(m: Column) -> Column:
        return F.concat(F.lit(START), F.url_encode(m["role"]), F.lit("\n"))

    return (messages.groupBy("conversation").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda m: F.struct(
                head(m).alias("head"), escape(m["text"]).alias("body"), (m["role"] == "assistant").alias("learn"))))
            .select("conversation",
                    F.array_join(F.transform("turns", lambda m: F.concat(m["head"], m["body"], F.lit(END + "\n"))), "").alias("formatted"),
                    F.transform("turns", lambda m: F.struct(F.length(m["head"]).alias("skip"), F.when(
                        m["learn"], F.length(m["body"])).otherwise(0).alias("take"))).alias("mask")))


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation, read back: an array of (role, text)."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(F.regexp_extract(p, r"^<\|im_start\|>([^\n]*)\n", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"^<\|im_start\|>[^\n]*\n", "")).alias("text")))


def read_masked(formatted: Column, mask: Column) -> Column:
    """Texts under the loss mask, unescaped, in order."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(F.filter(F.arrays_zip(parts.alias("part"), mask.alias("mask")), lambda t: t["mask"]["take"] > 0),
                       lambda t: unescape(F.substring(t["part"], t["mask"]["skip"] + 1, t["mask"]["take"])))
