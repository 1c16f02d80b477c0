"""Chat formatting: every assistant reply becomes an example of its own.

An example holds all turns before a reply and the reply; only the reply is trained on. A turn is written
``<|turn|>role<|text|>text<|end|>``. Control strings inside a role or text, of this template and of other
common ones, are broken up by an exclamation mark (``<|`` becomes ``<!|``, ``[INST]`` becomes ``[!INST]``),
and marks already there get one more, so the original can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# What follows the opening bracket in control strings: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(!*){_CONTROL}", "$1!$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])!(!*){_CONTROL}", "$1$2")


def reply_examples(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """(conv_id, example, text, loss_start, loss_length): one row per reply, in the order of turns.

    ``loss_start`` and ``loss_length`` give the reply's place in ``text``, in characters. Turns after the
    last reply form a last example without a reply (both null), so that none is lost. A null role or text
    is empty; turns with equal numbers are ordered by role and text, and repeated rows stay. Rows without a
    conversation id form one conversation. The turns of a conversation meet in one task, and the examples
    hold each turn as often as replies follow it.
    """
    ordered = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")))).alias("turns"))
    written = ordered.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == trained_role).alias("trained"),
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END)).alias("text"),
        F.length(escape(t["text"])).alias("size"))).alias("turns"))
    ends = written.select("conv_id", "turns", F.posexplode("turns").alias("at", "last")).where(
        F.col("last.trained") | (F.col("at") == F.size("turns") - 1))
    prefix = F.array_join(F.slice("turns.text", F.lit(1), F.col("at") + 1), "")
    return ends.select("conv_id", F.col("at").alias("example"), prefix.alias("text"), "last").select(
        "conv_id", "example", "text",
        F.when(F.col("last.trained"), F.length("text") - len(END) - F.col("last.size")).alias("loss_start"),
        F.when(F.col("last.trained"), F.col("last.size")).alias("loss_length"))


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of (role, text), unescaped."""
    parts = F.split(text, r"<\|end\|>")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescape(F.regexp_extract(part, r"(?s)^<\|turn\|>(.*?)<\|text\|>", 1)).alias("role"),
        unescape(F.regexp_extract(part, r"(?s)<\|text\|>(.*)$", 1)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text and loss spans.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): the digests cover role,
    line break, text, line break of each turn, and all trained text in order.
    """
    read = examples.select(
        "conv_id", "example", F.length("text").alias("size"), "text",
        F.when(F.col("loss_start").isNotNull(), unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))))
        .alias("loss"))
    whole = read.groupBy("conv_id").agg(
        F.max(F.struct("example", "text"))["text"].alias("text"), F.sum("size").alias("formatted_chars"),
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("loss").isNotNull(), F.struct("example", "loss"))))["loss"], "")
        .alias("loss"))
    turns = whole.select("conv_id", read_turns(F.col("text")).alias("turns"), "loss", "formatted_chars")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
