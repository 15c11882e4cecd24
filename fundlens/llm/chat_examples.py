"""Training examples from conversations, one for each assistant reply.

The example of a reply has all turns before it as context, and only the reply
is trainable. So a conversation of n replies is written n times, each time up to
another reply, and a long one becomes as large as the square of its length.

A turn is written as ``<|start|>role<|message|>text<|end|>``. Where a role or
text itself holds a control string, of this format or of other common ones, a
backslash goes behind its first character (``<\\|end|>``, ``[\\INST]``), one more
if there are some already. So no text can pose as a turn, and ``unescaped``
gives back exactly what was there.

Defined results: null roles and texts count as empty. Turns with equal numbers
sort by role, then text; null numbers come first. Rows without a conversation
id are one conversation. Turns behind the last reply make an example of the whole
conversation without a trainable part. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
ASSISTANT = "assistant"

# What follows the first character of a control string.
_REST = r"(?=\||/?s>|</?SYS>>|/?INST\])"


def escaped(text: Column) -> Column:
    """The text with one more backslash in each control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_REST}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_REST}", "$1$2")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row per example: conv_id, example (from 0), text (the context and the
    reply), loss_start and loss_chars (the trainable part of text, null if there
    is none)."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    message = escaped(F.col("text"))
    turn = F.struct(
        "turn",
        "role",
        "text",
        F.concat(F.lit(START), escaped(F.col("role")), F.lit(MESSAGE), message, F.lit(END)).alias("written"),
        F.when(F.col("role") == ASSISTANT, F.length(message)).alias("loss_chars"),
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.select("conv_id", F.col("turns.written").alias("written"), F.col("turns.loss_chars").alias("loss_chars"))
    # An example ends at each reply, and at the last turn.
    places = F.sequence(F.lit(1), F.size("written"))
    ends = F.filter(places, lambda place: F.get("loss_chars", place - 1).isNotNull() | (place == F.size("written")))
    examples = whole.select("conv_id", "written", "loss_chars", F.posexplode(ends).alias("example", "end"))
    examples = examples.select(
        "conv_id",
        "example",
        F.array_join(F.slice("written", F.lit(1), F.col("end")), "").alias("text"),
        F.get("loss_chars", F.col("end") - 1).alias("loss_chars"),
    )
    return examples.select("conv_id", "example", "text", (F.length("text") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars")


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, to compare with its source:
    the turns are parsed out of the last example, which has them all, and the
    trainable replies out of every one. formatted_chars counts all examples."""
    reply = F.coalesce(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_chars")), F.lit(""))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.sort_array(F.collect_list(F.struct("example", unescaped(reply).alias("reply")))).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    text = F.col("text")
    said = F.replace(F.replace(F.replace(text, F.lit(START), F.lit("")), F.lit(MESSAGE), F.lit("\n")), F.lit(END), F.lit("\n"))
    ends = F.length(text) - F.length(F.replace(text, F.lit(END), F.lit("")))
    replies = F.array_join("parts.reply", "")
    return read.select(
        "conv_id",
        (ends / len(END)).cast("long").alias("n_turns"),
        F.sha2(unescaped(said), 256).alias("turns_sha256"),
        F.length(replies).cast("long").alias("loss_chars"),
        F.sha2(replies, 256).alias("loss_sha256"),
        "formatted_chars",
    )
