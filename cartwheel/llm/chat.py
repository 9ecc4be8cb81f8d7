"""Conversations as training texts, in Spark expressions only.

The turns of a conversation are collected, sorted and laid out between marks::

    <|turn|>user<|text|>Hello<|more|>Are you there?<|end|>
    <|turn|>assistant<|text|>Yes.<|end|>

Adjacent turns of one role share a block and stay apart by ``<|more|>``.  Each piece of the layout says
whether a model is to learn it: the assistant's texts and nothing else.

Texts and roles may hold any characters.  What looks like one of the marks above or like those of other
common layouts (``<s>``, ``[INST]``, ``<<SYS>>`` and their ends) gets a backslash after its first character, one
more if it has some already.  ``read_turns`` takes it away again, so no text is lost or changed.

Turns come in order of their number, null first, then by role and text; repeated rows stay.  A null role or text
counts as empty, and rows without a conversation id form one conversation.  A conversation is one row of
the result, so its text must fit into one: 2 GB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings that could pass for a mark, without the backslashes that tell a quoted one from a real one.
CONTROL = r"(\||/?s>|/?INST\]|<?/?SYS>>)"
TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>\n"
TAUGHT = "assistant"


def quoted(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unquoted(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame, taught: str = TAUGHT) -> DataFrame:
    """``conv_id`` and ``pieces``, an array of ``text`` and ``learn``: joined, the texts are the formatted conversation."""
    text = lambda name: F.coalesce(name, F.lit(""))
    row = F.struct("turn", text("role").alias("role"), text("text").alias("text"))
    told = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    # the sorted turns are computed once for the row, not for every element that looks at its neighbours
    blocks = lambda t: F.filter(F.transform(t, lambda x, i: F.when((i == 0) | (x["role"] != F.get(t, i - 1)["role"]), i)), lambda i: i.isNotNull())
    merged = lambda t: F.transform(F.array(blocks(t)), lambda starts: F.transform(starts, lambda i, k: F.struct(
        t[i]["role"].alias("role"), F.slice(t, i + 1, F.coalesce(F.get(starts, k + 1), F.size(t)) - i)["text"].alias("texts"))))[0]
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    laid_out = lambda b: F.flatten(F.array(
        F.flatten(F.transform(b["texts"], lambda x, i: F.array(
            piece(F.when(i == 0, F.concat(F.lit(TURN), quoted(b["role"]), F.lit(TEXT))).otherwise(MORE), F.lit(False)),
            piece(quoted(x), b["role"] == taught)))),
        F.array(piece(F.lit(END), F.lit(False)))))
    return (told.select("conv_id", F.transform(F.array("turns"), merged)[0].alias("blocks"))
            .select("conv_id", F.flatten(F.transform("blocks", laid_out)).alias("pieces")))


def formatted(pieces: Column | str) -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learned(pieces: Column | str) -> Column:
    """All that a model is to learn, as it was written."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["learn"]), lambda p: unquoted(p["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    parts = lambda s, mark: F.split(s, rf"\Q{mark}\E", -1)
    blocks = F.filter(parts(text, END), lambda b: b != "")
    turns = lambda head: F.transform(parts(head[1], MORE), lambda x: F.struct(unquoted(F.substring(head[0], len(TURN) + 1, 1 << 30)).alias("role"), unquoted(x).alias("text")))
    return F.flatten(F.transform(F.transform(blocks, lambda b: parts(b, TEXT)), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back from them: all turns, and what is learned."""
    told = format_conversations(turns).select("conv_id", formatted("pieces").alias("text"), learned("pieces").alias("loss"))
    read = told.select("conv_id", F.length("text").cast("long").alias("formatted_chars"), read_turns(F.col("text")).alias("turns"), "loss")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
