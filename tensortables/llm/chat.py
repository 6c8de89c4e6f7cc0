"""Training texts from conversations, with a mask for the loss and an exact way back.

A conversation becomes one string. Adjacent turns of one role form a block::

    <|role|>assistant<|text|>first turn<|next|>second turn<|end|>

Marks, and the marks of other common templates, never occur inside a formatted
role or text: a backslash after their first character breaks them there, and
backslashes are doubled, so ``unescape`` restores every text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
#: Strings with a meaning to this template or to common chat tokenizers.
CONTROL = (ROLE, TEXT, NEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_BREAK = "(?:" + "|".join(rf"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROL) + ")"


def escape(text: Column) -> Column:
    """The text with every backslash doubled and every control string broken by one."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _BREAK, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted``.

    ``segments`` are structs of ``text`` and ``loss`` whose texts make up
    ``formatted``; ``loss`` marks what a model learns to say, the assistant's texts.
    Turns are ordered by ``turn``, then role and text, nulls first. Null roles and
    texts count as empty, repeated rows as turns of their own, and rows with a null
    ``conv_id`` as one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # Where each block begins: its role differs from the turn before.
    talks = talks.withColumn("begins", F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"])))
    blocks = F.transform(
        "begins",
        lambda begin, k: F.slice("turns", begin, F.coalesce(F.get("begins", k + 1), F.size("turns") + 1) - begin),
    )
    talks = talks.select("conv_id", blocks.alias("blocks"))
    return talks.select("conv_id", F.flatten(F.transform("blocks", _segments)).alias("segments")).withColumn("formatted", F.array_join("segments.text", ""))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _segments(block: Column) -> Column:
    """Head, texts with marks between them, and end of one block of same-role turns."""
    role = F.get(block, F.lit(0))["role"]
    plain = lambda mark: _segment(mark, F.lit(False))
    head = plain(F.concat(F.lit(ROLE), escape(role), F.lit(TEXT)))
    texts = F.transform(block, lambda t, i: F.array(plain(F.when(i == 0, "").otherwise(NEXT)), _segment(escape(t["text"]), role == "assistant")))
    return F.concat(F.array(head), F.flatten(texts), F.array(plain(F.lit(END))))


def read_turns(formatted: Column) -> Column:
    """The turns behind a formatted conversation: an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, re.escape(ROLE)), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substring_index(block, END, 1), re.escape(TEXT), 2)
        role = unescape(F.get(parts, F.lit(0)))
        return F.transform(F.split(F.get(parts, F.lit(1)), re.escape(NEXT)), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def digest(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says when read back, as counts and SHA-256 digests."""
    said = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"), said.alias("said"), "formatted")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("said").cast("long").alias("loss_chars"),
        F.sha2("said", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
