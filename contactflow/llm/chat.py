"""Chat formatting with Spark expressions only.

A conversation becomes one string of blocks, one per run of turns of the same role:

    <|im_start|>role<|im_sep|>text<|im_sep|>next text of that role<|im_end|>

Inside roles and texts a backslash is doubled and `<|` becomes `<\\|`, so no text can open
or close a block, and the turns can be read back exactly. `segments` is the same string in
pieces, each marked whether a model is trained on it: the assistant's texts, no markers.

Turns are ordered by turn, then role and text, null first. A null role or text is empty.
Repeated rows are turns of their own; rows without conv_id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """(conv_id, formatted, segments) from rows (conv_id, turn, role, text)."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    said = F.col("turns")

    def segments(turn: Column, i: Column) -> Column:
        same = (i > 0) & (F.get(said, i - 1)["role"] == turn["role"])
        opening = F.concat(F.when(i > 0, END).otherwise(""), F.lit(START), escape(turn["role"]))
        return F.array(
            F.struct(F.concat(F.when(same, "").otherwise(opening), F.lit(SEPARATOR)).alias("text"), F.lit(False).alias("trained")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == trained_role).alias("trained")))

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("trained")))
    pieces = ordered.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), closing).alias("segments"))
    return pieces.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The array of (role, text) turns that a formatted conversation holds."""
    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|im_sep\|>")
        role = unescape(F.substring(F.get(parts, F.lit(0)), len(START) + 1, 2**31 - 1))
        return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), lambda t: F.struct(
            role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.filter(F.split(formatted, r"<\|im_end\|>"), lambda b: b != ""), turns))


def trained_text(segments: Column) -> Column:
    """All text that a model is trained on, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted string: number and digest of its turns,
    length and digest of the trained text, and the string's length."""
    done = format_conversations(turns).select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                                              trained_text(F.col("segments")).alias("loss"),
                                              F.char_length("formatted").cast("bigint").alias("formatted_chars"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                       F.char_length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
