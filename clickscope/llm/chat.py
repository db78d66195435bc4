"""Format conversations as training text, with a loss mask.

A message is ``<|im_start|>role<|im_sep|>text<|im_end|>``. Adjacent turns of one
role share a message, their texts parted by ``<|im_next|>``. Control strings
inside roles and texts are broken by a backslash after their first character,
and backslashes are doubled, so the original turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
#: First character and rest of strings that chat templates give a meaning.
CONTROL = r"(<)(?=\||/?s>|</?SYS>>)|(\[)(?=/?INST\])"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL, "$1$2\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, segments, formatted) from turns (conv_id, turn, role, text).

    ``segments`` cuts ``formatted`` into pieces (text, loss); texts of
    ``trained_role`` are under the loss, marks are not. Turns are sorted by
    ``turn`` (null first), then role and text; repeated rows stay. Null roles and
    texts count as empty.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    sorted_ = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    role = lambda i: F.element_at("turns", i.cast("int"))["role"]
    numbers = F.sequence(F.lit(1), F.size("turns"))
    first = F.filter(numbers, lambda i: (i == 1) | (role(i) != role(F.greatest(i - 1, F.lit(1)))))
    messages = F.transform(
        F.arrays_zip(first.alias("a"), F.array_append(F.slice(first, 2, F.size("turns")), F.size("turns") + 1).alias("b")),
        lambda m: F.slice("turns", m["a"], m["b"] - m["a"]),
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def message(same: Column) -> Column:
        """One message from adjacent turns of one role."""
        who, no = same[0]["role"], F.lit(False)
        texts = F.transform(
            same,
            lambda t, i: F.array(
                segment(F.when(i == 0, F.concat(F.lit(START), escape(who), F.lit(SEP))).otherwise(NEXT), no),
                segment(escape(t["text"]), who == trained_role),
            ),
        )
        return F.array_append(F.flatten(texts), segment(F.lit(END), no))

    return (
        sorted_.select("conv_id", messages.alias("messages"))
        .select("conv_id", F.flatten(F.transform("messages", message)).alias("segments"))
        .withColumn("formatted", F.array_join(F.col("segments.text"), ""))
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    quoted = lambda mark: mark.replace("|", r"\|")

    def message(m: Column) -> Column:
        body = F.substring_index(F.substring_index(m, SEP, -1), END, 1)
        who = unescape(F.substring_index(m, SEP, 1))
        return F.transform(
            F.split(body, quoted(NEXT)), lambda t: F.struct(who.alias("role"), unescape(t).alias("text"))
        )

    parts = F.split(formatted, quoted(START))
    return F.flatten(F.transform(F.slice(parts, 2, F.size(parts)), message))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return, read back from the result, the number
    and digest of turns, and length and digest of the text under the loss."""
    made = format_conversations(turns)
    read = made.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], "")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
