"""Chat transcripts from event logs, rendered as training text.

A log holds what happened while a conversation was written: messages are started, text
streams in as deltas, and texts are edited or generated anew.  Folding the events in order
gives the final messages, which a template turns into one string per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, DELTA, EDIT, REGENERATE = "start", "delta", "edit", "regenerate"
OPEN, CLOSE, END = "<|", "|>", "</s>"
# Escaped characters: without them no control string can stand in a text.  "&" comes first.
ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;", "|": "&#124;"}


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of a log: ``conv_id, position, message, role, text``.

    ``events`` has ``conv_id, seq, message, kind, role, text``.  In order of ``seq``,
    ``start`` and ``edit`` set a message's text, ``regenerate`` empties it and ``delta``
    appends to it; ``position`` is the message's first ``seq``.  Events delivered twice
    count once.  The last role given is the message's role; a missing role or text is
    empty, a missing ``seq`` comes first and a missing ``kind`` is a delta.

    Grouping by message keeps a long conversation spread over many tasks.
    """
    event = events.select("conv_id", "message", "role", F.coalesce("seq", F.lit(-1 << 63)).alias("seq"),
                          F.coalesce("kind", F.lit(DELTA)).alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    resets = F.max(F.when(F.col("kind") != DELTA, F.col("seq")))
    folded = event.groupBy("conv_id", "message").agg(
        F.min("seq").alias("position"), F.coalesce(resets, F.lit(-1 << 63)).alias("since"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.array_sort(F.array_distinct(F.collect_list(
            F.struct("seq", (F.col("kind") == DELTA).alias("delta"), "text")))).alias("parts"))
    text = F.array_join(F.transform(F.filter("parts", lambda p: p["seq"] >= F.col("since")), lambda p: p["text"]), "")
    return folded.select("conv_id", "position", "message", F.coalesce("role", F.lit("")).alias("role"),
                         text.alias("text"))


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss``.

    A turn reads ``<|role|>text</s>`` with ``&``, ``<``, ``[`` and ``|`` escaped inside role
    and text, so ``parse_turns`` gives every turn back.  ``loss`` has an entry per turn:
    the first character of the part to learn within that turn (from 0) and its length,
    which is 0 for roles other than ``learned_role``.
    """
    turns = messages.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "position", "message", (F.col("role") == learned_role).alias("learned"),
            escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text")))).alias("turns"))
    return turns.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(
            F.lit(OPEN), t["role"], F.lit(CLOSE), t["text"], F.lit(END))), "").alias("formatted"),
        F.transform("turns", lambda t: F.struct(
            (F.length(t["role"]) + len(OPEN + CLOSE)).alias("start"),
            F.when(t["learned"], F.length(t["text"])).otherwise(0).alias("chars"))).alias("loss"))


def _split_turns(formatted: Column) -> Column:
    """The turns without their end marks."""
    parts = F.split(formatted, END)
    return F.slice(parts, 1, F.size(parts) - 1)


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    return F.transform(_split_turns(formatted), lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(OPEN) + 1, 1 << 30), CLOSE, 1)).alias("role"),
        unescape(F.substring(t, F.locate(CLOSE, t) + len(CLOSE), F.lit(1 << 30))).alias("text")))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.zip_with(_split_turns(formatted), loss, lambda t, part: unescape(
        F.substring(t, part["start"] + 1, part["chars"]))), "")


def digest(conversations: DataFrame) -> DataFrame:
    """Figures read back from rendered conversations, to compare exports by.

    Per conversation: its turns, SHA-256 of all roles and texts (each followed by a line
    feed), length and SHA-256 of the text under the loss mask, and the formatted length.
    """
    turns = F.array_join(F.transform(parse_turns(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = conversations.select(
        "conv_id", F.size("loss").cast("bigint").alias("n_turns"), turns.alias("turns"),
        learned_text(F.col("formatted"), F.col("loss")).alias("learned"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
    return read.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
