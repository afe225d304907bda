"""Rebuild conversations from an event log and render them as training text with a loss mask.

A chat service logs what it streams. An event belongs to a conversation and one of its messages:

``start``       opens a message and names its role
``delta``       appends text
``edit``        replaces the message's text
``regenerate``  discards the text so far; new deltas follow

The log is partitioned by conversation and message, sorted by sequence, and folded: a message's final text is what came from its last
``edit``, ``regenerate`` or ``start`` on. Messages then meet by conversation and are rendered. Folding first means
that only final texts are gathered, and that a conversation with very many events is folded by many tasks.

Texts may hold the strings that mark turns here or in other templates. These all begin with ``<`` or ``[``, so a
backslash goes in behind each of those characters, and backslashes are doubled. That breaks every such string
and can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

LEARN_FROM = "assistant"


def escape(text: Column) -> Column:
    """Break every control string in a text."""
    for plain, broken in (("\\", "\\\\"), ("<", "<\\"), ("[", "[\\")):
        text = F.replace(text, F.lit(plain), F.lit(broken))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for broken, plain in (("[\\", "["), ("<\\", "<"), ("\\\\", "\\")):
        text = F.replace(text, F.lit(broken), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, message, role, text`` of a log ``conv_id, message, seq, event, role, text``.

    Null texts count as empty, as does the role of a message that never started; a later ``start`` renames
    it. Unknown events change nothing. Events of one message with equal ``seq`` are taken in the order of
    their other values, so the result does not depend on the order of rows.
    """
    event = F.struct("seq", "event", "role", F.coalesce("text", F.lit("")).alias("text"))
    known = events.filter(F.col("event").isin("start", "delta", "edit", "regenerate"))
    logs = known.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    starts = F.filter("log", lambda e: e["event"] == "start")
    resets = F.transform("log", lambda e: e["event"] != "delta")
    since = F.size("log") - F.array_position(F.reverse(resets), True) + 1  # beyond the end when nothing but deltas came
    since = F.when(F.array_contains(resets, True), since).otherwise(1)
    final = F.slice("log", since, F.size("log"))
    return logs.select(
        "conv_id",
        "message",
        F.coalesce(F.try_element_at(starts, F.lit(-1))["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(final, lambda e: e["text"]), "").alias("text"),
    )


def render_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_mask``.

    Messages are ordered by ``message``, then role and text. ``loss_mask`` has an entry per turn with the number of
    characters (code points) of ``formatted`` to ``skip``, to ``learn`` and to ``pass`` over behind them.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    body = escape(F.col("text"))
    learn = F.when(F.col("role") == LEARN_FROM, F.length("body")).otherwise(0)
    turns = messages.withColumns({"head": head, "body": body}).select(
        "conv_id",
        F.struct(
            "message",
            "role",
            F.concat("head", "body", F.lit(END)).alias("turn"),
            F.struct(
                F.length("head").alias("skip"),
                learn.alias("learn"),
                (F.length("body") - learn + len(END)).alias("pass"),
            ).alias("mask"),
        ).alias("turn"),
    )
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return gathered.select(
        "conv_id", F.array_join("turns.turn", "").alias("formatted"), F.col("turns.mask").alias("loss_mask")
    )


def read_conversations(rendered: DataFrame) -> DataFrame:
    """Read ``turns`` (role, text) and ``learnt``, the texts under the loss mask, back from rendered conversations."""
    pieces = F.split("formatted", r"<\|im_start\|>")
    parts = F.slice(pieces, 2, F.size(pieces))

    def turn(piece: Column) -> Column:
        text = F.substring_index(F.substring_index(piece, SAYS, -1), END, 1)
        return F.struct(unescape(F.substring_index(piece, SAYS, 1)).alias("role"), unescape(text).alias("text"))

    under = F.zip_with(
        "parts", "loss_mask", lambda piece, mask: unescape(F.substr(piece, mask["skip"] - len(TURN) + 1, mask["learn"]))
    )
    return rendered.withColumn("parts", parts).select("conv_id", "formatted", F.transform("parts", turn).alias("turns"), under.alias("learnt"))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format all conversations of an event log and describe what can be read back from the output."""
    read = read_conversations(render_conversations(fold_events(events)))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join("learnt", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
