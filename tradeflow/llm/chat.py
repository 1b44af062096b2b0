"""Conversations from their event logs, rendered for training.

A log holds what happened to each message: streamed deltas, edits that replace its text, and regenerations that
start it anew. Events are folded into final messages, messages into conversations, and these are rendered
with marks around each turn and a mask over what the assistant said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<s>", "</s>"
#: What a text must not hold as it is, and what stands for it. The backslash comes first, and last on the way back.
ESCAPES = (("\\", "\\s"), ("<", "\\l"), ("[", "\\b"))


def escaped(text: Column) -> Column:
    """The text without any control string, such as ``</s>`` or ``[INST]``; ``unescaped`` gives it back."""
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescaped(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def conversations(events: DataFrame) -> DataFrame:
    """Folds ``events`` into one row per conversation: conv_id and ``turns`` (role, text) in order.

    ``events`` has conv_id, message, seq, kind, role and text. In the order of ``seq``, a ``delta`` adds to its message,
    an ``edit`` replaces the text, a ``regenerate`` empties it; other kinds count as deltas. Messages are in the
    order of their first event. A null text adds nothing, a null role is empty, and rows with a null conv_id
    are one conversation.
    """
    step = F.struct("seq", F.coalesce("kind", F.lit("")).alias("kind"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    log = F.col("log")
    resets = F.transform(log, lambda e, i: F.when(e.kind.isin("edit", "regenerate"), i).otherwise(0))
    since = F.slice(log, F.array_max(resets) + 1, F.size(log))
    text = F.array_join(F.transform(since, lambda e: F.when(e.kind == "regenerate", "").otherwise(e.text)), "")
    messages = (events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(step)).alias("log"))
                .select("conv_id", F.struct(log[0].seq.alias("seq"), log[0].role.alias("role"), text.alias("text")).alias("turn")))
    return (messages.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns")))


def rendered(turns: Column, learned: str = "assistant") -> Column:
    """Segments (text, loss) that make up the formatted conversation; ``loss`` marks what ``learned`` said."""
    def segments(turn: Column) -> Column:
        header = F.concat(F.lit(START), F.replace(escaped(turn.role), F.lit("\n"), F.lit(" ")), F.lit("\n"))
        return F.array(F.struct(header.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escaped(turn.text).alias("text"), (turn.role == learned).alias("loss")),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return F.flatten(F.transform(turns, segments))


def formatted(segments: Column) -> Column:
    return F.array_join(segments.getField("text"), "")


def parsed(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.filter(F.split(text, END), lambda x: x != "")

    def turn(part: Column) -> Column:
        fields = F.split(F.substr(part, F.lit(len(START) + 1)), "\n", 2)
        return F.struct(unescaped(fields[0]).alias("role"), unescaped(fields[1]).alias("text"))
    return F.transform(parts, turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescaped(s.text)), "")
