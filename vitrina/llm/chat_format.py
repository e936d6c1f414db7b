"""Conversations as training text, rebuilt from their event logs.

A log has an event for each thing that happened to a message: it began, a streamed
delta was added, it was edited, or it was generated anew. `messages` folds the events of
each message into its final text, and `formatted` renders a conversation with a template that
marks every turn. Control strings inside a text are escaped, so that `turns` can read
back exactly what went in. Everything is native column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn is HEAD role BODY text END.
HEAD, BODY, END = "[INST]", "[/INST]", "</s>"
#: Strings that a text may not hold as they are.
CONTROLS = (HEAD, BODY, END, "<s>")
#: Events after which a message's earlier text no longer counts.
MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"


def escaped(text: Column) -> Column:
    """Doubles each backslash, then puts one after the first character of each control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROLS:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescaped(text: Column) -> Column:
    """Undoes `escaped`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_events(turns: DataFrame) -> DataFrame:
    """The event log of a table with a finished turn per row (conv_id, turn, role, text).

    Every row is a message, repeated ones too; they are in order of turn (null first), and
    where turns tie, of role and text.
    """
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select("conv_id", order.alias("message"), order.alias("sequence"), F.lit(MESSAGE).alias("kind"), "role", "text")


def messages(events: DataFrame) -> DataFrame:
    """The final text of each message: conv_id, message, role, text.

    ``events`` holds conv_id, message (its place in the conversation), sequence (the order
    of events), kind, role and text. A delta is appended; any other event replaces the
    text so far. The last role that is not null counts. Null texts and roles are empty.
    Events are gathered by message, so a busy conversation is spread over many tasks.
    """
    event = F.struct("sequence", (F.col("kind") != DELTA).alias("anew"), F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(event)).alias("log"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("sequence"))).alias("role"),
        F.max(F.when(F.col("kind") != DELTA, F.col("sequence"))).alias("since"),
    )
    valid = F.filter("log", lambda e: F.col("since").isNull() | (e["sequence"] >= F.col("since")))
    return log.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text"))


def formatted(events: DataFrame, learned: str = "assistant") -> DataFrame:
    """A row per conversation: conv_id and segments, which in a row are its training text.

    A segment has text and loss, true for the texts of the role ``learned`` alone. The
    result's row is a whole conversation, which bounds what a task gathers.
    """
    turn = F.struct("message", "role", "text")
    whole = messages(events).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def rendered(t: Column) -> Column:
        head = F.concat(F.lit(HEAD), escaped(t["role"]), F.lit(BODY))
        return F.array(segment(head, F.lit(False)), segment(escaped(t["text"]), t["role"] == learned), segment(F.lit(END), F.lit(False)))

    return whole.select("conv_id", F.flatten(F.transform("turns", rendered)).alias("segments"))


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def turns(text: Column) -> Column:
    """Reads role and text of each turn back from a training text."""
    parts = F.split(text, END)
    parts = F.slice(parts, 1, F.size(parts) - 1)  # nothing follows the last end mark

    def read(part: Column) -> Column:
        head = F.substring_index(part, BODY, 1)
        body = part.substr(F.length(head) + len(BODY) + 1, F.length(part))
        return F.struct(unescaped(head.substr(F.lit(len(HEAD) + 1), F.length(head))).alias("role"), unescaped(body).alias("text"))

    return F.transform(parts, read)


def digests(conversations: DataFrame) -> DataFrame:
    """Counts and checksums of `formatted` conversations, read back from their text and loss mask."""
    read = conversations.select("conv_id", training_text(F.col("segments")).alias("text"), learned_text(F.col("segments")).alias("learned"))
    read = read.withColumn("turns", turns(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
