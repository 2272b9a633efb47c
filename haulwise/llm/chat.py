"""Turning event logs of conversations into training text.

A chat service records what happens: messages, pieces of a streamed answer, edits and
requests to answer again.  Folding those events in order gives the final messages, which
a template joins into one text per conversation.  Control strings of the template are
escaped inside roles and messages, so the conversation can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What stands before a role, between role and message, and after a message.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Make sure that no control string occurs in ``text``: they all begin with ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events into the messages that stand at the end: ``conv_id``, ``turn``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``seq`` (order of recording), ``turn`` (place in the
    conversation), ``role``, ``event`` and ``text``.  Events:

    * ``message`` and ``edit`` set the text of a turn,
    * ``delta`` adds to it,
    * ``regenerate`` empties it, and drops the later turns recorded until then.

    Null texts count as empty.  Events of one turn with equal ``seq`` are taken by their
    text.  A turn whose last event emptied it stays as an empty message.
    """
    earlier_turns = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    same_turn = Window.partitionBy("conv_id", "turn")
    again = F.when(F.col("event") == "regenerate", F.col("seq"))
    anew = F.when(F.col("event").isin("message", "edit", "regenerate"), F.col("seq"))
    in_order = F.array_sort(F.collect_list(F.struct("seq", "piece")))
    return (
        events.select(
            "conv_id",
            "seq",
            F.col("turn").cast("long").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            "event",
            F.when(F.col("event") == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("piece"),
        )
        .withColumn("dropped_until", F.max(again).over(earlier_turns))
        .withColumn("begins", F.max(anew).over(same_turn))
        .where("seq > coalesce(dropped_until, seq - 1) and seq >= coalesce(begins, seq)")
        .groupBy("conv_id", "turn")
        .agg(F.min_by("role", F.struct("seq", "role")).alias("role"), in_order.alias("pieces"))
        .select("conv_id", "turn", "role", F.array_join("pieces.piece", "").alias("text"))
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """One training text per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists the parts that a model learns to write, the messages of the
    assistant, as ``start`` and ``end`` in code points of ``formatted`` (end exclusive).
    See :func:`final_messages` for the events.  A conversation is one record and is built
    in one task.  Null conversation ids form one conversation, an empty table gives an
    empty result, and other columns are ignored.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    head, body = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)), escape(F.col("text"))
    end = F.col("upto") - len(END)
    span = F.struct((end - F.length("body")).alias("start"), end.alias("end"))
    turns = (
        final_messages(events)
        .select("conv_id", "turn", "role", head.alias("head"), body.alias("body"))
        .withColumn("rendered", F.concat("head", "body", F.lit(END)))
        .withColumn("upto", F.sum(F.length("rendered")).over(in_order))
        .withColumn("span", F.when(F.col("role") == LEARNED_ROLE, span))
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "rendered", "span"))).alias("t"))
    return sorted_turns.select(
        "conv_id",
        F.array_join("t.rendered", "").alias("formatted"),
        F.filter("t.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The messages of a formatted conversation: an array of ``role`` and ``text``."""
    parts = F.split(formatted, rf"\Q{END}\E")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            unescape(F.substring_index(p.substr(F.lit(len(TURN) + 1), F.length(p)), TEXT, 1)).alias("role"),
            unescape(F.substring_index(p, TEXT, -1)).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, joined without anything between."""
    pieces = F.transform(loss_spans, lambda s: unescape(formatted.substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return F.array_join(pieces, "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Check values of formatted conversations, all read back from the formatted text.

    ``n_turns``, ``turns_sha256`` (role and text of every turn, a line feed after each),
    ``loss_chars`` and ``loss_sha256`` (the learned text) and ``formatted_chars``.
    """
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        conversations.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("learned", learned_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(told, 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
