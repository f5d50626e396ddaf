"""Rebuild conversations from event logs and render them for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Marks of the template: <s>, </s>, [INST] and [/INST]. A mark inside a text gets a backslash
# after its first character, and one more if it had some already.
_PLAIN = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"
_TURN_END = r"(?<=</s>|\[/INST\])"


def escape_marks(text: Column) -> Column:
    """Make every template mark inside a text harmless; :func:`unescape_marks` undoes it."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape_marks(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Fold a log into final messages: ``conv_id``, ``turn`` from 0, ``role`` and ``text``.

    Events are ordered by ``seq`` within a conversation. ``message`` starts a message with a
    role and a first text, ``delta`` appends to the message, ``edit`` replaces its text and
    ``regenerate`` drops it, to be streamed anew. Null texts and roles count as empty; events
    before the first ``message`` form a message of their own. Rows without a conversation
    belong to one with a null id; other columns are not read.
    """
    by_seq = Window.partitionBy("conv_id").orderBy("seq")
    started = F.sum((F.col("kind") == "message").cast("int")).over(by_seq)
    numbered = events.select("conv_id", "kind", "role", "text", started.alias("_message"), F.row_number().over(by_seq).alias("_n"))
    resets = F.col("kind").isin("message", "edit", "regenerate")
    messages = numbered.groupBy("conv_id", "_message").agg(
        F.coalesce(F.min_by("role", "_n"), F.lit("")).alias("role"),
        F.coalesce(F.max(F.when(resets, F.col("_n"))), F.lit(0)).alias("_from"),
        F.sort_array(F.collect_list(F.struct("_n", F.coalesce("text", F.lit("")).alias("text")))).alias("_parts"),
    )
    final = F.filter("_parts", lambda p: p["_n"] >= F.col("_from"))
    turn = F.row_number().over(Window.partitionBy("conv_id").orderBy("_message")) - 1
    return messages.select("conv_id", turn.alias("turn"), "role", F.array_join(F.transform(final, lambda p: p["text"]), "").alias("text"))


def render_chats(messages: DataFrame) -> DataFrame:
    """One training text per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    An assistant turn ends with ``</s>``, any other stands between ``[INST]`` and
    ``[/INST]`` behind its role. ``loss_spans`` are the character spans (start, length) of
    the assistant texts, marks left out.
    """
    assistant, body = F.col("role") == "assistant", escape_marks(F.col("text"))
    head = F.when(assistant, F.lit("")).otherwise(F.concat(F.lit("[INST] "), F.url_encode("role"), F.lit("\n")))
    pieces = messages.select("conv_id", "turn", assistant.alias("_loss"), head.alias("_head"), body.alias("_body"))
    pieces = pieces.withColumn("_piece", F.concat("_head", "_body", F.when(F.col("_loss"), F.lit("</s>")).otherwise(F.lit("[/INST]"))))
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("_piece")).over(before), F.lit(0)) + F.char_length("_head")
    span = F.when(F.col("_loss"), F.struct(start.alias("start"), F.char_length("_body").cast("long").alias("length")))
    return (
        pieces.select("conv_id", "turn", "_piece", span.alias("_span"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "_piece", "_span"))).alias("_turns"))
        .select(
            "conv_id",
            F.array_join(F.transform("_turns", lambda t: t["_piece"]), "").alias("formatted"),
            F.filter(F.transform("_turns", lambda t: t["_span"]), lambda s: s.isNotNull()).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation, as they were."""

    def turn(piece: Column) -> Column:
        assistant = F.endswith(piece, F.lit("</s>"))
        role = F.url_decode(F.substring_index(F.substring(piece, 8, 1 << 30), "\n", 1))
        text = F.when(assistant, F.regexp_replace(piece, r"</s>\z", "")).otherwise(F.regexp_extract(piece, r"(?s)\A\[INST\] [^\n]*\n(.*)\[/INST\]\z", 1))
        return F.struct(F.when(assistant, F.lit("assistant")).otherwise(role).alias("role"), unescape_marks(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, _TURN_END), lambda p: p != ""), turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were, one after the other."""
    masked = F.transform(loss_spans, lambda s: unescape_marks(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(masked, "")
