"""Render conversations as training examples, one per participant, using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.steps import checkpoint_step
from martwright.operators.numbering import add_row_number

_TURN_ORDER = ["unnumbered", "turn", "speaker", "content"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``{opening}{role}\\n{text}{closing}\\n``.

    The role is ``assistant`` for the participant's own turns and ``user name={speaker}`` for other speakers.
    Turns with ``system_role`` belong to no participant and are rendered identically in every example.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_role: str = "system"


def build_chat_examples(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 1000
) -> DataFrame:
    """Build one training example per conversation and ``participant``, with that participant as the assistant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; each non-system role is a participant. An example has
    the rendered ``text``, a ``turn_mask`` that is true for the participant's own turns, and ``loss_spans``: the
    zero-based ``start`` and exclusive ``end`` character offsets of those turns' text and closing token.

    Conversations longer than ``max_turns`` are split into chunks, numbered from 0 in ``part``, with one example per
    participant who speaks in the chunk. This bounds the turns per row without dropping or truncating any.

    Ties on turn number are broken by role and text, and null turn numbers sort last. A null role becomes "unknown",
    a null text becomes empty, and duplicate rows are removed. Rows with a null ``conv_id`` and conversations without
    participants produce no examples; other columns are ignored. Special tokens inside a text or role are escaped
    with a backslash after their first character to prevent injection of fake turns.
    """
    normalized_turns = turns.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("content"),
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_ORDER))).alias("turns")
    conversations = (
        _split_long_conversations(normalized_turns, max_turns)
        .groupBy("conv_id", "part")
        .agg(sorted_turns)
    )
    participants = F.array_remove(
        F.array_distinct("turns.speaker"), template.system_role
    )
    per_participant = conversations.withColumn("participant", F.explode(participants))
    rendered = per_participant.withColumn(
        "turns", F.transform("turns", lambda turn: _render_turn(turn, template))
    )
    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))
    )
    return rendered.select(
        "conv_id",
        "part",
        "participant",
        F.array_join(turn_texts, "").alias("text"),
        F.col("turns.own").alias("turn_mask"),
        _loss_spans(F.col("turns")).alias("loss_spans"),
    )


def _split_long_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``part`` column. Row numbers are computed only for long conversations, using a distributed sort."""
    long_conv_ids = checkpoint_step(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > max_turns)
        .select("conv_id")
    )
    numbered = add_row_number(
        turns.join(long_conv_ids, "conv_id", "left_semi").distinct(),
        ["conv_id", *_TURN_ORDER],
        "number",
    )
    conv_starts = checkpoint_step(
        numbered.groupBy("conv_id").agg(F.min("number").alias("first_number"))
    )
    part = F.floor((F.col("number") - F.col("first_number")) / max_turns).alias("part")
    short_conv_turns = turns.join(long_conv_ids, "conv_id", "left_anti").withColumn(
        "part", F.lit(0)
    )
    return short_conv_turns.unionByName(
        numbered.join(conv_starts, "conv_id").select(*turns.columns, part)
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    is_assistant = turn["speaker"] == F.col("participant")
    name = F.regexp_replace(
        _escape_special_tokens(turn["speaker"], template), r"\s", "_"
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(turn["speaker"] == template.system_role, "system")
        .otherwise(F.concat(F.lit("user name="), name))
    )
    return F.struct(
        is_assistant.alias("own"),
        F.concat(F.lit(template.opening), role, F.lit("\n")).alias("head"),
        F.concat(
            _escape_special_tokens(turn["content"], template), F.lit(template.closing)
        ).alias("body"),
    )


def _escape_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for token in (template.opening, template.closing):
        text = F.replace(text, F.lit(token), F.lit(f"{token[:1]}\\{token[1:]}"))
    return text


def _loss_spans(turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["own"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(turns, initial, add_turn, lambda acc: acc["spans"])
