"""Convert multi-speaker conversations into training samples, one from each speaker's perspective."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from tapmart.llm.corpus import text_or_empty
from tapmart.operators.lookup import lookup_join
from tapmart.operators.ordered import with_running_total
from tapmart.runtime import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, role, ``naming`` plus name (users only), newline, content, then ``closing``."""

    opening: str = "<|im_start|>"
    naming: str = " name="
    closing: str = "<|im_end|>"
    separator: str = "\n"


def rotate_perspectives(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 512
) -> DataFrame:
    """Build one sample per speaker, with that speaker as the assistant and the others as named users.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``; other columns are ignored. System turns
    keep their role and get no sample of their own. Each sample has ``conv_id``, ``part``, ``speaker``, ``n_turns``,
    ``messages``, the rendered ``text``, and the loss mask as ``trained_spans`` and ``n_trained_chars``. Spans are
    end-exclusive code-point offsets covering the content and closing marker of the speaker's own turns. They are
    computed from lengths, so markers embedded in the text cannot shift them.

    Conversations are split into a new ``part`` every ``max_turns`` turns, with one sample per speaker in that part.
    This bounds the number of turns a task collects per group without dropping any.

    Duplicate rows count once. Ties on turn number are broken by speaker and text, and null turn numbers sort last.
    Null text is treated as empty, a null or blank role becomes the speaker ``unknown``, and rows with a null id form
    one conversation. Parts with only system turns produce no samples, and empty input gives empty output.
    """
    if max_turns < 1:
        raise ValueError("A sample needs room for at least one turn.")
    speakers = array_remove(array_distinct("turns.speaker"), SYSTEM)
    samples = (
        _split_conversations(turns, max_turns)
        .groupBy("conv_id", "part")
        .agg(
            expr(
                "sort_array(collect_set(struct(turn IS NULL AS unnumbered, turn, speaker, text))) AS turns"
            )
        )
        .select("*", explode(speakers).alias("speaker"))
        .select(
            "conv_id",
            "part",
            "speaker",
            transform("turns", _as_message).alias("messages"),
        )
    )

    def render_message(message: Column) -> Column:
        return concat(
            _render_header(message, template),
            message["content"],
            lit(template.closing + template.separator),
        )

    return samples.select(
        "*",
        size("messages").cast("long").alias("n_turns"),
        array_join(transform("messages", render_message), "").alias("text"),
        _training_spans(col("messages"), template).alias("trained_spans"),
    ).selectExpr(
        "*",
        "aggregate(trained_spans, 0L, (total, span) -> total + span.end - span.start) AS n_trained_chars",
    )


def _split_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Assign each turn a ``part``. The chunked running count only runs on conversations over ``max_turns`` rows."""
    role = col("role").cast("string")
    turns = turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        when(role.rlike(r"\S"), role).otherwise(UNKNOWN_SPEAKER).alias("speaker"),
        text_or_empty().alias("text"),
    )
    long_convs = materialize(
        turns.groupBy("conversation")
        .count()
        .filter(col("count") > max_turns)
        .drop("count")
    )
    long_conv_turns = (
        lookup_join(turns, long_convs, "conversation", "left_semi")
        .select("conversation.*", *turns.columns[1:])
        .distinct()
    )
    numbered_turns = with_running_total(
        long_conv_turns, "conv_id", turns.columns[1:], "1L"
    )
    return (
        lookup_join(turns, long_convs, "conversation", "left_anti")
        .selectExpr("conversation.*", *turns.columns[1:], "0L AS part")
        .union(
            numbered_turns.selectExpr(
                *long_conv_turns.columns, f"weight_before div {max_turns} AS part"
            )
        )
    )


def _as_message(turn: Column) -> Column:
    """Convert a turn to a chat message from the perspective of the sample's ``speaker``."""
    is_system = turn["speaker"] == SYSTEM
    is_assistant = turn["speaker"] == col("speaker")
    return struct(
        when(is_system, SYSTEM)
        .when(is_assistant, "assistant")
        .otherwise("user")
        .alias("role"),
        when(~is_system & ~is_assistant, turn["speaker"]).alias("name"),
        turn["text"].alias("content"),
        is_assistant.alias("trained"),
    )


def _render_header(message: Column, template: ChatTemplate) -> Column:
    """Render a message header, replacing whitespace in the name with underscores to keep it on one line."""
    name_suffix = concat(
        lit(template.naming), regexp_replace(message["name"], r"\s", "_")
    )
    return concat_ws("", lit(template.opening), message["role"], name_suffix, lit("\n"))


def _training_spans(messages: Column, template: ChatTemplate) -> Column:
    def update_state(state: Column, message: Column) -> Column:
        start = state["offset"] + length(_render_header(message, template))
        end = start + length(message["content"]) + len(template.closing)
        extended_spans = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["trained"], extended_spans).otherwise(state["spans"])
        return struct(
            (end + len(template.separator)).alias("offset"), spans.alias("spans")
        )

    initial_state = struct(
        lit(0).cast("long").alias("offset"), array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return aggregate(
        messages, initial_state, update_state, lambda state: state["spans"]
    )
