"""Render each dialogue once per participant as training text with a loss mask.

From each participant's perspective, their own turns have the assistant role and the other
participants are named users. A dialogue with k speakers therefore produces k examples, and each
turn contributes to the loss exactly once. Implemented entirely with native Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    format_string,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from tagmill.functions.arrays import bind_once
from tagmill.llm.columns import with_struct_fields
from tagmill.llm.skew import with_offsets
from tagmill.llm.words import SPACE, null_to_empty
from tagmill.sinks.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Turn headers and delimiters, defaulting to ChatML. `%s` is replaced with the user's name."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    unnamed_user: str = "<|im_start|>user\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def _assign_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return `(dialogue, turn, part)`, ranking turns only in dialogues that may need splitting."""
    turn_counts = turns.groupBy("dialogue").count()
    long_dialogues = materialize(
        turn_counts.filter(col("count") > max_turns).drop("count"), "long-dialogues"
    )
    turns_to_rank = (
        turns.join(long_dialogues, "dialogue", "semi")
        .distinct()
        .withColumn("one", lit(1))
    )
    ranked = with_offsets(turns_to_rank, "dialogue", ["turn"], "one")
    unsplit = turns.join(long_dialogues, "dialogue", "anti").withColumn("part", lit(0))
    return ranked.selectExpr(
        "dialogue", "turn", f"`offset` div {max_turns} AS part"
    ).union(unsplit)


def _build_message(turn: Column, participant: Column, system_speaker: str) -> Column:
    speaker = turn["speaker"]
    role = when(speaker == participant, "assistant").when(
        speaker == system_speaker, "system"
    )
    return struct(
        role.otherwise("user").alias("role"),
        when(role.isNull(), regexp_replace(speaker, f"{SPACE}+", "_")).alias("name"),
        turn["text"].alias("content"),
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    """Return a struct of the `messages`, their rendered `text` and the loss `mask` spans."""

    def render_header(message: Column) -> Column:
        return (
            when(message["role"] == "assistant", template.assistant)
            .when(message["role"] == "system", template.system)
            .when(message["name"].isNull(), template.unnamed_user)
            .otherwise(format_string(template.user, message["name"]))
        )

    def accumulate_mask(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(render_header(message))
        end = start + length(message["content"]) + len(template.end)
        extended_mask = array_append(
            acc["mask"], struct(start.alias("start"), end.alias("end"))
        )
        mask = when(message["role"] == "assistant", extended_mask).otherwise(
            acc["mask"]
        )
        return struct(
            (end + len(template.separator)).alias("length"), mask.alias("mask")
        )

    suffix = lit(template.end + template.separator)
    rendered_turns = transform(
        messages,
        lambda message: concat(render_header(message), message["content"], suffix),
    )
    empty_mask = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("length"), empty_mask.alias("mask"))
    return struct(
        messages.alias("messages"),
        concat_ws("", rendered_turns).alias("text"),
        aggregate(messages, initial_state, accumulate_mask)["mask"].alias("mask"),
    )


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    max_turns: int = 512,
    system_speaker: str = "system",
    id_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `part`, `speaker`, `messages`, `text` and `mask` per dialogue and participant.

    `messages` holds the `role`, `name` and `content` of each turn from that speaker's perspective.
    For each span in `mask`, `text[start:end]` is one of their turns, including its end token. Spans
    are computed from lengths, so template tokens that appear within a turn cannot shift them.

    Dialogues longer than `max_turns` are split into parts numbered from 0, and each part is
    rendered for the participants who speak in it. This bounds row size without truncating dialogues.

    Turns are sorted by number (nulls last), then by speaker and text. Identical turns are
    deduplicated, and null text is treated as empty. A null speaker is rendered as an unnamed user.
    Null speakers and `system_speaker` are not participants, so a part with no other speakers has
    no training targets and produces no rows. All turns with a null id form a single dialogue.
    """
    turn_struct = struct(
        col(turn_column).isNull().alias("unnumbered"),
        col(turn_column).alias("number"),
        col(speaker_column).cast("string").alias("speaker"),
        null_to_empty(text_column).alias("text"),
    )
    # Wrap the id in a struct for a null-safe join key: null struct fields compare as equal.
    dialogue_key = struct(col(id_column).alias("id"))
    keyed_turns = turns.select(
        dialogue_key.alias("dialogue"), turn_struct.alias("turn")
    )
    parts = _assign_parts(keyed_turns, max_turns).groupBy("dialogue", "part")
    dialogues = parts.agg(sort_array(collect_set("turn")).alias("turns"))

    speakers = F.filter(
        array_distinct("turns.speaker"), lambda speaker: speaker != system_speaker
    )
    perspectives = dialogues.withColumn("speaker", explode(speakers))
    messages = transform(
        "turns", lambda turn: _build_message(turn, col("speaker"), system_speaker)
    )
    rendered = with_struct_fields(
        perspectives,
        bind_once(messages, lambda bound: _render_messages(bound, template)),
    )
    return rendered.select(
        col("dialogue.id").alias(id_column),
        "part",
        "speaker",
        "messages",
        "text",
        "mask",
    )
