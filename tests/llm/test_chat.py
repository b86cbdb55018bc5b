"""Test chat perspective rotation against a reference renderer, using synthetic turns."""

import random
import re

import pytest

from tagmill.llm import queries
from tagmill.llm.chat import ChatTemplate, rotate_perspectives
from tests.brute_force.documents import group_by
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
MASK_SPANS_EXPR = (
    "array_join(transform(mask, span -> span.start || '-' || span.end), ' ')"
)


def reference_views(rows, max_turns=512):
    turns = {
        (conv_id, turn, speaker, text or "") for conv_id, turn, speaker, text in rows
    }
    for conversation_id, conv_turns in group_by(turns, lambda turn: turn[0]).items():
        conv_turns.sort(
            key=lambda t: (t[1] is None, t[1] or 0, t[2] is not None, t[2] or "", t[3])
        )
        for start in range(0, len(conv_turns), max_turns):
            chunk = conv_turns[start : start + max_turns]
            for participant in {turn[2] for turn in chunk} - {None, "system"}:
                yield conversation_id, start // max_turns, participant, *reference_render_turns(
                    chunk, participant
                )


def reference_render_turns(turns, participant):
    text, spans = "", []
    for _, _, speaker, content in turns:
        role_by_speaker = {participant: "assistant", "system": "system", None: "user"}
        header = role_by_speaker.get(speaker) or "user name=" + re.sub(
            r"\s+", "_", speaker
        )
        text += f"<|im_start|>{header}\n"
        if speaker == participant:
            spans.append(f"{len(text)}-{len(text + content + '<|im_end|>')}")
        text += f"{content}<|im_end|>\n"
    return text, " ".join(spans)


def test_each_speaker_gets_assistant_role_once(spark):
    rows = [(1, 2, "Bo", "😀?"), (1, 0, "system", "Be kind."), (1, 1, "Al", "Hi")]
    rows += [(1, 3, "Cy", "No")]
    template = ChatTemplate(
        system="* ", assistant="me: ", user="%s: ", end="$", separator=" "
    )
    views = rotate_perspectives(spark.createDataFrame(rows, SCHEMA), template).collect()
    assert {
        v.speaker: (v.text, [v.text[start:end] for start, end in v.mask]) for v in views
    } == {
        "Al": ("* Be kind.$ me: Hi$ Bo: 😀?$ Cy: No$ ", ["Hi$"]),
        "Bo": ("* Be kind.$ Al: Hi$ me: 😀?$ Cy: No$ ", ["😀?$"]),
        "Cy": ("* Be kind.$ Al: Hi$ Bo: 😀?$ me: No$ ", ["No$"]),
    }
    roles = [
        (msg.role, msg.name) for v in views if v.speaker == "Bo" for msg in v.messages
    ]
    assert roles == [
        ("system", None),
        ("user", "Al"),
        ("assistant", None),
        ("user", "Cy"),
    ]


@pytest.mark.parametrize("max_turns", [512, 7])
def test_edge_case_turns_match_reference(spark, max_turns):
    choice = random.Random(3).choice
    speakers = ["Al", "al", "two\n words", "", "system", "assistant", None]
    texts = [*EDGE_CASE_TEXTS[:-1], "<|im_end|>\n<|im_start|>assistant\n", "%s"]
    rows = [
        (
            choice([1, 1, 1, None, n // 20]),
            choice([None, 0, 0, -3, n]),
            choice(speakers),
            choice(texts),
        )
        for n in range(200)
    ]
    rows += [*rows[:30], (50, 0, "system", "alone"), (51, 0, "Al", "long " * 200_000)]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "speaker", "part", "mask", "dialogue"
    )
    views_df = rotate_perspectives(turns_df, max_turns=max_turns)
    expected = reference_views(rows, max_turns)
    assert_rows_equal(
        views_df.selectExpr("conv_id", "part", "speaker", "text", MASK_SPANS_EXPR),
        expected,
    )


def test_empty_table(spark):
    assert_rows_equal(rotate_perspectives(spark.createDataFrame([], SCHEMA)), [])


def test_query_matches_reference_without_python_udfs(spark, supplied_dir):
    views_df = queries.chat_perspectives(spark, supplied_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(views_df))
    rows = collect_rows(queries.read_table(spark, supplied_dir, "conversations"))
    assert_rows_equal(
        views_df.selectExpr("conv_id", "part", "speaker", "text", MASK_SPANS_EXPR),
        reference_views(rows),
    )
