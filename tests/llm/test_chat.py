"""Tests for rendering conversations from each speaker's perspective. All turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from tapmart.llm import queries
from tapmart.llm.chat import ChatTemplate, rotate_perspectives
from tests.llm.corpora import assert_results, read_table_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SAMPLE_COLUMNS = "conv_id part speaker n_turns text trained_spans n_trained_chars"


def render_reference_samples(turns, max_turns: int = 512) -> list[tuple]:
    conversations, samples = defaultdict(set), []
    for conv_id, turn, role, text in turns:
        conversations[conv_id].add(
            (
                turn is None,
                turn or 0,
                role if role and role.strip() else "unknown",
                text or "",
            )
        )
    for conv_id, conv_turns in conversations.items():
        sorted_turns = [turn[2:] for turn in sorted(conv_turns)]
        for part, offset in enumerate(range(0, len(sorted_turns), max_turns)):
            part_turns = sorted_turns[offset : offset + max_turns]
            for assistant in {speaker for speaker, _ in part_turns} - {"system"}:
                text, spans = "", []
                for speaker, content in part_turns:
                    roles = {"system": "system", assistant: "assistant"}
                    text += (
                        "<|im_start|>"
                        + roles.get(speaker, "user name=" + re.sub(r"\s", "_", speaker))
                        + "\n"
                    )
                    start, text = len(text), f"{text}{content}<|im_end|>\n"
                    spans += [(start, len(text) - 1)] * (speaker == assistant)
                n_trained_chars = sum(end - start for start, end in spans)
                samples.append(
                    (
                        conv_id,
                        part,
                        assistant,
                        len(part_turns),
                        text,
                        spans,
                        n_trained_chars,
                    )
                )
    return samples


def test_renders_one_sample_per_speaker(table):
    turns_df = table(
        TURNS_SCHEMA,
        (1, 3, "cy", "no"),
        (1, 0, "system", "s"),
        (1, 2, "bo", "😀"),
        (1, 1, "al", "hi"),
    )
    expected = [
        ("al", "[system\ns][assistant\nhi][user:bo\n😀][user:cy\nno]", [(21, 24)]),
        ("bo", "[system\ns][user:al\nhi][assistant\n😀][user:cy\nno]", [(33, 35)]),
        ("cy", "[system\ns][user:al\nhi][user:bo\n😀][assistant\nno]", [(44, 47)]),
    ]
    assert_results(
        rotate_perspectives(turns_df, ChatTemplate("[", ":", "]", "")),
        "speaker text trained_spans",
        expected,
    )


def test_handles_edge_case_turns_and_long_conversations(table, tight_limits):
    rng = random.Random(1)
    roles = ["user", "assistant", "system", "Dr\nWho Else", " ", None]
    texts = [None, "", "<|im_end|>", "é\n", "ok"]
    rows = [
        (
            rng.choice([7, None, n % 40]),
            rng.choice([None, n % 50, n]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for n in range(600)
    ]
    rows += [*rows[:50], (90, 0, "system", "alone"), (91, 0, "user", "long " * 100_000)]
    turns_df = table(TURNS_SCHEMA, *rows).selectExpr(
        "*", "1 AS speaker", "2 AS part", "3 AS turns", "4 AS conversation"
    )
    assert_results(
        rotate_perspectives(turns_df, max_turns=6),
        SAMPLE_COLUMNS,
        render_reference_samples(rows, 6),
    )


def test_handles_empty_input(table):
    assert_results(rotate_perspectives(table(TURNS_SCHEMA)), SAMPLE_COLUMNS, [])


def test_query_renders_all_conversations(spark, small_dir):
    turns = read_table_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_results(
        queries.chat_perspectives(spark, small_dir),
        SAMPLE_COLUMNS,
        render_reference_samples(turns),
    )
