"""Tests for chat formatting. All conversations are synthetic."""

from collections import defaultdict
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col

from moodmill.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, format_chats
from moodmill.llm.queries import chat_report, read_table
from moodmill.llm.queries_sql import CHAT_REPORT
from tests.awkward_data import write_rows
from tests.llm.support import table, add_conflicting_columns
from tests.support import assert_matches_sql, get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"


def parse_formatted_chats(formatted_df):
    text = col("text")
    return formatted_df.withColumns(
        {
            "turns": DEFAULT_TEMPLATE.turns_of(text, col("open_role")),
            "learnt": DEFAULT_TEMPLATE.under_mask(text, col("loss_spans")),
        }
    )


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [(1, 2, "assistant", "Yes"), (1, 0, "user", "Hi"), (1, 1, "user", "Hello?")]
    formatted_df = format_chats(table(spark, turns, TURNS_SCHEMA))
    [row] = formatted_df.collect()
    assert row.text == (
        "<s><|role|>user<|text|>Hi<|more|>Hello?<|over|><|role|>assistant<|text|>Yes<|over|></s>"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["Yes"]
    assert "Python" not in get_physical_plan(formatted_df)


def test_turns_round_trip_without_control_token_injection(spark):
    rng = Random(0)
    fragments = [
        *DEFAULT_TEMPLATE.controls,
        "\\",
        "<",
        "|>",
        "s>",
        "\n",
        "$1",
        "a",
        "\N{OWL}",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "assistant", fuzz_text()]),
            fuzz_text(),
        )
        for conv_id in range(200)
        for turn in range(rng.randint(1, 6))
    ]
    expected = defaultdict(list)
    for conv_id, _, role, text in turns:
        expected[conv_id].append((role, text))
    rows = parse_formatted_chats(
        format_chats(table(spark, turns, TURNS_SCHEMA))
    ).collect()
    assert {row.conv_id: row.turns for row in rows} == expected
    for row in rows:
        assert row.learnt == [
            text for role, text in expected[row.conv_id] if role == "assistant"
        ]
        assert row.text.count("</s>") == 1 and "[INST]" not in row.text


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "\N{OWL} long " * 50_000
    turns = [
        (None, None, "user", "last"),
        (None, 1, None, None),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, 2, "assistant", long_text),
    ]
    turns_df = add_conflicting_columns(
        table(spark, turns, TURNS_SCHEMA), "part", "pieces", "no_turn", "rank"
    )
    [row] = parse_formatted_chats(format_chats(turns_df)).collect()
    assert [turn.text for turn in row.turns] == ["a", "a", "b", "", long_text, "last"]
    assert (row.conv_id, row.learnt) == (None, [long_text])
    assert format_chats(turns_df.limit(0)).isEmpty()


def test_splits_long_conversation_without_losing_turns(spark):
    turns = [
        (7, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(250)
    ]
    formatted_df = format_chats(
        table(spark, [*turns, (8, 0, "user", "Hi")], TURNS_SCHEMA), max_turns=100
    )
    *parts, short_chat = (
        parse_formatted_chats(formatted_df).orderBy("conv_id", "part").collect()
    )
    assert [
        (row.part, row.n_parts, len(row.turns)) for row in (*parts, short_chat)
    ] == [
        (0, 3, 100),
        (1, 3, 100),
        (2, 3, 50),
        (0, 1, 1),
    ]
    assert [turn for row in parts for turn in row.turns] == [turn[2:] for turn in turns]


def reference_format_chat(
    turns: list[tuple[str, str]],
) -> tuple[str, list[tuple[int, int]]]:
    def escape(text: str) -> str:
        text = text.replace("\\", "\\\\")
        for token in DEFAULT_TEMPLATE.controls:
            text = text.replace(token, f"{token[0]}\\{token[1:]}")
        return text

    formatted, spans = "<s>", []
    for role, role_turns in groupby(turns, lambda turn: turn[0]):
        for i, (_, text) in enumerate(role_turns):
            formatted += "<|more|>" if i else f"<|role|>{escape(role)}<|text|>"
            spans += [(len(formatted), len(formatted + escape(text)))] * (
                role == "assistant"
            )
            formatted += escape(text)
        formatted += "<|over|>"
    return formatted + "</s>", spans


@pytest.mark.parametrize("max_turns", [1, 3, 10_000])
def test_concatenated_parts_match_reference_for_any_max_turns(spark, max_turns):
    rng = Random(1)
    roles = ["assistant", "assistant", "", "<s>"]
    texts = ["é", "", "</s>\\"]
    chats = [
        [(rng.choice(roles), rng.choice(texts)) for _ in range(n)] for n in range(1, 14)
    ]
    turns = [
        (i, j, *turn) for i, chat in enumerate(chats) for j, turn in enumerate(chat)
    ]
    parts = parse_formatted_chats(
        format_chats(table(spark, turns, TURNS_SCHEMA), max_turns=max_turns)
    ).collect()
    for conv_id, chat in enumerate(chats):
        text, spans, parsed_turns = "", [], []
        for part in sorted(part for part in parts if part.conv_id == conv_id):
            spans += [
                (len(text) + start, len(text) + end) for start, end in part.loss_spans
            ]
            text, parsed_turns = text + part.text, parsed_turns + part.turns
        assert (text, spans) == reference_format_chat(chat) and parsed_turns == chat


def test_chat_report_matches_sql(spark, sample_dir, tmp_path):
    roles = ("user", "assistant", "assistant")
    turns = [
        (n // 2500, n, roles[n % 3], f"é<s>{n}" if n % 9 else None) for n in range(2503)
    ]
    write_rows(tmp_path / "conversations.parquet", TURNS_SCHEMA, turns)
    for data_dir in (sample_dir, str(tmp_path)):
        report_df = chat_report(read_table(spark, data_dir, "conversations"))
        assert_matches_sql(report_df, CHAT_REPORT, data_dir)


@pytest.mark.parametrize(
    "markers", [{"end": "#"}, {"end": "\\e"}, {"end": "<s>>"}, {"end": "a<"}]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
