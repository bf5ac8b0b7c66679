"""Tests for chat layouts and formatting. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import has_python_operator, with_conflicting_columns
from tests.support import collect_sorted_rows, table
from trendloom.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    format_conversations,
    format_records,
)
from trendloom.llm.chat_layouts import FieldTurn, Layout, extract_turns, profile_layouts

RECORDS_SCHEMA = "conv_id bigint, position bigint, record string"
TURNS_SCHEMA = "conv_id bigint, position bigint, index int, role string, text string"


def records(spark, values):
    texts = [
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in values
    ]
    return table(
        spark,
        RECORDS_SCHEMA,
        [(conv_id, 0, text) for conv_id, text in enumerate(texts)],
    )


def test_extracts_canonical_turns_from_each_layout(spark):
    content_parts = [{"type": "text", "text": "a"}, {"type": "image"}, "b"]
    records_df = records(
        spark,
        [
            {
                "id": 7,
                "messages": [
                    {"content": "q", "role": "user", "meta": {"x": 1}},
                    {"role": "assistant", "content": content_parts},
                ],
            },
            {
                "system": "s",
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "gpt", "value": None},
                ],
            },
            {"instruction": "do", "input": "this", "output": "done"},
            {"output": "done", "instruction": "do", "system": None},
            {"prompt": "q", "completion": "a"},
            {"message": {"author": {"role": "tool"}, "content": {"parts": ["x", "y"]}}},
            {"role": None, "text": "t"},
            {"prompt": "q"},
        ],
    )
    turns_df = extract_turns(
        with_conflicting_columns(
            records_df, "layout", "paths", "fingerprint", "role", "turn"
        )
    )
    assert collect_sorted_rows(
        turns_df, "conv_id", "index", "role", "text", "layout"
    ) == [
        (0, 0, "user", "q", "messages"),
        (0, 1, "assistant", "ab", "messages"),
        (1, 0, "system", "s", "speakers"),
        (1, 1, "user", "q", "speakers"),
        (1, 2, "assistant", "", "speakers"),
        (2, 0, "user", "do\n\nthis", "instruction"),
        (2, 1, "assistant", "done", "instruction"),
        (3, 0, "user", "do", "instruction"),
        (3, 1, "assistant", "done", "instruction"),
        (4, 0, "user", "q", "completion"),
        (4, 1, "assistant", "a", "completion"),
        (5, 0, "tool", "xy", "authored"),
        (6, 0, "", "t", "turn"),
        (7, 0, "user", "q", "open_prompt"),
    ]


def test_unrecognized_records_are_skipped_and_reported_in_profile(spark):
    layouts = [
        Layout(
            "pair",
            (FieldTurn("user", ("qa.ask",)), FieldTurn("assistant", ("qa.say",))),
        )
    ]
    records_df = records(
        spark,
        [
            {"qa": {"ask": "q", "say": "a"}},
            {"qa": {"say": "a", "ask": "q"}, "n": 1},
            {"x": [1]},
            "{",
            None,
        ],
    )
    assert collect_sorted_rows(
        extract_turns(records_df, layouts), "conv_id", "text"
    ) == [(0, "a"), (0, "q"), (1, "a"), (1, "q")]
    assert collect_sorted_rows(
        profile_layouts(records_df, layouts).filter("layout IS NULL"),
        "records",
        "paths",
    ) == [(3, ["x", "x[]"])]
    with pytest.raises(ValueError, match="both claim"):
        extract_turns(records_df, [*layouts, Layout("twin", layouts[0].sources)])


def test_formats_turns_with_role_markers_escaping_and_loss_spans(spark, capsys):
    rows = [
        (1, 2, 0, "assistant", "é😀</s>"),
        (1, 1, 0, "user", r"a\b [\INST]"),
        (1, 0, 0, "system", None),
        (1, None, 0, None, "last"),
        (None, 0, 0, "user", "b"),
        (None, 0, 0, "user", "a"),
        (None, 0, 0, "user", "a"),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(
            table(spark, TURNS_SCHEMA, rows), "part", "body", "end", "formatted"
        )
    )
    assert collect_sorted_rows(formatted_df) == [
        (None, 0, 1, "[INST]a[/INST][INST]a[/INST][INST]b[/INST]", []),
        (
            1,
            0,
            1,
            r"[SYSTEM][/SYSTEM][INST]a\b [\\INST][/INST]é😀<\/s></s>[ROLE][TEXT]last[/ROLE]",
            [(42, 49)],
        ),
    ]
    assert not has_python_operator(formatted_df, capsys)


def test_round_trips_adversarial_and_long_conversations(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "/s>",
        "INST]",
        "[/INST]",
        "</s>",
        "[ROLE]",
        "[TEXT]",
        "[/ROLE]",
        "\n",
        "$1",
        "😀",
    ]
    roles = ["user", "assistant", "system", "[TEXT]", "to\\ol"]
    input_turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
        for _ in range(1_500)
    ]
    input_turns.append(("assistant", "long </s> " * 200_000))
    records_df = table(
        spark,
        RECORDS_SCHEMA,
        [
            (1, position, json.dumps({"role": role, "text": text}))
            for position, (role, text) in enumerate(input_turns)
        ],
    )
    parts_df = format_records(records_df, part_turns=100).select(
        "part",
        INSTRUCTION_TEMPLATE.read_turns(F.col("formatted")).alias("turns"),
        INSTRUCTION_TEMPLATE.read_trained_texts(
            F.col("formatted"), F.col("loss_spans")
        ).alias("trained"),
    )
    part_numbers, parsed_turns, trained_texts = zip(*collect_sorted_rows(parts_df))
    assert part_numbers == tuple(range(16))
    assert sum(parsed_turns, []) == input_turns
    assert sum(trained_texts, []) == [
        text for role, text in input_turns if role == "assistant"
    ]


@pytest.mark.parametrize("crowded", [7, None])
def test_splits_oversized_conversation_regardless_of_positions(spark, capsys, crowded):
    # Most turns in the oversized conversation are duplicates at one position; the rest have null positions.
    # The short conversation uses timestamps as positions.
    long_rows = [(crowded, 0, 0, "user", "same")] * 230 + [
        (crowded, None, 0, "user", f"{n:02d}") for n in range(20)
    ]
    short_rows = [
        (1, 1_700_000_000, 0, "user", "q"),
        (1, 1_700_009_000, 0, "assistant", "a"),
    ]
    turns_df = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, long_rows + short_rows).repartition(5),
        "count",
        "origin",
        "rank",
        "turns",
        "parts",
    )
    formatted_df = format_conversations(turns_df, part_turns=100)
    expected_turns = [f"[INST]{text}[/INST]" for *_, text in long_rows]
    assert set(collect_sorted_rows(formatted_df.drop("loss_spans"))) == {
        (1, 0, 1, "[INST]q[/INST]a</s>"),
        *(
            (crowded, part, 3, "".join(expected_turns[100 * part : 100 * part + 100]))
            for part in range(3)
        ),
    }
    assert not has_python_operator(formatted_df, capsys)


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(extract_turns(records(spark, []))).count() == 0


@pytest.mark.parametrize(
    "roles",
    [
        {"user": ("<a>", "<a>")},
        {"user": ("<<a>", "<b>")},
        {"a": ("", "<b>"), "b": ("", "<c>")},
    ],
)
def test_rejects_ambiguous_template(roles):
    with pytest.raises(ValueError):
        ChatTemplate(roles, ("<r>", "<t>", "<e>"))
