"""Tests for chat layouts and the chat template. All conversations, including adversarial and corrupt ones, are synthetic."""

import json
from random import Random

from billweave.llm.chat_layouts import (
    LAYOUTS,
    SingleTurnSpec,
    normalize_chats,
    count_layouts,
)
from billweave.llm.chat_template import TURN_END, TURN_START, parse_chats, render_chats
from tests.llm.corpus import table, with_conflicting_columns

TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
SAMPLE_CONVERSATION = [("user", "Hi"), ("assistant", "Yo")]


def records(spark, values):
    rows = [
        (json.dumps(value) if isinstance(value, dict) else value,) for value in values
    ]
    return with_conflicting_columns(table(spark, "record string", rows))


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [{"type": "text", "text": "Y"}, {"type": "text", "text": "o"}]
    records_by_layout = {
        "messages": {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"role": "assistant", "content": parts},
            ],
            "prompt": "Hi",
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yo"},
            ]
        },
        "parts": {
            "contents": [
                {"role": "user", "parts": [{"text": "Hi"}]},
                {"role": "model", "parts": parts},
            ]
        },
        "instruction": {
            "instruction": "Hi",
            "input": "",
            "output": "Yo",
            "messages": None,
        },
        "context": {"instruction": "Hi", "response": "Yo"},
        "completion": {"completion": "Yo", "prompt": "Hi", "meta": {"tags": ["a"]}},
        "question": {"question": "Hi", "answer": "Yo"},
    }
    normalized_rows = normalize_chats(
        records(spark, records_by_layout.values())
    ).collect()
    assert [row.layout for row in normalized_rows] == list(LAYOUTS)
    assert all(row.turns == SAMPLE_CONVERSATION for row in normalized_rows)


def test_unmapped_layout_is_reported_and_custom_mapping_normalizes_it(spark):
    nested_records = [
        {"q": {"body": "Hi"}, "a": [{"text": "Yo"}]},
        {"a": [{"text": "Yo"}], "q": {"body": "Hi"}, "x": None},
    ]
    (count_row,) = count_layouts(records(spark, nested_records)).collect()
    assert count_row[1:] == (["a[].text", "q.body"], None, 2)
    layouts = {
        "forum": (
            SingleTurnSpec("user", ("q.body",)),
            SingleTurnSpec("assistant", ("a[].text",)),
        )
    }
    assert [
        row.turns
        for row in normalize_chats(records(spark, nested_records), layouts).collect()
    ] == [SAMPLE_CONVERSATION] * 2


def test_handles_malformed_records_and_empty_input(spark):
    full_record = {
        "system": "Be brief",
        "instruction": "Add",
        "input": "\ud800",
        "output": 2,
    }
    incomplete_record = {"messages": [{"role": "user"}, {"content": "Yo"}]}
    normalized_df = normalize_chats(
        records(
            spark,
            [full_record, incomplete_record, None, "", "{broken", "[" * 100_000, "7"],
        )
    )
    rendered_rows = render_chats(normalized_df).collect()
    assert rendered_rows[0].turns == [
        ("system", "Be brief"),
        ("user", "Add\n\n?"),
        ("assistant", "2"),
    ]
    assert rendered_rows[1].turns == [("user", ""), ("", "Yo")]
    assert {(row.turns, row.formatted) for row in rendered_rows[2:]} == {(None, None)}
    assert parse_chats(render_chats(normalize_chats(records(spark, [])))).count() == 0


def test_arbitrary_text_round_trips_without_turn_injection(spark):
    rng = Random(0)
    fragments = [
        TURN_START,
        TURN_END,
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "\r",
        "assistant",
        "😀",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(index % 5)
        ]
        for index in range(400)
    ]
    chats.append([("assistant", "long\\" * 200_000)])
    rendered_df = render_chats(
        table(spark, TURNS_SCHEMA, [(turns,) for turns in chats])
    )
    for turns, row in zip(
        chats, parse_chats(rendered_df.drop("turns")).collect(), strict=True
    ):
        assert row.turns == turns
        assert (
            row.formatted.count(TURN_START)
            == row.formatted.count(TURN_END)
            == len(turns)
        )
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_loss_mask_can_include_end_marker(spark):
    chats_df = table(
        spark, TURNS_SCHEMA, [([(None, None), None, ("assistant", "Yo")],)]
    )
    assert (
        parse_chats(render_chats(chats_df, train_end=True)).first().loss_text
        == f"Yo{TURN_END}"
    )
