"""All conversations in this module are synthetic test data."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit

from lodgelens.llm.chat_layouts import (
    TurnSpec,
    normalize_turns,
    field_paths,
    collect_turns,
)
from lodgelens.llm.chat_template import ChatTemplate
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, get_physical_plan
from tests.support import collect_dicts, table, collect_tuples

EXCHANGE = [("user", "Q"), ("assistant", "A")]
ASKING = {"role": "user", "content": "Q"}
ANSWERING = {"content": "A", "role": "assistant"}
RECORDS = [
    ({"messages": [ASKING, ANSWERING]}, EXCHANGE),
    ({"messages": [ANSWERING]}, EXCHANGE[1:]),
    (
        {"prompt": "Q", "messages": [ASKING, {"role": None}], "id": 1},
        [EXCHANGE[0], ("", "")],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "Q"}, {"text": "R"}]},
                ANSWERING,
            ]
        },
        [("user", "Q\nR"), EXCHANGE[1]],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        EXCHANGE,
    ),
    ({"contents": [{"role": "model", "parts": [{"text": "A"}]}]}, EXCHANGE[1:]),
    ({"prompt": [ASKING], "completion": [ANSWERING]}, EXCHANGE),
    ({"prompt": "Q", "completion": "A", "system": "S"}, [("system", "S"), *EXCHANGE]),
    ({"instruction": "Q", "input": "", "output": "A"}, EXCHANGE),
    (
        {"instruction": "Q", "context": "C", "response": "A"},
        [("user", "Q\n\nC"), EXCHANGE[1]],
    ),
    ({"question": LONG_TEXT, "answer": 42}, [("user", LONG_TEXT), ("assistant", "42")]),
    (ASKING, EXCHANGE[:1]),
    ({"item": {"ask": "Q"}}, None),
    ([1, 2], None),
]


def test_field_paths_ignore_values_order_and_list_lengths():
    record = {"a": [{"b": 1}, {"b": None, "c": ["x"]}], "d": {"e": True}}
    assert field_paths(json.dumps(record)) == {"a[].b", "a[].c[]", "d.e"}


def test_detects_and_normalizes_each_layout_without_shuffle(spark):
    texts = [
        *(json.dumps(record) for record, _ in RECORDS),
        None,
        "",
        '{"prompt": ',
        None,
    ]
    records_df = table(spark, "n long, record string", enumerate(texts))
    normalized_df = normalize_turns(
        records_df.withColumns({"turns": lit(1), "layout": lit(2)})
    )
    assert "Exchange" not in get_physical_plan(normalized_df)
    actual = collect_tuples(normalized_df, "n", "turns", "schema_fingerprint")
    assert [turns for _, turns, _ in actual] == [
        *(turns for _, turns in RECORDS),
        *[None] * 4,
    ]
    fingerprints = [fingerprint for *_, fingerprint in actual[: len(RECORDS)]]
    assert (
        fingerprints[0] == fingerprints[1]
        and len(set(fingerprints)) == len(RECORDS) - 1
    )

    custom_df = normalize_turns(
        records_df, layouts={"nested": [TurnSpec("user", "item.ask")]}
    )
    assert collect_tuples(custom_df.where("turns IS NOT NULL"), "layout", "turns") == [
        ("nested", EXCHANGE[:1])
    ]
    assert ChatTemplate().render(normalize_turns(records_df.limit(0))).collect() == []


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[[", ":]", "<end.>", ("$$",))]
)
def test_adversarial_texts_round_trip_without_marker_injection(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *"".join(template.controls),
        "\\",
        "\n",
        "$1",
        "🙂",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(n % 5)
        ]
        for n in range(300)
    ]
    conversations += [
        [("assistant", text) for text in (*EDGE_CASE_TEXTS, LONG_TEXT)],
        [(None, None)],
    ]
    schema = "n long, turns array<struct<role: string, text: string>>"
    df = table(spark, schema, enumerate([*conversations, None])).withColumn(
        "formatted", lit(1)
    )
    rendered_df = template.render(df).select(
        "n",
        "formatted",
        template.parse(col("formatted")).alias("parsed"),
        template.masked_text(col("formatted"), col("loss_spans")).alias("masked"),
    )
    *actual, null_row = sorted(collect_dicts(rendered_df), key=lambda row: row["n"])
    assert null_row["formatted"] is None
    for row, turns in zip(actual, conversations, strict=True):
        assert row["parsed"] == [
            {"role": role or "", "text": text or ""} for role, text in turns
        ]
        assert row["masked"] == "".join(
            text or "" for role, text in turns if role == "assistant"
        )
        assert row["formatted"].count(template.turn_end) == len(turns)
        assert not any(reserved in row["formatted"] for reserved in template.reserved)


def test_rejects_template_with_ambiguous_marker():
    with pytest.raises(ValueError, match="must not end the way it begins"):
        ChatTemplate(turn_end="###")


def test_splits_long_conversations_into_bounded_parts_preserving_turn_order(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(-2, 9)]
    rows += [
        (2, None, None, "first"),
        *[(2, 0, "user", "same")] * 5,
        (None, 0, "user", None),
    ]
    turns_df = table(
        spark, "conv_id long, turn long, role string, text string", rows[::-1]
    )
    parts = collect_tuples(
        collect_turns(turns_df.withColumn("section", lit(0)), turns_per_part=4)
    )
    assert max(len(turns) for *_, turns in parts) == 4
    assert [(conv_id, *turn) for conv_id, _, turns in parts for turn in turns] == [
        (conv_id, role or "", text or "")
        for conv_id, _, role, text in [rows[-1], *rows[:-1]]
    ]
    assert collect_turns(turns_df.limit(0)).collect() == []
