"""Tests for chat normalisation and formatting. All chat turns are synthetic."""

import hashlib
import json
from random import Random

import pytest
from pyspark.sql import functions as F

from ordermill.llm.chat_layouts import to_json_record, build_schema_catalog, with_turns
from ordermill.llm.chat_template import (
    TEMPLATE,
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from tests.llm.texts import assert_native, with_conflicting_columns
from tests.support import to_multiset, create_df

RECORDS_SCHEMA = "conv_id long, position long, record string"
TURNS_SCHEMA = (
    "conv_id long, position long, turns array<struct<role:string,text:string>>"
)
EXCHANGE = [("user", "q"), ("assistant", "a")]


def make_chat_message(role: str, content) -> dict:
    return {"role": role, "content": content}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_normalises_all_layouts_to_canonical_turns(spark, capsys):
    sharegpt_turns = [
        {"from": "human", "value": "q"},
        {"value": "a", "from": "gpt", "weight": 1},
    ]
    parts = [{"type": "text", "text": "one"}, {"type": "image"}, {"text": "two"}]
    cases = [
        (
            {
                "messages": [
                    make_chat_message("user", "q"),
                    make_chat_message("assistant", "a"),
                ],
                "prompt": "x",
            },
            EXCHANGE,
        ),
        (
            {
                "messages": [
                    make_chat_message("user", parts),
                    make_chat_message(None, None),
                ]
            },
            [("user", "one\ntwo"), ("", "")],
        ),
        (
            {"system": "s", "conversations": sharegpt_turns},
            [("system", "s"), *EXCHANGE],
        ),
        ({"contents": [{"role": "model", "parts": [{"text": "a"}]}]}, EXCHANGE[1:]),
        ({"instruction": "q", "input": "", "output": "a"}, EXCHANGE),
        (
            {"instruction": "q", "context": "c", "response": "a"},
            [("user", "q\n\nc"), EXCHANGE[1]],
        ),
        (
            {"completion": "a", "prompt": "q", "meta": {"tags": [[1], {"x": 2}]}},
            EXCHANGE,
        ),
        ({"question": "q", "answer": 42}, [("user", "q"), ("assistant", "42")]),
        (
            {"role": "tool", "text": '[{"text": "é\\"}]'},
            [("tool", '[{"text": "é\\"}]')],
        ),
        ({"messages": make_chat_message("user", "not a list")}, []),
        ({"title": "no chat"}, []),
        ([make_chat_message("user", "q")], []),
    ]
    texts = [*(json.dumps(record) for record, _ in cases), "{broken", "", None]
    records_df = create_df(
        spark, RECORDS_SCHEMA, ((n, 0, text) for n, text in enumerate(texts))
    )
    turns_df = with_turns(
        with_conflicting_columns(records_df, "layout", "parsed", "paths")
    )
    assert_native(turns_df, capsys)
    rows = sorted(turns_df.collect(), key=lambda row: row.conv_id)
    assert [list(map(tuple, row.turns)) for row in rows] == [
        turns for _, turns in cases
    ] + [[]] * 3
    assert all(
        (row.layout is None) == (row.turns == []) and row.paths == "mine"
        for row in rows
    )


def test_schema_fingerprint_depends_only_on_field_paths(spark):
    texts = [
        '{"a": [{"b": 1}, {"c": {"d": null}}]}',
        '{"a": [{"c": {"d": 5}, "b": "x"}]}',
    ]
    texts.append('{"b": 1}')
    catalog_df = build_schema_catalog(create_df(spark, "record string", zip(texts)))
    actual = {tuple(row.paths): row.n_records for row in catalog_df.collect()}
    assert actual == {("a", "a[].b", "a[].c", "a[].c.d"): 2, ("b",): 1}


def test_detects_layout_of_typed_rows_with_nulls(spark):
    df = create_df(
        spark, "role string, text string", [(None, None), ("user", "\x00😀\n")]
    )
    turns_df = with_turns(df.select(to_json_record("role", "text").alias("record")))
    assert to_multiset(turns_df.select(F.inline("turns"))) == to_multiset(
        [("", ""), ("user", "\x00😀\n")]
    )


def test_adversarial_text_round_trips_without_injecting_turns(spark):
    rng = Random(4)
    fragments = [TEMPLATE.start, TEMPLATE.end, TEMPLATE.separator, *TEMPLATE.reserved]
    fragments += ["\\", "<", "<\\", "|im_end|>", "\n", "😀", "$1", "assistant"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(n % 7 + 1)
        ]
        for n in range(80)
    ]
    chats.append([("assistant", "long <s> " * 100_000)])
    rows = [
        (n, pos, [turn])
        for n, chat in enumerate(chats)
        for pos, turn in enumerate(chat)
    ]
    formatted_df = format_conversations(
        create_df(spark, TURNS_SCHEMA, rows), positions_per_part=3
    )
    full_text = "".join(row.text for row in formatted_df.collect())
    assert full_text.count(TEMPLATE.start) == full_text.count(TEMPLATE.end) == len(rows)
    assert not any(token in full_text for token in TEMPLATE.reserved)

    expected = []
    for n, chat in enumerate(chats):
        loss_text = "".join(text for role, text in chat if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        expected.append(
            (n, len(chat), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    assert to_multiset(
        compute_conversation_digests(formatted_df).drop("formatted_chars")
    ) == to_multiset(expected)


def test_turn_ordering_handles_ties_duplicates_and_nulls(spark):
    template = ChatTemplate("{a", "{b", "{c")
    rows = [
        (1, None, [("user", "last")]),
        (1, 0, [("user", "z")]),
        (1, 0, [("user", "y")]),
    ]
    rows += [(1, 1, [("assistant", "é{c")])] * 2 + [(None, 0, [])]
    records_df = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, rows), "part", "text"
    )
    formatted_df = format_conversations(records_df, template)
    actual = {
        row[:2]: (row.text, list(map(tuple, row.loss_spans)))
        for row in formatted_df.collect()
    }
    assert actual == {
        (1, 0): (
            "{auser{by{c{auser{bz{c" + r"{aassistant{bé{\c{c" * 2,
            [(35, 39), (54, 58)],
        ),
        (1, None): ("{auser{blast{c", []),
        (None, 0): ("", []),
    }


def test_empty_input_returns_no_conversations(spark):
    formatted_df = format_conversations(
        with_turns(create_df(spark, RECORDS_SCHEMA, []))
    )
    assert compute_conversation_digests(formatted_df).isEmpty()


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>", "<c>"), ("<a>", "<b>", "##"), ("<a>", "|", "<c>")]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
