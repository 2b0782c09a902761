"""Test tool call linking, ordering, validation and serialisation. All chat turns are synthetic."""

import json
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from tablesync.llm import jobs
from tablesync.llm.json_values import canonical, check_schema, parse, iter_violations
from tablesync.llm.tool_calls import (
    link_tool_calls,
    serialise_conversations,
    topological_order,
)
from tests.helpers import assert_rows_equal, get_query_plan
from tests.llm.corpus import with_conflicting_columns

MESSAGES_SCHEMA = """
    conv_id bigint, turn bigint, role string, text string,
    tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string
"""
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    }
}


def make_tool_call(call_id: str | None, needs: str | None = None) -> tuple:
    return call_id, "add", json.dumps({"x": {"$ref": needs} if needs else 1})


def make_assistant_message(turn: int, *calls: tuple | None, conv_id: int = 1) -> tuple:
    return conv_id, turn, "assistant", "", list(calls), None


def make_tool_result(
    turn: int, call_id: str | None, text: str = "ok", conv_id: int = 1
) -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def summarise_items(items: DataFrame) -> list[str]:
    """Return each item's kind, call ID and validation errors, in conversation order."""
    return [
        " ".join([row.kind, json.loads(row.json).get("call_id") or "-", *row.problems])
        for row in items.orderBy("conv_id", "place").collect()
    ]


def test_orders_calls_after_dependencies_and_results_after_calls(frame):
    rows = [
        make_tool_result(0, "b", "3"),
        make_tool_result(2, "a", "é\n"),
        (1, 3, "user", "Thanks", None, None),
    ]
    rows.append(
        make_assistant_message(
            1,
            make_tool_call("b", needs="a"),
            ("a", "add", '{ "y": 2.50,\n"x": 1.0e0 }'),
        )
    )
    items = link_tool_calls(frame(MESSAGES_SCHEMA, rows).coalesce(2), TOOL_SCHEMAS)
    expected = (
        '[{"content":"","role":"assistant","type":"message"},'
        '{"arguments":{"x":1,"y":2.5},"call_id":"a","name":"add","type":"tool_call"},'
        '{"call_id":"a","content":"é\\n","type":"tool_result"},'
        '{"arguments":{"x":{"$ref":"a"}},"call_id":"b","name":"add","type":"tool_call"},'
        '{"call_id":"b","content":"3","type":"tool_result"},'
        '{"content":"Thanks","role":"user","type":"message"}]'
    )
    assert serialise_conversations(items).collect() == [(1, 0, 6, 2, [], expected)]
    assert "Exchange" not in get_query_plan(items.where("kind = 'message'"))


def test_invalid_calls_and_results_are_kept_and_flagged(frame):
    rows = [
        make_assistant_message(
            1,
            make_tool_call("a", needs="b"),
            make_tool_call("b", needs="a"),
            make_tool_call("c", needs="later"),
            None,
        ),
        make_assistant_message(
            2,
            ("d", "sub", "{"),
            ("e", "add", '{"x": "1"}'),
            make_tool_call("c"),
            make_tool_call("later", needs="a"),
        ),
        *(
            make_tool_result(3 + n, call_id)
            for n, call_id in enumerate(["a", "b", "c", "c", "d", "e", "f", None])
        ),
        make_tool_result(1, "later", conv_id=2),
    ]
    assert summarise_items(
        link_tool_calls(frame(MESSAGES_SCHEMA, rows).coalesce(2), TOOL_SCHEMAS)
    ) == [
        "message -",
        *(
            "tool_call c unresolved_reference",
            "tool_result c",
            "tool_result c repeated_result",
        ),
        "tool_call - missing_id unknown_tool no_result",
        *("tool_call a cycle", "tool_result a", "tool_call b cycle", "tool_result b"),
        "message -",
        *("tool_call d unknown_tool malformed_arguments", "tool_result d"),
        *("tool_call e $.x: type", "tool_result e"),
        *("tool_call c repeated_id", "tool_call later no_result"),
        *(
            "tool_result f no_call",
            "tool_result - no_call",
            "tool_result later no_call",
        ),
    ]


def test_reused_call_id_causes_no_fan_out_and_long_conversations_are_split(frame):
    rows = [
        row
        for n in range(300)
        for row in (
            make_assistant_message(2 * n, make_tool_call("a")),
            make_tool_result(2 * n + 1, "a"),
        )
    ]
    rows += [(1, 600, "user", f"tie {n}", None, None) for n in range(150)] * 2
    items = link_tool_calls(
        frame(MESSAGES_SCHEMA, [*rows, make_assistant_message(0, conv_id=2)]).coalesce(
            2
        ),
        TOOL_SCHEMAS,
    )
    ordered_items = items.orderBy("conv_id", "place").collect()
    assert len(ordered_items) == len(rows) + 300 + 1

    parts = sorted(serialise_conversations(items, items_per_part=500).collect())
    assert [tuple(part[:3]) for part in parts] == [
        (1, 0, 500),
        (1, 1, 500),
        (1, 2, 50),
        (2, 0, 1),
    ]
    deduplicated = [
        json.loads(row.json)
        for previous, row in pairwise([None, *ordered_items])
        if row != previous
    ]
    assert [item for part in parts for item in json.loads(part.json)] == deduplicated


def test_handles_nulls_long_texts_and_conflicting_columns(frame):
    long_text = "word " * 400_000
    rows = [
        (None,) * 6,
        make_assistant_message(5, make_tool_call("a"), conv_id=None),
        make_tool_result(None, "a", long_text, conv_id=None),
    ]
    messages = with_conflicting_columns(
        frame(MESSAGES_SCHEMA, rows), "place", "json", "call_id", "conversation"
    )
    [chat] = serialise_conversations(link_tool_calls(messages, TOOL_SCHEMAS)).collect()
    assert (chat.conv_id, chat.n_items, chat.problems) == (None, 4, [])
    assert [item.get("content") for item in json.loads(chat.json)] == [
        "",
        None,
        long_text,
        None,
    ]


def test_empty_input_produces_no_conversations(frame):
    assert_rows_equal(
        serialise_conversations(
            link_tool_calls(frame(MESSAGES_SCHEMA, []), TOOL_SCHEMAS)
        ),
        [],
    )


def test_conversations_without_tool_columns_round_trip(spark, sample_dir):
    turns = jobs.read(spark, sample_dir, "conversations")
    chats = serialise_conversations(link_tool_calls(turns, {})).collect()
    items = [(chat.conv_id, item) for chat in chats for item in json.loads(chat.json)]
    actual = {(conv_id, item["role"], item["content"]) for conv_id, item in items}
    assert actual == set(map(tuple, turns.select("conv_id", "role", "text").collect()))
    assert all(chat.json == canonical(json.loads(chat.json)) for chat in chats)


@given(st.lists(st.sets(st.integers(0, 5), max_size=2), min_size=6, max_size=6))
def test_topological_order_picks_lowest_index_ready_task(needs):
    expected_order = []
    while ready := [
        n
        for n, dependencies in enumerate(needs)
        if n not in expected_order and dependencies <= set(expected_order)
    ]:
        expected_order.append(ready[0])
    assert topological_order(needs) == expected_order


@pytest.mark.parametrize(
    "text",
    [
        '{"a": 1, "a": 2}',
        "NaN",
        "1e999",
        '"\\ud800"',
        "[" * 200 + "]" * 200,
        "[" * 10**5,
    ],
    ids=["repeated key", "not a number", "infinite", "surrogate", "deep", "endless"],
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    ("schema", "fitting", "breaking", "problem"),
    [
        ({"type": ["integer", "null"]}, "2.0", "true", "$: type"),
        ({"enum": [1.0, "a"]}, "1", "true", "$: enum"),
        ({"const": {"a": [1]}}, '{"a": [1]}', "{}", "$: const"),
        ({"exclusiveMinimum": 0, "maxLength": 1}, "55", "0", "$: exclusiveMinimum"),
        ({"maxLength": 2, "pattern": "^a"}, '"a😀"', '"b"', "$: pattern"),
        ({"items": {"maximum": 1}, "minItems": 1}, "[1]", "[0, 2]", "$[1]: maximum"),
        ({"required": ["a"]}, '{"a": null}', "{}", "$.a: required"),
        (
            {"additionalProperties": False},
            '{"$ref": "c"}',
            '{"b": 1}',
            "$.b: not allowed",
        ),
        ({"anyOf": [{"type": "string"}, {"minimum": 3}]}, "3", "2", "$: anyOf"),
    ],
)
def test_validates_arguments_against_schema(schema, fitting, breaking, problem):
    check_schema(schema)
    assert list(iter_violations(parse(fitting), schema)) == []
    assert list(iter_violations(parse(breaking), schema)) == [problem]


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})
