"""Tests for chat formatting and tool-call parsing. All chat turns are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from eigenlens.llm.chat import format_conversations
from eigenlens.llm.tool_calls import canonical, parse_turn, find_schema_violations

TOOL_SCHEMAS = {
    "find": {
        "type": "object",
        "properties": {
            "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
            "days": {
                "type": "array",
                "items": {"type": "integer", "maximum": 7},
                "maxItems": 2,
            },
            "unit": {"anyOf": [{"enum": ["C", 1]}, {"type": "null"}]},
        },
        "required": ["city"],
        "additionalProperties": False,
    },
    "any": {},
}


def _format_tool_call(call_id, name="any", **arguments):
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'arguments': arguments}, indent=1)}</tool_call>"


def _format_tool_result(call_id, content="ok"):
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def _run_format_conversations(spark, turns, **options):
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    ).coalesce(2)
    with_conflicting_columns = turns_df.withColumns(
        dict.fromkeys(["part", "place", "span", "record", "id"], F.lit("extra"))
    )
    return sorted(
        format_conversations(
            with_conflicting_columns, TOOL_SCHEMAS, **options
        ).collect(),
        key=lambda row: str(row[:2]),
    )


def test_tool_results_follow_calls_in_dependency_order(spark):
    turns = [
        (1, 0, "user", "Wetter in Köln?"),
        (
            1,
            1,
            "assistant",
            f"Moment. {_format_tool_call('b', of={'$result': 'a'})}{_format_tool_call('a', 'find', days=[2.0], city='Köln')}",
        ),
        (1, 2, "tool", _format_tool_result("b", {"z": 1, "a": None})),
        (1, 3, "user", "Und?"),
        (1, 4, "tool", _format_tool_result("a")),
        (2, 0, "tool", _format_tool_result("a", "of another conversation")),
    ]
    first, second = _run_format_conversations(spark, turns[::-1] + turns[:3])
    assert first[:5] == (1, 0, 5, 2, []) and second.problems == ["orphan_result:a"]
    assert first.record == (
        '{"messages":[{"content":"Wetter in Köln?","role":"user"},'
        '{"content":"Moment.","role":"assistant","tool_calls":['
        '{"arguments":{"city":"Köln","days":[2]},"id":"a","name":"find"},'
        '{"arguments":{"of":{"$result":"a"}},"id":"b","name":"any"}]},'
        '{"content":"ok","role":"tool","tool_call_id":"a"},'
        '{"content":{"a":null,"z":1},"role":"tool","tool_call_id":"b"},'
        '{"content":"Und?","role":"user"}]}'
    )


def test_reports_problems_without_dropping_content(spark):
    cycle = _format_tool_call("a", x={"$result": "b"}) + _format_tool_call(
        "b", x=[{"$result": "a"}]
    )
    turns = [
        (
            1,
            0,
            "assistant",
            cycle + _format_tool_call("c", "nothing", x={"$result": "late"}),
        ),
        (
            1,
            1,
            "tool",
            _format_tool_result("a")
            + _format_tool_result("b")
            + _format_tool_result("b", "again"),
        ),
        (
            1,
            2,
            "assistant",
            _format_tool_call("a")
            + _format_tool_call("late", "find")
            + "<tool_call>{broken</tool_call>",
        ),
        (1, 3, "user", _format_tool_call("quoted")),
    ]
    (row,) = _run_format_conversations(spark, turns)
    assert sorted(row.problems) == [
        "bad_argument:late:$.city:required",
        "cycle:a",
        "cycle:b",
        "duplicate_call:a",
        "malformed_block:2",
        "orphan_result:b",
        "unanswered_call:c",
        "unanswered_call:late",
        "unknown_tool:c",
        "unmet_dependency:c:late",
    ]
    assert (row.n_messages, row.n_calls) == (6, 5)
    assert all(fragment in row.record for fragment in ("again", "{broken", "quoted"))


def test_splits_long_conversations_and_tied_turns_preserving_call_links(spark):
    user_turns = [(1, turn, "user", str(turn)) for turn in range(1, 40)]
    tied_turns = [(2, None, "user", str(number)) for number in range(200)]
    rows = _run_format_conversations(
        spark,
        [
            (1, 0, "assistant", _format_tool_call("a")),
            *user_turns,
            (1, 39, "tool", _format_tool_result("a")),
            *tied_turns,
        ],
        part_turns=10,
    )
    assert [row.n_messages for row in rows if row.conv_id == 1] == [11, 10, 10, 10]
    assert not any(row.problems for row in rows)
    assert (
        sum(row.n_messages for row in rows) == 241
        and max(row.n_messages for row in rows) < 25
    )


def test_splits_by_turn_count_regardless_of_numbering(spark, nothing_is_small):
    turns_at_limit = [
        (1, turn, "user", str(turn)) for turn in (None, *range(-4000, 5000, 1000))
    ]
    turns_over_limit = [
        (None, turn, "user", str(turn)) for turn in (None, *range(300, 7500, 300))
    ]
    rows = _run_format_conversations(
        spark,
        turns_at_limit * 3
        + turns_over_limit
        + [(2, 0, "user", "a"), (2, 10**12, "user", "b")],
        part_turns=10,
    )
    assert {row[:2]: row.n_messages for row in rows} == {
        (1, None): 10,
        (2, 0): 2,
        (None, None): 10,
        (None, 3000): 10,
        (None, 6000): 5,
    }


def test_nulls_and_empty_tables(spark):
    (row,) = _run_format_conversations(
        spark,
        [
            (None, 0, "user", "x" * 300_000),
            (None, None, None, None),
            (None, 0, "system", ""),
        ],
    )
    messages = json.loads(row.record)["messages"]
    assert [(message["role"], len(message["content"])) for message in messages] == [
        ("unknown", 0),
        ("system", 0),
        ("user", 3e5),
    ]
    assert row[:2] == (None, None) and not _run_format_conversations(spark, [])


@pytest.mark.parametrize(
    ("arguments", "faults"),
    [
        ({"city": "Ulm", "days": [1], "unit": None}, []),
        ({"city": {"$result": "a"}}, []),
        (
            {"city": "u", "other": 1},
            ["$.city:pattern", "$.city:minLength", "$.other:unexpected"],
        ),
        (
            {"city": "Ulm", "days": [8, True, 1]},
            ["$.days:maxItems", "$.days[0]:maximum", "$.days[1]:type"],
        ),
        ({"city": "Ulm", "unit": True}, ["$.unit:anyOf"]),
        ([], ["$:type"]),
    ],
)
def test_validates_arguments_against_schema(arguments, faults):
    assert list(find_schema_violations(arguments, TOOL_SCHEMAS["find"])) == faults


@pytest.mark.parametrize(
    "arguments", ["NaN", "1e999", "[" * 100 + "]" * 100, "[" * 100_000], ids=len
)
def test_non_finite_or_deeply_nested_json_is_kept_as_text(arguments):
    text = (
        f'<tool_call>{{"id": "a", "name": "any", "arguments": {arguments}}}</tool_call>'
    )
    assert parse_turn("assistant", text) == (text, [], [], True)


def test_parses_string_encoded_arguments_with_lone_surrogates():
    text = r'<tool_call>{"id": "a", "name": "any", "arguments": "{\"b\": 1e1, \"a\": \"\\ud800\"}"}</tool_call>'
    assert (
        canonical(parse_turn("assistant", text).calls[0]["arguments"])
        == r'{"a":"\ud800","b":10}'
    )
