"""Tests for tool-call linking. All conversations are synthetic."""

import json

import pytest
from pyspark.sql.functions import lit

from comptoir.llm import tool_arguments
from comptoir.llm.tool_calls import format_conversations, link_tool_calls
from tests.helpers import collect_multiset

SCHEMAS = {
    "find": {
        "type": "object",
        "properties": {
            "city": {"type": "string", "minLength": 2, "pattern": "^[A-ZÉ]"},
            "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
            "units": {"type": "array", "items": {"enum": ["C", 1]}, "maxItems": 2},
        },
        "required": ["city"],
        "additionalProperties": False,
    },
    "echo": {},
}
BOOKING = {
    "$defs": {
        "card": {"properties": {"kind": {"const": "card"}}},
        "cash": {"properties": {"kind": {"const": "cash"}}},
        "share": {"type": "number", "exclusiveMinimum": 0, "exclusiveMaximum": 1},
    },
    "properties": {
        "pay": {"oneOf": [{"$ref": "#/$defs/card"}, {"$ref": "#/$defs/cash"}]},
        "note": {"anyOf": [{"type": "string"}, {"type": "null"}]},
        "shares": {
            "uniqueItems": True,
            "items": {"$ref": "#/$defs/share", "allOf": [{"maximum": 0.9}]},
        },
    },
}
MESSAGES_SCHEMA = (
    "conv_id string, turn long, role string, text string, "
    "tool_calls array<struct<id string, name string, arguments string>>, tool_call_id string"
)


def log(spark, rows):
    conflicting_columns = {
        name: lit("x") for name in ("message", "content", "use", "rank", "problems")
    }
    return spark.createDataFrame(rows, MESSAGES_SCHEMA).withColumns(conflicting_columns)


def make_tool_call_message(turn, *calls, conversation="c"):
    return conversation, turn, "assistant", None, list(calls), None


def make_tool_result_message(turn, call_id, text="ok", conversation="c"):
    return conversation, turn, "tool", text, None, call_id


def make_dependent_call(call_id, dependency_id):
    return call_id, "echo", json.dumps({"of": [{"$result": dependency_id}]})


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"city": "Évry", "days": 7.0, "units": ["C", 1]}', []),
        ('{"city": {"$result": "a"}, "days": null}', []),
        ("", ["$.city: required"]),
        ("[]", ["$: type"]),
        (
            '{"city": "x", "days": true}',
            ["$.city: pattern", "$.city: minLength", "$.days: type"],
        ),
        (
            '{"city": "Pau", "days": 8, "more": 1}',
            ["$.days: maximum", "$.more: not allowed"],
        ),
        (
            '{"city": "Pau", "units": ["C", true, 1]}',
            ["$.units: maxItems", "$.units[1]: enum"],
        ),
    ],
)
def test_reports_schema_violations(arguments, expected):
    assert (
        list(
            tool_arguments.iter_violations(
                tool_arguments.parse_arguments(arguments), SCHEMAS["find"]
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "text",
    [
        '{"a": 1',
        '{"a": 1, "a": 2}',
        "NaN",
        "1e999",
        '"\\ud800"',
        "[" * 9999 + "]" * 9999,
    ],
    ids=lambda t: t[:16],
)
def test_rejects_arguments_without_canonical_form(text):
    with pytest.raises(ValueError):
        tool_arguments.parse_arguments(text)


def test_rejects_unsupported_schema():
    with pytest.raises(ValueError, match="oneOf"):
        tool_arguments.resolve_schema({"properties": {"a": {"oneOf": []}}})


@pytest.mark.parametrize(
    ("schema", "reason"),
    [
        ({"anyOf": [{"patternProperties": {}}]}, "patternProperties"),
        ({"$ref": "other.json"}, "not defined"),
        (
            {"$ref": "#/$defs/a", "$defs": {"a": {"items": {"$ref": "#/$defs/a"}}}},
            "recursive",
        ),
    ],
)
def test_rejects_unsupported_subschemas_and_refs(schema, reason):
    with pytest.raises(ValueError, match=reason):
        tool_arguments.resolve_schema(schema)


def test_validates_arguments_against_refs_and_combinators(spark):
    expected = {
        '{"pay": {"kind": "cash"}, "note": null, "shares": [0.2, 0.8]}': [],
        '{"pay": {"kind": {"$result": "0"}}}': [],
        '{"pay": {}}': ["$.pay: oneOf"],
        '{"pay": {"kind": "cheque"}, "note": 3}': ["$.note: anyOf", "$.pay: oneOf"],
        '{"shares": [0.5, 0.50]}': ["$.shares: uniqueItems"],
        '{"shares": [0]}': ["$.shares[0]: exclusiveMinimum"],
        '{"shares": [1]}': ["$.shares[0]: maximum", "$.shares[0]: exclusiveMaximum"],
    }
    rows = [
        make_tool_call_message(turn, (str(turn), "book", arguments))
        for turn, arguments in enumerate(expected)
    ]
    linked_df = link_tool_calls(
        log(
            spark,
            rows
            + [make_tool_result_message(9, str(turn)) for turn in range(len(rows))],
        ),
        {"book": BOOKING},
    )
    assert [row.problems for row in linked_df.orderBy("message").collect()] == list(
        expected.values()
    )


def test_calls_are_ordered_by_dependency_and_followed_by_their_results(spark):
    rows = [
        ("c", 9, "assistant", "Mild.", None, None),
        make_tool_result_message(3, "a", "12"),
        make_tool_result_message(2, "b", "twelve"),
        make_tool_call_message(
            1,
            make_dependent_call("b", "a"),
            ("a", "find", '{ "days": 2.0,\n "city": "\\u00c9vry" }'),
        ),
        ("c", 0, "user", "Weather?", [], None),
    ]
    assert format_conversations(log(spark, rows), SCHEMAS).collect() == [
        (
            "c",
            0,
            '{"messages":[{"content":"Weather?","role":"user"},'
            '{"content":"","role":"assistant","tool_calls":['
            '{"arguments":{"city":"Évry","days":2},"id":"a","name":"find"},'
            '{"arguments":{"of":[{"$result":"a"}]},"id":"b","name":"echo"}]},'
            '{"content":"12","name":"find","role":"tool","tool_call_id":"a"},'
            '{"content":"twelve","name":"echo","role":"tool","tool_call_id":"b"},'
            '{"content":"Mild.","role":"assistant"}]}',
            5,
            2,
            [],
        )
    ]


def test_reports_errors_without_dropping_calls_or_results(spark):
    rows = [
        make_tool_call_message(
            1,
            make_dependent_call("x", "y"),
            make_dependent_call("y", "x"),
            make_dependent_call("early", "late"),
            ("cut", "echo", "{"),
            None,
        ),
        make_tool_call_message(
            2,
            make_dependent_call("late", "x"),
            ("again", "gone", None),
            (None, "echo", "{}"),
        ),
        make_tool_call_message(3, ("again", "find", "{}")),
        *(
            make_tool_result_message(4, call_id)
            for call_id in ("x", "y", "early", "cut", "late", "stray", None)
        ),
        make_tool_result_message(5, "again", "first"),
        make_tool_result_message(6, "again", "second"),
        make_tool_result_message(0, "x", "elsewhere", conversation="d"),
    ]
    linked_rows = link_tool_calls(log(spark, rows), SCHEMAS).collect()
    assert len(linked_rows) == 11
    assert {(row.call_id, row.result): row.problems for row in linked_rows} == {
        ("x", "ok"): ["dependency_cycle"],
        ("y", "ok"): ["dependency_cycle"],
        ("early", "ok"): ["unresolved_reference"],
        ("cut", "ok"): ["invalid_json"],
        ("late", "ok"): [],
        ("again", "first"): ["unknown_tool"],
        ("again", "second"): ["$.city: required"],
        (None, None): ["missing_result"],
        (None, "ok"): ["orphan_result"],
        ("stray", "ok"): ["orphan_result"],
        ("x", "elsewhere"): ["orphan_result"],
    }
    counts_df = format_conversations(log(spark, rows), SCHEMAS).select(
        "conv_id", "n_messages", "n_calls"
    )
    assert sorted(counts_df.collect()) == [("c", 12, 8), ("d", 1, 0)]


def test_long_conversation_with_ties_and_nulls_splits_identically_after_repartition(
    spark,
):
    rows = [("c", i // 3, "user", f"line {i % 250}", None, None) for i in range(500)]
    rows += [("c", None, None, None, None, None)] * 2 + [
        ("c", 999, "user", "x" * 500_000, None, None)
    ]
    input_df = log(spark, [*rows, (None, 0, "user", "no conversation", None, None)])

    parts_df = format_conversations(input_df, SCHEMAS, part_messages=200)

    messages = [
        message
        for row in sorted(parts_df.collect())
        for message in json.loads(row.json)["messages"]
    ]
    assert sorted(parts_df.select("part", "n_messages").collect()) == [
        (0, 200),
        (1, 200),
        (2, 103),
    ]
    assert (
        messages[:2] == [{"content": "", "role": None}] * 2
        and len(messages[-1]["content"]) == 500_000
    )
    repartitioned_parts_df = format_conversations(
        input_df.repartition(5), SCHEMAS, part_messages=200
    )
    assert collect_multiset(parts_df, "part", "json") == collect_multiset(
        repartitioned_parts_df, "part", "json"
    )


def test_empty_log_returns_no_conversations(spark):
    assert format_conversations(log(spark, []), SCHEMAS).collect() == []
