"""Convert chat logs to canonical JSON, with each tool call validated, ordered and followed by its result.

A message is ``(conv_id, turn, role, text, tool_calls, tool_call_id)``. ``tool_calls`` is an array of
``(id, name, arguments)`` with the arguments as a JSON string. A message with role ``tool`` holds the result of the
call identified by its ``tool_call_id`` and may appear anywhere in the conversation. No step needs to hold an entire
conversation in memory.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comptoir.llm import tool_arguments
from comptoir.llm.corpus import Batches, sanitize_text, write_scratch
from comptoir.operators.frames import union_all
from comptoir.operators.lookup import lookup
from comptoir.operators.running import add_running_total

Schemas = Mapping[str, Mapping]

_CALL_KEY = ["conv_id", "message", "rank"]
_VALIDATED_CALLS_SCHEMA = "message long, rank int, call_id string, name string, arguments string, needs array<string>, problems array<string>"
_PARTS_SCHEMA = (
    "part long, json string, n_messages long, n_calls long, problems array<string>"
)


def link_tool_calls(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """Join tool calls to their results, returning one row per call and one per unmatched result.

    ``message`` and ``result_message`` are 1-based message numbers within a conversation. ``rank`` is the call's
    position in dependency order within its message; any other call it references must be in an earlier message.
    If a call id is reused, its n-th result is matched to its n-th call. ``schemas`` maps each tool name to the
    JSON Schema for its arguments.

    Invalid rows are kept and flagged in ``problems``: ``invalid_json``, ``unknown_tool``, schema violations,
    ``dependency_cycle``, ``unresolved_reference``, ``missing_result`` and ``orphan_result``.
    Null ids never match.
    """
    return _join_calls_to_results(_number_messages(messages), schemas)


def format_conversations(
    messages: DataFrame, schemas: Schemas, part_messages: int = 1000
) -> DataFrame:
    """Serialize conversations to canonical JSON, split into parts of ``part_messages`` messages.

    Returns ``(conv_id, part, json, n_messages, n_calls, problems)``. ``json`` holds the messages in turn order, each
    followed by its tool results in the order assigned by :func:`link_tool_calls`. The same content always produces
    the same bytes, regardless of argument formatting or the order in which results arrived.

    Null text becomes an empty string, null turns sort first, and ties are broken by content hash. Duplicate rows are
    kept, extra columns are ignored, and messages with a null ``conv_id`` are dropped.
    """
    numbered = _number_messages(messages)
    linked_calls = write_scratch(
        _join_calls_to_results(numbered, schemas), "linked-calls"
    )
    grouped_calls = linked_calls.where("message is not null").groupBy(
        "conv_id", "message"
    )
    call_struct = struct("rank", "call_id", "name", "arguments", "result", "problems")
    chat_messages = numbered.where("role is distinct from 'tool'").select(
        "conv_id", "message", "role", "text"
    )
    chat_messages = chat_messages.join(
        grouped_calls.agg(array_sort(collect_list(call_struct)).alias("calls")),
        _CALL_KEY[:2],
        "left",
    )
    orphan_results = linked_calls.where("message is null").selectExpr(
        "conv_id",
        "result_message as message",
        "'tool' as role",
        "result as text",
        "call_id",
        "problems",
    )
    entries = array_sort(
        collect_list(struct("message", "role", "text", "call_id", "calls", "problems"))
    )
    parts = union_all([chat_messages, orphan_results]).groupBy(
        "conv_id", expr(f"(message - 1) div {part_messages}").alias("part")
    )

    def serialize_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = [_serialize_part(part.as_py()) for part in batch["entries"]]
            yield _build_keyed_batch(batch.drop_columns("entries"), rows, arrow_schema)

    output_schema = _schema_with_conv_id(messages, _PARTS_SCHEMA)
    arrow_schema = to_arrow_schema(output_schema)
    return parts.agg(entries.alias("entries")).mapInArrow(
        serialize_batches, output_schema
    )


def _number_messages(messages: DataFrame) -> DataFrame:
    content_cols = ["role", "text", "tool_calls", "tool_call_id"]
    df = (
        messages.select("conv_id", "turn", *content_cols)
        .withColumn("text", sanitize_text("text"))
        .dropna(subset="conv_id")
    )
    df = df.withColumn("content", xxhash64(*content_cols))
    return write_scratch(
        add_running_total(df, ["conv_id"], ["turn", "content"], lit(1), "message"),
        "messages",
    )


def _join_calls_to_results(numbered_messages: DataFrame, schemas: Schemas) -> DataFrame:
    calls = write_scratch(_validate_calls(numbered_messages, schemas), "calls")
    results = numbered_messages.where("role = 'tool'").selectExpr(
        "conv_id",
        "tool_call_id as call_id",
        "message as result_message",
        "text as result",
    )
    join_keys = ["conv_id", "call_id"]
    numbered_calls = add_running_total(
        calls.drop("needs"), join_keys, ["message", "rank"], lit(1), "use"
    )
    numbered_results = add_running_total(
        results, join_keys, ["result_message"], lit(1), "use"
    )
    joined = numbered_calls.join(
        numbered_results.hint("shuffle_hash"), [*join_keys, "use"], "full"
    )

    first_occurrences = calls.groupBy(*join_keys).agg(F.min("message").alias("made"))
    references = lookup(
        calls.select(*_CALL_KEY, explode("needs").alias("call_id")),
        first_occurrences,
        join_keys,
    )
    unresolved = (
        references.where("made is null or made > message")
        .selectExpr(*_CALL_KEY, "true as unresolved")
        .distinct()
    )
    link_problems = array(
        when(col("unresolved"), "unresolved_reference"),
        when(isnull("result_message"), "missing_result"),
        when(isnull("message"), "orphan_result"),
    )
    problems = concat(
        coalesce("problems", array()), array_compact(link_problems)
    ).alias("problems")
    return lookup(joined, unresolved, _CALL_KEY).select(
        *_CALL_KEY, "call_id", "name", "arguments", "result_message", "result", problems
    )


def _validate_calls(numbered_messages: DataFrame, schemas: Schemas) -> DataFrame:
    """Validate tool calls, returning one row per call. ``needs`` lists referenced call ids outside its message."""
    schemas = {
        name: tool_arguments.resolve_schema(tool_schema)
        for name, tool_schema in schemas.items()
    }
    output_schema = _schema_with_conv_id(numbered_messages, _VALIDATED_CALLS_SCHEMA)
    arrow_schema = to_arrow_schema(output_schema)

    def validate_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = [
                row
                for calls in batch["tool_calls"]
                for row in _validate_message_calls(calls.as_py(), schemas)
            ]
            parent_indices = batch["tool_calls"].value_parent_indices()
            yield _build_keyed_batch(
                batch.drop_columns("tool_calls").take(parent_indices),
                rows,
                arrow_schema,
            )

    message_calls = numbered_messages.select(
        "conv_id", "message", array_compact("tool_calls").alias("tool_calls")
    )
    return message_calls.where(
        "role is distinct from 'tool' and size(tool_calls) > 0"
    ).mapInArrow(validate_batches, output_schema)


def _validate_message_calls(calls: list[dict], schemas: Schemas) -> Iterator[dict]:
    rows = []
    for call in calls:
        problems = [] if call["name"] in schemas else ["unknown_tool"]
        try:
            value = tool_arguments.parse_arguments(call["arguments"])
            problems += tool_arguments.iter_violations(
                value, schemas.get(call["name"], True)
            )
        except ValueError:
            value = call["arguments"]
            problems.append("invalid_json")
        arguments = tool_arguments.canonical_json(value)
        references = tool_arguments.find_references(value)
        rows.append(
            dict(
                call_id=call["id"],
                name=call["name"],
                arguments=arguments,
                needs=references,
                problems=problems,
            )
        )

    call_ids = [row["call_id"] for row in rows]
    ordered, blocked = tool_arguments.topological_sort(
        call_ids, [row["needs"] for row in rows]
    )
    for index in blocked:
        rows[index]["problems"].append("dependency_cycle")
    local_ids = set(call_ids)
    for rank, index in enumerate(ordered + blocked):
        yield {
            **rows[index],
            "rank": rank,
            "needs": [ref for ref in rows[index]["needs"] if ref not in local_ids],
        }


def _serialize_part(entries: list[dict]) -> dict:
    messages, problems, n_calls = [], set(), 0
    for entry in entries:
        message, calls = {"role": entry["role"], "content": entry["text"]}, entry[
            "calls"
        ] or []
        if entry["role"] == "tool":
            message["tool_call_id"] = entry["call_id"]
        if calls:
            message["tool_calls"] = [
                {
                    "id": call["call_id"],
                    "name": call["name"],
                    "arguments": json.loads(call["arguments"]),
                }
                for call in calls
            ]
        messages.append(message)
        messages += [
            {
                "role": "tool",
                "tool_call_id": call["call_id"],
                "name": call["name"],
                "content": call["result"],
            }
            for call in calls
            if call["result"] is not None
        ]
        problems.update(entry["problems"] or (), *(call["problems"] for call in calls))
        n_calls += len(calls)
    payload = tool_arguments.canonical_json({"messages": messages})
    return {
        "json": payload,
        "n_messages": len(messages),
        "n_calls": n_calls,
        "problems": sorted(problems),
    }


def _schema_with_conv_id(messages: DataFrame, ddl: str) -> StructType:
    """Build a schema from ``ddl``, prepending ``conv_id`` with the same type as in ``messages``."""
    return StructType([messages.schema["conv_id"], *StructType.fromDDL(ddl)])


def _build_keyed_batch(
    keys: pa.RecordBatch, rows: list[dict], arrow_schema: pa.Schema
) -> pa.RecordBatch:
    values = pa.RecordBatch.from_pylist(
        rows, pa.schema(list(arrow_schema)[keys.num_columns :])
    )
    return pa.record_batch(keys.columns + values.columns, schema=arrow_schema)
