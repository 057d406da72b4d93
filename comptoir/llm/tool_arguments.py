"""Parsing, schema validation and dependency ordering for the tool calls in a message."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

# An argument of the form ``{"$result": "<call id>"}`` references the result of another call.
REFERENCE_KEY = "$result"
_MAX_DEPTH = 100

_JSON_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}
# Min/max keywords by type. They constrain the value of a number, or the length of a string or array.
_BOUND_KEYWORDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}
_VALUE_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "required",
    "uniqueItems",
    "exclusiveMinimum",
    "exclusiveMaximum",
}
_MEMBER_KEYWORDS = {"items", "additionalProperties"}
_COMPOSITION_KEYWORDS = {"allOf", "anyOf", "oneOf"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$defs",
    "definitions",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def canonical_json(value: object) -> str:
    """Serialize a value to canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse_arguments(text: str | None) -> object:
    """Parse strict JSON, converting whole numbers to integers. Null or blank text parses as an empty object.

    Raises ``ValueError`` for malformed JSON, duplicate keys, non-finite numbers, lone surrogates and excessive nesting.
    """

    def parse_number(literal: str) -> float:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    def reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
        if len(obj := dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return obj

    try:
        value = json.loads(
            (text or "").strip() or "{}",
            parse_float=parse_number,
            object_pairs_hook=reject_duplicate_keys,
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    if any(depth > _MAX_DEPTH for depth, _ in _parts(value)):
        raise ValueError("nested too deeply")
    canonical_json(value).encode()
    return value


def find_references(value: object) -> list[str]:
    """Return the sorted, distinct ids of the calls whose results the arguments reference."""
    return sorted(
        {node[REFERENCE_KEY] for _, node in _parts(value) if _is_reference(node)}
    )


def resolve_schema(root: Mapping) -> Mapping:
    """Inline every ``$ref`` in a JSON Schema, as required by :func:`iter_violations`.

    Raises ``ValueError`` for a keyword that validation would ignore, or a recursive, external or undefined ``$ref``.
    """
    definitions = {
        f"#/{key}/{name}": subschema
        for key in ("$defs", "definitions")
        for name, subschema in root.get(key, {}).items()
    }

    def resolve(schema: Mapping | bool, ref_stack: tuple[str, ...]) -> Mapping | bool:
        if isinstance(schema, bool):
            return schema
        supported = {"$ref", "properties"}.union(
            _VALUE_KEYWORDS,
            _MEMBER_KEYWORDS,
            _ANNOTATION_KEYWORDS,
            *_BOUND_KEYWORDS.values(),
        )
        if unsupported := set(schema).difference(
            supported, filter(schema.get, _COMPOSITION_KEYWORDS)
        ):
            raise ValueError(
                f"unsupported or empty schema keywords: {', '.join(sorted(unsupported))}"
            )
        resolved = {
            key: resolve(schema[key], ref_stack)
            for key in _MEMBER_KEYWORDS & schema.keys()
        }
        resolved |= {
            key: [resolve(subschema, ref_stack) for subschema in schema[key]]
            for key in _COMPOSITION_KEYWORDS & schema.keys()
        }
        resolved["properties"] = {
            name: resolve(subschema, ref_stack)
            for name, subschema in schema.get("properties", {}).items()
        }
        if ref := schema.get("$ref"):
            if ref in ref_stack or ref not in definitions:
                raise ValueError(
                    f"the $ref {ref} is recursive or not defined in the schema"
                )
            resolved["allOf"] = [
                *resolved.get("allOf", ()),
                resolve(definitions[ref], (*ref_stack, ref)),
            ]
        return {**schema, **resolved}

    return resolve(root, ())


def iter_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield each JSON Schema violation as ``path: keyword``. A result reference is accepted in place of any value."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    types = schema.get("type", _JSON_TYPES)
    if not any(
        type(value) in _JSON_TYPES[name]
        for name in ([types] if isinstance(types, str) else types)
    ):
        yield f"{path}: type"
        return
    if "enum" in schema and canonical_json(value) not in map(
        canonical_json, schema["enum"]
    ):
        yield f"{path}: enum"
    if "const" in schema and canonical_json(value) != canonical_json(schema["const"]):
        yield f"{path}: const"
    for subschema in schema.get("allOf", ()):
        yield from iter_violations(value, subschema, path)
    for keyword in filter(schema.get, ("anyOf", "oneOf")):
        n_matches = sum(
            not any(iter_violations(value, subschema, path))
            for subschema in schema[keyword]
        )
        if not n_matches or (
            keyword == "oneOf" and n_matches > 1 and not find_references(value)
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield f"{path}: pattern"
    if type(value) in _BOUND_KEYWORDS:
        (min_key, max_key), size = _BOUND_KEYWORDS[type(value)], (
            len(value) if isinstance(value, str | list) else value
        )
        if size < schema.get(min_key, -math.inf):
            yield f"{path}: {min_key}"
        if size > schema.get(max_key, math.inf):
            yield f"{path}: {max_key}"
    if type(value) in _JSON_TYPES["number"]:
        if value <= schema.get("exclusiveMinimum", -math.inf):
            yield f"{path}: exclusiveMinimum"
        if value >= schema.get("exclusiveMaximum", math.inf):
            yield f"{path}: exclusiveMaximum"
    if isinstance(value, list):
        if schema.get("uniqueItems") and len(set(map(canonical_json, value))) < len(
            value
        ):
            yield f"{path}: uniqueItems"
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[key], subschema, f"{path}.{key}")


def topological_sort(
    call_ids: Sequence[str | None], dependencies: Sequence[Sequence[str]]
) -> tuple[list[int], list[int]]:
    """Return the call indices in dependency order (ties keep input order), and the indices blocked by a cycle."""
    index_by_id = {
        call_id: index for index, call_id in reversed(list(enumerate(call_ids)))
    }
    sorter = TopologicalSorter()
    for index, dependency_ids in enumerate(dependencies):
        sorter.add(
            index,
            *(
                index_by_id[call_id]
                for call_id in dependency_ids
                if call_id in index_by_id
            ),
        )
    with suppress(CycleError):
        sorter.prepare()
    ordered = []
    while ready := sorted(sorter.get_ready()):
        ordered += ready
        sorter.done(*ready)
    return ordered, sorted(set(range(len(call_ids))).difference(ordered))


def _is_reference(value: object) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE_KEY), str)
    )


def _parts(value: object) -> Iterator[tuple[int, object]]:
    stack = [(0, value)]
    while stack:
        depth, node = stack.pop()
        yield depth, node
        if isinstance(node, dict | list):
            stack += [
                (depth + 1, child)
                for child in (node.values() if isinstance(node, dict) else node)
            ]
