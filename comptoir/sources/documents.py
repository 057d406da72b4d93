"""Strict parsing, flattening and serialisation of JSON documents."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    map_values,
    size,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from comptoir.functions.times import JSON_TIMESTAMP_OPTIONS
from comptoir.operators.frames import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}


def with_parsed_json(
    df: DataFrame, name: str, text: Column, data_type: str
) -> DataFrame:
    """Parse ``text`` as ``data_type`` into column ``name``; null unless it is exactly one JSON value of that type.

    On its own, ``from_json`` ignores trailing content and accepts a single object as an array. Wrapping the
    text in an envelope rejects both cases. The envelope's keys are a hash of the text, so the input cannot
    close the envelope early and forge its end marker. The parser also continues after a bad field, which is
    acceptable for type mismatches but not for syntax errors, so corrupt records are re-parsed strictly.
    """
    digest = F.hex(xxhash64(text))
    envelope = concat(
        lit('{"parts":{"'), digest, lit('":['), text, lit('],"/'), digest, lit('":[]}}')
    )
    parsed = from_json(
        envelope,
        f"parts map<string, array<{data_type}>>, suspect string",
        _STRICT_JSON_OPTIONS,
    )
    is_well_formed = (
        isnull(f"{name}.suspect") | try_parse_json(f"{name}.suspect").isNotNull()
    )
    is_envelope_intact = map_keys(f"{name}.parts") == array(
        digest, concat(lit("/"), digest)
    )
    values = get(map_values(f"{name}.parts"), 0)
    payload = when(
        is_envelope_intact & (size(values) == 1) & is_well_formed, get(values, 0)
    )
    return df.withColumn(name, evaluate_once(parsed)).withColumn(name, payload)


def flatten(df: DataFrame, column: str) -> DataFrame:
    """Add a column for each leaf field of a struct, named by its path joined with ``_``. Arrays are not exploded."""

    def iter_leaf_fields(
        value: Column, schema: StructType, prefix: str
    ) -> Iterator[tuple[str, Column]]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_fields(
                    value[field.name], field.dataType, f"{prefix}{field.name}_"
                )
            else:
                yield prefix + field.name, value[field.name]

    return df.withColumns(
        dict(iter_leaf_fields(col(column), df.schema[column].dataType, ""))
    )


def serialise_documents(documents: DataFrame, key: str) -> DataFrame:
    """Serialise each document to a string key and ``document_json``, preserving nesting and omitting null fields."""
    body = struct(*(name for name in documents.columns if name != key))
    document_json = to_json(
        body, {"ignoreNullFields": "true", **JSON_TIMESTAMP_OPTIONS}
    )
    return documents.select(
        col(key).cast("string"), document_json.alias("document_json")
    )
