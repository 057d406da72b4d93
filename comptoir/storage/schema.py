"""Strict validation of a DataFrame against a declared schema."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Raised when a column is missing, undeclared, duplicated or of the wrong type."""

    def __init__(self, column: str, reason: str) -> None:
        super().__init__(f"column {column} {reason}")
        self.column = column


@cache
def parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` and return it with its columns in schema order, or raise :class:`SchemaMismatch`.

    Unlike ``DataFrame.to``, this never silently drops extra columns or casts numeric types.
    """
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    unmatched_columns = dict(expected_types)
    for name, actual_type in df.dtypes:
        if name not in unmatched_columns:
            raise SchemaMismatch(
                name, "appears twice" if name in expected_types else "is not declared"
            )
        if actual_type != unmatched_columns.pop(name):
            raise SchemaMismatch(
                name, f"is {actual_type}, declared as {expected_types[name]}"
            )
    if unmatched_columns:
        raise SchemaMismatch(next(iter(unmatched_columns)), "is missing")
    return df if df.columns == schema.names else df.select(*schema.names)


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its type."""
    return df.selectExpr(
        *(
            f"cast(`{f.name}` as {f.dataType.simpleString()}) as `{f.name}`"
            for f in schema
        )
    )
