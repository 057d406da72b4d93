"""Helpers for creating, combining and ranking DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    from_json,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from comptoir.functions.times import JSON_TIMESTAMP_OPTIONS


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Its size is known to Spark and it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    parsed = from_json(lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = (
        f"cast(null as {field.dataType.simpleString()}) as `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def collect_as_literal(df: DataFrame, aggregate: Column) -> Column | None:
    """Eagerly compute an aggregate and return it as a literal for predicate pushdown, or None if it is null.

    The value is serialised as JSON, because a round trip through Python ``datetime`` would add a time zone shift.
    """
    result = df.select(aggregate.alias("value"))
    is_null, payload = result.select(
        isnull("value"), to_json(struct("value"), JSON_TIMESTAMP_OPTIONS)
    ).first()
    return (
        None
        if is_null
        else from_json(lit(payload), result.schema, JSON_TIMESTAMP_OPTIONS)["value"]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Spark re-analyses the plan on every union, so a balanced tree is much cheaper than a linear chain.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def join_aggregates(dfs: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Combine aggregates of the same grain into one row per key, like a full outer join in a single shuffle."""
    combined = union_all(dfs)
    return combined.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in combined.columns if name not in keys)
    )


def explode_rows(*rows: dict[str, object]) -> Column:
    """Return a generator column that expands each input row into ``rows``. Non-Column values become literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer cannot inline it into every downstream filter."""
    return explode(array(expr))


def get_top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ranked from 1. Each task keeps only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )
