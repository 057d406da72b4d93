"""Deduplication and duplicate flagging.

These operators use aggregations instead of window functions, so duplicates are reduced map-side
before the shuffle and a heavily skewed key never sends all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct

from comptoir.operators.frames import collect_as_literal
from comptoir.operators.lookup import lookup


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by``. Null keys compare equal and nulls sort first."""
    return _deduplicate(df, keys, order_by, min_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the last row per key, ordered by ``order_by``. Null keys compare equal and nulls sort first."""
    return _deduplicate(df, keys, order_by, max_by)


def flag_duplicates(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Add a boolean column marking rows with duplicate keys, using null-safe equality."""
    duplicate_keys = (
        df.groupBy(*keys).agg((count("*") > 1).alias(flag_col)).where(flag_col)
    )
    return lookup(df, duplicate_keys, keys, null_safe=True).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def filter_latest_extract(
    df: DataFrame, loaded_at_col: str = "ingested_at"
) -> DataFrame:
    """Filter to the latest full extract, using a literal predicate so downstream scans skip older extracts."""
    return df.where(col(loaded_at_col) == collect_as_literal(df, F.max(loaded_at_col)))


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_chosen")
    )
    return deduplicated.select(
        *(name if name in keys else f"_chosen.{name}" for name in df.columns)
    )
