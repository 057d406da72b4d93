"""Many-to-one joins that avoid row fan-out and tolerate key skew.

No broadcast hints are used: Spark broadcasts the lookup table when its runtime size allows,
and otherwise shuffles both sides and splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    how: str = "left",
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Add the non-key columns of the single ``lookup_df`` row that matches on ``keys`` and satisfies ``where``.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle.
    A table that was just aggregated on the join key needs no shuffle, which would silently send all
    rows of a hot key to one task. A no-op ``coalesce`` hides the lookup table's partitioning, which
    forces a shuffle and keeps the skew join optimization available.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    right = lookup_df.withColumnsRenamed(aliases).coalesce(_PARTITION_COUNT_UPPER_BOUND)
    operator = "<=>" if null_safe else "="
    keys_match = expr(
        " and ".join(f"`{key}` {operator} `{alias}`" for key, alias in aliases.items())
    )
    return df.join(
        right, keys_match if where is None else keys_match & where, how
    ).drop(*aliases.values())


def flag_key_exists(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column marking rows whose keys exist in ``lookup_df``; false for null keys."""
    flagged_keys = lookup_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup(df, flagged_keys, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def semi_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], *, unique: bool = False
) -> DataFrame:
    """Return rows whose keys exist in ``lookup_df``. Lookup keys are deduplicated first unless ``unique`` is set."""
    return lookup(df, _select_join_keys(lookup_df, keys, unique), keys, how="left_semi")


def anti_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Return rows whose keys do not exist in ``lookup_df``; see :func:`semi_join`."""
    return lookup(
        df,
        _select_join_keys(lookup_df, keys, unique),
        keys,
        how="left_anti",
        null_safe=null_safe,
    )


def _select_join_keys(
    lookup_df: DataFrame, keys: Sequence[str], unique: bool
) -> DataFrame:
    return lookup_df.select(*keys) if unique else lookup_df.select(*keys).distinct()
