"""Nearest-date and as-of joins that avoid a Cartesian product within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, min_by, struct, when

from comptoir.functions.times import abs_days_between
from comptoir.operators.frames import union_all
from comptoir.operators.lookup import lookup


def join_nearest_by_date(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    *,
    date: str,
    candidate_date: str,
    candidate_id: str,
) -> DataFrame:
    """Add the id and date of the nearest-dated candidate with matching keys.

    Ties go to the lowest id. If either date is null, the candidate ranks last but can still
    match. Null keys never match.

    Both sides are first aggregated to one row per key and day, so a group's timeline is bounded by
    the number of distinct days regardless of key skew. ``df`` is read twice.
    """
    left = df.select(*keys, col(date).alias("day"), lit(True).alias("asked"))
    right = candidates.select(
        *keys, col(candidate_date).alias("day"), col(candidate_id).alias("id")
    )
    timeline = union_all([left, right]).dropna(subset=list(keys))
    timeline = timeline.groupBy(*keys, "day").agg(
        F.max("asked").alias("asked"), F.min("id").alias("id")
    )

    has_date = col("day").isNotNull()
    has_candidate = col("id").isNotNull()
    candidate = struct("day", "id")
    window = Window.partitionBy(*keys)
    before, after = _get_neighbouring_values(
        when(has_candidate & has_date, candidate), keys
    )
    with_neighbours = timeline.withColumns(
        {
            "before": before,
            "after": after,
            "undated": F.min(when(has_candidate & ~has_date, candidate)).over(window),
            "lowest": min_by(candidate, "id").over(window),
        }
    )

    def get_sort_key(side: str) -> Column:
        return struct(abs_days_between("day", f"{side}.day").alias("gap"), f"{side}.id")

    nearest = (
        when(~has_date, col("lowest"))
        .when(
            col("after").isNotNull() & (get_sort_key("after") < get_sort_key("before")),
            col("after"),
        )
        .otherwise(coalesce("before", "after", "undated"))
    )
    matches = with_neighbours.where(col("asked") & col("lowest").isNotNull()).select(
        *keys,
        col("day").alias(date),
        nearest["id"].alias(candidate_id),
        nearest["day"].alias(candidate_date),
    )
    return lookup(df, matches, [*keys, date], null_safe=True)


def join_as_of(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    *,
    date: str,
    candidate_date: str,
) -> DataFrame:
    """Add the non-key columns of the latest candidate with matching keys on or before each row's date.

    Same-day ties go to the candidate that sorts highest on those columns. Null keys and dates never match.
    As in :func:`join_nearest_by_date`, a group's timeline has one row per day and ``df`` is read twice.
    """
    value_cols = [candidate_date, *candidates.drop(*keys, candidate_date).columns]
    right = candidates.select(
        *keys, col(candidate_date).alias(date), struct(*value_cols).alias("candidate")
    )
    by_day = (
        union_all([df.select(*keys, date), right])
        .dropna(subset=[*keys, date])
        .groupBy(*keys, date)
    )
    latest = by_day.agg(
        F.max(F.max("candidate"))
        .over(Window.partitionBy(*keys).orderBy(date))
        .alias("latest")
    )
    return lookup(
        df,
        latest.where("latest is not null").select(*keys, date, "latest.*"),
        [*keys, date],
    )


def _get_neighbouring_values(
    value: Column, keys: Sequence[str]
) -> tuple[Column, Column]:
    """Return ``value`` forward-filled and backward-filled over a timeline with one row per key and ``day``.

    The value must sort by day, e.g. a date or a struct whose first field is a date.
    """
    window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.max(value).over(window.orderBy("day")), F.min(value).over(
        window.orderBy(desc("day"))
    )
