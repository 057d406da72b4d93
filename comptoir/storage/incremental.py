"""Incremental load strategies. Each commits a single version, so a restart neither loses nor duplicates rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, lit, pmod

from comptoir.functions.times import as_date, format_month
from comptoir.operators.frames import collect_as_literal
from comptoir.operators.lookup import semi_join, anti_join, lookup
from comptoir.storage.scratch import materialize_observed
from comptoir.storage.table import StoredTable

# Date column used to partition and sort the tables written by ``append_new_rows``.
EVENT_DAY = "event_day"


def monthly_partition(time_column: Column | str) -> Column:
    """Return the calendar month as a partition value, which limits the number of partitions."""
    return coalesce(format_month(time_column), lit("undated"))


def get_stored_cursor(table: StoredTable, column: str, default: Column) -> Column:
    """Return a column's high-water mark as a literal for predicate pushdown, or ``default`` if there is none.

    Cursor values only increase from load to load, so only the latest load is scanned.
    """
    if not table.has_rows:
        return default
    latest_load = table.read(
        after_version=max(part.version for part in table.parts) - 1
    )
    high_water_mark = collect_as_literal(latest_load, F.max(column))
    return default if high_water_mark is None else high_water_mark


def delete_and_insert(
    table: StoredTable, df: DataFrame, key: str, partition: Column
) -> None:
    """Delete the existing rows whose non-null key appears in ``df``, then insert all rows of ``df``.

    Existing rows are matched on the key alone; only partitions with deleted rows are rewritten.
    """
    df, affected_partitions = table.conform(df), set()
    if table.has_rows:
        affected_partitions = {
            value
            for (value,) in semi_join(table.read(), df, [key])
            .select(partition)
            .distinct()
            .collect()
        }
    if affected_partitions:
        # Unpartitioned rows may belong to any partition.
        affected_partitions.add(None)
        df = anti_join(table.read(affected_partitions), df, [key]).unionByName(df)
    table.append(df, partition=partition, superseding=affected_partitions)


def append_new_rows(
    table: StoredTable, df: DataFrame, keys: Sequence[str], time_column: Column | str
) -> int:
    """Append the distinct rows whose keys are not yet in the table (null-safe match) and return the row count.

    The keys must determine ``time_column``, so that duplicates always fall on the same day. Files are
    sorted by that day, and only the days present in ``df`` are scanned.
    """
    batch_df = df.withColumn(EVENT_DAY, as_date(time_column))
    if table.has_rows:
        month_and_day = array(
            monthly_partition(EVENT_DAY), col(EVENT_DAY).cast("string")
        )
        batch_df, days = materialize_observed(
            batch_df, "batch", collect_set(month_and_day)
        )
        existing_df = lookup(
            read_rows_for_days(table, days),
            batch_df.select(*keys),
            keys,
            how="left_semi",
            null_safe=True,
        )
        batch_df = anti_join(batch_df, existing_df, keys, null_safe=True, unique=True)
    rebalanced_df = (
        batch_df.withColumn("_month", monthly_partition(EVENT_DAY))
        .hint("rebalance", "_month")
        .drop("_month")
    )
    return table.append(
        rebalanced_df.sortWithinPartitions(EVENT_DAY),
        partition=monthly_partition(EVENT_DAY),
    )


def read_rows_for_days(
    table: StoredTable, days: Sequence[Sequence[str | None]]
) -> DataFrame:
    """Read the rows for the given ``(month, day)`` pairs, pruning partitions by month and pushing down the day filter."""
    date_literals = ", ".join(f"date '{day}'" for _, day in days if day)
    predicate = f"{EVENT_DAY} is null or {EVENT_DAY} in ({date_literals or 'null'})"
    return table.read({month for month, _ in days}).where(predicate)


def upsert(
    table: StoredTable,
    changes: DataFrame,
    key: str,
    merge_rows: Callable[[DataFrame], DataFrame],
    *,
    buckets: int | None = None,
    bookmark: Mapping | None = None,
) -> None:
    """Upsert changes into a table; ``merge_rows`` must reduce any mix of changes and existing rows to one row per key.

    Keys are hashed into buckets and only the buckets affected by a batch are rewritten. The bucket count
    is fixed by the first load and defaults to the session's number of shuffle partitions.
    """
    buckets = (
        table.bookmark.get("buckets")
        or buckets
        or int(table.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    bucket = pmod(F.hash(key), lit(buckets)).cast("string")
    affected_buckets = []
    if table.has_rows:
        changes, affected_buckets = materialize_observed(
            merge_rows(changes), "changes", collect_set(bucket)
        )
        # Unbucketed rows may belong to any bucket.
        affected_buckets.append(None)
        changes = changes.unionByName(table.read(affected_buckets))
    bookmark = {**(bookmark or {}), "buckets": buckets}
    table.append(
        merge_rows(changes),
        partition=bucket,
        superseding=affected_buckets,
        bookmark=bookmark,
    )
