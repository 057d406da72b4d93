"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from comptoir.operators.lookup import lookup
from comptoir.storage.scratch import materialize


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of a non-null ``value`` per key, up to and including the current row.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned evenly by
    (keys, order_by) and summed within each partition; a group that spans several partitions is offset by
    its total from the preceding ones. Range boundaries are sampled, so the partitioned data is materialized
    before being read twice. Tied rows share a partition and their relative order is nondeterministic.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned = materialize(partitioned, "slices")
    slice_keys = [*keys, "_slice"]

    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy(*slice_keys).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        *slice_keys, F.sum("_total").over(preceding).alias("_carried")
    ).dropna(subset="_carried")

    window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = partitioned.withColumn(name, F.sum(value).over(window))
    # Safe to broadcast: only a partition's first group can continue from an earlier one, so each has at most one offset.
    joined = lookup(local_sums, broadcast(offsets), slice_keys, null_safe=True)
    return joined.select(
        *df.columns, (col(name) + coalesce("_carried", lit(0))).alias(name)
    )
