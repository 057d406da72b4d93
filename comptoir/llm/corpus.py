"""Utilities for reading documents, splitting them into size-bounded batches, and materializing operator output."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from comptoir.llm.arrays import bounded_slices, find_runs
from comptoir.storage import scratch

Batches = Iterator[pa.RecordBatch]

_LOW_FOOTPRINT_CONF = {
    # Shuffle files are as large as the corpus, and would otherwise stay until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each Arrow batch sent to Python are held in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def sanitize_text(name: str) -> Column:
    """Return the column as a non-null string, substituting the replacement character for invalid UTF-8."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (via :func:`sanitize_text`) and ``extra_cols``, dropping rows with a null id."""
    return documents.select(
        col("doc_id").cast("long"), sanitize_text("text"), *extra_cols
    ).where("doc_id is not null")


def filter_by_ids(
    documents: DataFrame, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep documents whose id is in ``ids`` (or is not, for ``left_anti``), preserving column order."""
    non_null_docs = documents.where("doc_id is not null")
    return non_null_docs.join(ids.select("doc_id"), "doc_id", how).select(
        *(f"`{name}`" for name in documents.columns)
    )


def assign_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Add a ``shard`` column that hash-partitions documents by id into shards of about ``shard_bytes``.

    The assignment is deterministic, so a retried task sees the same documents in each shard.
    """
    row_bytes = octet_length("text").cast("long") + 64
    total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 0
    return texts.withColumn(
        "shard",
        pmod(xxhash64("doc_id"), lit(total_bytes // shard_bytes + 1)).cast("int"),
    )


def repartition_round_robin(df: DataFrame, partition_col: str) -> DataFrame:
    """Assign consecutive values of an integer column to consecutive partitions, avoiding skew from hash collisions."""
    return df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), partition_col
    )


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object to each Python worker once, including its class definitions."""

    class PickleByValue:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(PickleByValue())


@contextmanager
def low_footprint_writes(spark: SparkSession) -> Iterator[None]:
    """Apply settings that reduce the disk and memory usage of writes, and restore the session config on exit."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF}
    try:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def write_scratch_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` in the shared scratch folder and return it with its row count.

    This truncates the lineage, so downstream steps do not depend on upstream shuffle files.
    """
    with low_footprint_writes(df.sparkSession):
        return scratch.materialize_counted(df, label)


def write_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` like :func:`write_scratch_with_count`, without returning the row count."""
    with low_footprint_writes(df.sparkSession):
        return scratch.materialize(df, label)


def write_large_rows(df: DataFrame, path: str) -> None:
    """Write multi-megabyte rows to a new Parquet folder, in row groups small enough for a task to read in full."""
    options = {
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
        "parquet.block.size": 16 << 20,
        "parquet.enable.dictionary": False,
    }
    with low_footprint_writes(df.sparkSession):
        df.write.options(**options).parquet(path)


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Yield each row as a single-row batch."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20
) -> Batches:
    """Rebatch rows to at most ``max_bytes`` of ``text`` per batch; an oversized text gets its own batch."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        *full_slices, last_slice = bounded_slices(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 16, max_bytes
        )
        for row_slice in full_slices:
            yield batch[row_slice]
        pending = batch[last_slice]
    if pending is not None:
        yield pending


def rebatch_by_group(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch rows sorted by an integer ``key`` so that no group spans two batches. Group sizes must be bounded."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(find_runs(batch[key].to_numpy())[0][-1])
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending
