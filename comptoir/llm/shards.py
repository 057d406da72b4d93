"""Materialise a corpus as compressed shards for two-pass models: one pass to count and one to score.

Each shard is one row, built in the partition that read its documents. Counting does not shuffle any text, and
scoring shuffles each compressed shard once to cogroup it with the statistics it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, monotonically_increasing_id

from comptoir.llm.corpus import (
    Batches,
    repartition_round_robin,
    write_scratch,
    rebatch_by_text_size,
    select_texts,
    write_large_rows,
)
from comptoir.storage.scratch import scratch_folder

_BATCH_BYTES = 4 << 20


def build_training_shards(
    documents: DataFrame, is_training: Column, shard_bytes: int = 32 << 20
) -> DataFrame:
    """Write ``(shard, content)`` rows to shared storage and return them. ``is_training`` flags training documents."""
    batch_bytes = min(_BATCH_BYTES, shard_bytes)

    def pack_shards(batches: Batches) -> Batches:
        sized_batches = rebatch_by_text_size(batches, batch_bytes)
        for first_batch in sized_batches:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(sink, first_batch.schema, options=options) as writer:
                for batch in chain(
                    [first_batch], islice(sized_batches, shard_bytes // batch_bytes - 1)
                ):
                    writer.write_batch(batch)
            yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})

    spark = documents.sparkSession
    texts = select_texts(documents, coalesce(is_training, lit(False)).alias("training"))
    shards = texts.mapInArrow(pack_shards, "content binary").select(
        monotonically_increasing_id().alias("shard"), "content"
    )
    write_large_rows(shards, path := f"{scratch_folder(spark, 'shards')}/rows")
    return spark.read.schema(shards.schema).parquet(path)


def score_shards(
    shards: DataFrame,
    shard_stats: DataFrame,
    score_fn: Callable[[pa.Table, pa.Table], pa.Table],
    metrics_schema: str,
) -> DataFrame:
    """Apply ``score_fn`` to each shard and its ``shard_stats`` rows, writing document metrics to scratch storage."""
    # A shard id stores its index within the partition in the lower 33 bits, and the partition id in the upper bits.
    partition_key = expr(
        "int((shiftright(shard, 33) + 7919 * (shard % shiftleft(1L, 33))) % 2147483647)"
    )
    left, right = (
        repartition_round_robin(df.withColumn("turn", partition_key), "turn")
        for df in (shards, shard_stats)
    )
    cogrouped = left.groupBy("turn", "shard").cogroup(right.groupBy("turn", "shard"))
    return write_scratch(
        cogrouped.applyInArrow(
            score_fn, f"shard long, slot long, doc_id long, {metrics_schema}"
        ),
        "scores",
    )


def unpack_shard(row: pa.RecordBatch | pa.Table) -> Batches:
    """Yield the documents of one shard in small batches of ``(shard, slot, doc_id, text, training)``."""
    slot = 0
    for batch in pa.ipc.open_stream(
        row["content"][0].as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ):
        key_cols = [
            pa.repeat(row["shard"][0], len(batch)),
            np.arange(slot, slot + len(batch)),
        ]
        yield pa.record_batch(
            key_cols + batch.columns, ["shard", "slot", *batch.schema.names]
        )
        slot += len(batch)
        pa.default_memory_pool().release_unused()


def build_score_table(batch: pa.RecordBatch, **metrics: np.ndarray) -> pa.Table:
    """Return a batch's metrics keyed by ``(shard, slot, doc_id)``; ``shard`` and ``slot`` distinguish duplicate ids."""
    return pa.table(
        {name: batch[name] for name in ("shard", "slot", "doc_id")} | metrics
    )
