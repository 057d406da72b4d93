"""Helpers to read file streams, process them in micro-batches and replay a table as a stream."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from comptoir.operators.frames import collect_as_literal
from comptoir.sources.schemas import EXTRACT_SCHEMAS
from comptoir.storage.scratch import scratch_folder


def read_feed(spark: SparkSession, name: str, input_path: str) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the source's declared schema."""
    return spark.readStream.schema(EXTRACT_SCHEMAS[name]).parquet(input_path)


def run_micro_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch; stop once caught up, or keep running at an interval such as '1 minute'.

    Spark reprocesses an unfinished batch after a restart, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _batch_id: process_batch(batch_df)
    )
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    triggered_writer.start(checkpointLocation=checkpoint_path).awaitTermination()


def replay(
    df: DataFrame,
    name: str,
    job: Callable[[DataFrame], object],
    *,
    order: str,
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job from a full source table, split into roughly equal batches by the non-null ``order`` column.

    The job is started once per batch and resumes from its checkpoint each time.
    """
    spark = df.sparkSession
    input_path = scratch_folder(spark, "feed")
    fractions = [i / num_batches for i in range(1, num_batches)]
    quantiles = collect_as_literal(df, percentile_approx(order, fractions, 100))
    bounds = [] if quantiles is None else [quantiles[i] for i in range(num_batches - 1)]
    for low, high in pairwise([None, *bounds, None]):
        batch_df = df if low is None else df.where(col(order) > low)
        batch_df = batch_df if high is None else batch_df.where(col(order) <= high)
        batch_df.write.parquet(input_path, mode="append")
        job(read_feed(spark, name, input_path))
