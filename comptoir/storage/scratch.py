"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, to_json

from comptoir.storage.folders import Folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that all executors can access and that is deleted when the application exits."""
    return Folder(spark, _get_scratch_root(spark)).new_temporary_folder(prefix)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back, so that it is computed only once.

    The copy survives executor loss and truncates the lineage. Unlike a checkpoint, it also
    provides size statistics for downstream joins and supports column pruning.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, prefix)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_observed(
    df: DataFrame, prefix: str, aggregate: Column
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return a small array aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, to_json(aggregate).alias("value")), prefix
    )
    return materialized_df, json.loads(observation.get["value"])


def materialize_counted(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, count("*").alias("rows")), prefix),
        observation.get["rows"],
    )


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to Hadoop's temp directory in local mode only."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{context._jsc.hadoopConfiguration().get('hadoop.tmp.dir')}/comptoir"
