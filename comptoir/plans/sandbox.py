"""Isolated temporary storage for the tables that a plan writes."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from comptoir.functions.times import timestamp_ntz_literal
from comptoir.models.catalog import Models
from comptoir.storage.raw_zone import RawZone
from comptoir.storage.scratch import scratch_folder
from comptoir.storage.warehouse import Warehouse

QUARTER_ENDS = (datetime(2026, 4, 1), datetime(2026, 7, 1))


def new_raw_zone(spark: SparkSession) -> RawZone:
    return RawZone(spark, scratch_folder(spark, "raw"))


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def publish_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Run a full refresh of one mart and return the published table."""
    return new_warehouse(spark).publish(
        name, Models.from_extracts(spark, data_dir)(name)
    )


def iter_quarterly_filters() -> Iterator[Column]:
    """Yield a filter per incremental backfill run: rows ingested before each quarter end, then all rows."""
    for quarter_end in QUARTER_ENDS:
        yield col("ingested_at") < timestamp_ntz_literal(quarter_end)
    yield lit(True)
