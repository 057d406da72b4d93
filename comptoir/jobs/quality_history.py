"""Backfill of the monthly quality flag history by replaying historical source loads."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from comptoir.functions.times import timestamp_ntz_literal
from comptoir.jobs.build import BUILD_TIME
from comptoir.models.catalog import Models
from comptoir.operators.frames import union_all
from comptoir.session import run_concurrently
from comptoir.sources.systems import SourceSystems
from comptoir.storage.scratch import materialize
from comptoir.storage.warehouse import Warehouse

TABLE = "quality_history"

_MEASURES = ["flag_id", "lignes_totales", "lignes_flaguees", "pct_flague"]


def backfill_quality(
    sources: SourceSystems, warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Compute quality flag metrics as of the build on the first of each month, and return the full stored history.

    Overwrites the months from ``start_date`` to ``end_date`` inclusive and preserves the rest. ``variation_points``
    is the month-over-month change in percentage points, or null if the previous month was not measured.
    """
    months = range(
        12 * start_date.year + start_date.month - 1, 12 * end_date.year + end_date.month
    )
    build_times = [
        datetime.combine(date(month // 12, month % 12 + 1, 1), BUILD_TIME)
        for month in months
    ]
    if not build_times:
        raise ValueError("the last month lies before the first")
    monthly_metrics = run_concurrently(
        sources.spark,
        {str(at): partial(_measure_quality, sources, at) for at in build_times},
    )
    history_df = union_all(monthly_metrics.values())
    if warehouse.table(TABLE).exists:
        retained_df = warehouse.read(TABLE).where(
            ~col("measured_at").between(
                timestamp_ntz_literal(build_times[0]),
                timestamp_ntz_literal(build_times[-1]),
            )
        )
        history_df = history_df.unionByName(retained_df.drop("variation_points"))

    month_window = Window.partitionBy("flag_id").orderBy(
        expr("12 * year(measured_at) + month(measured_at)")
    )
    variation = col("pct_flague") - F.max("pct_flague").over(
        month_window.rangeBetween(-1, -1)
    )
    return warehouse.publish(
        TABLE, history_df.withColumn("variation_points", variation.cast("decimal(5,2)"))
    )


def _measure_quality(sources: SourceSystems, at: datetime) -> DataFrame:
    summary_df = Models(replace(sources, as_of=at)).quality_synthesis
    return materialize(
        summary_df.select(timestamp_ntz_literal(at).alias("measured_at"), *_MEASURES),
        "quality",
    )
