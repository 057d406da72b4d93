"""Data quality checks, quality flags and source freshness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from comptoir.functions.times import utc_now
from comptoir.jobs.build import BUILD_TIME, run_check
from comptoir.jobs.monitoring import log_drift
from comptoir.jobs.quality_history import backfill_quality
from comptoir.models.catalog import Models
from comptoir.plans.sandbox import new_warehouse, publish_model
from comptoir.quality import checks, flags, freshness
from comptoir.quality.defects import compute_defect_rates
from comptoir.sources.systems import SourceSystems

FRESHNESS_CHECKED_AT = datetime(2026, 9, 3, 3)
MEASURED_MONTHS = date(2026, 2, 1), date(2026, 9, 1)
FRESHNESS_GATE_DAYS = (
    date(2026, 8, 30),
    date(2026, 8, 31),
    date(2026, 9, 1),
    date(2026, 9, 2),
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column."""
    return _run_quality_check(
        spark, data_dir, "check_not_null", *checks.REQUIRED_COLUMNS
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate values in each business key."""
    return _run_quality_check(
        spark, data_dir, "check_unique_keys", *checks.BUSINESS_KEYS
    )


def check_mart_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the mart join keys used by reports for missing and duplicate values."""
    return _run_quality_check(spark, data_dir, "check_mart_keys", *checks.MART_KEYS)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that is not among its column's accepted values."""
    return _run_quality_check(spark, data_dir, "check_accepted_values")


def check_movement_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock movements that reference an unknown article."""
    return _run_quality_check(spark, data_dir, "check_movement_articles")


def check_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose amount does not equal quantity times unit price."""
    return _run_quality_check(spark, data_dir, "check_order_amounts")


def check_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns whose reported send count differs from the recomputed count."""
    return _run_quality_check(spark, data_dir, "check_campaign_totals")


def quality_synthesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rows with each quality flag."""
    return publish_model(spark, data_dir, "quality_synthesis")


def backfill_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill quality flag metrics as of the first of each month, with month-over-month changes."""
    return backfill_quality(
        SourceSystems(spark, data_dir), new_warehouse(spark), *MEASURED_MONTHS
    )


def flagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row that has a quality flag, with the offending value."""
    return flags.get_flagged_records(Models.from_extracts(spark, data_dir))


def raw_defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of each known defect in the raw data, before any cleaning."""
    return compute_defect_rates(SourceSystems(spark, data_dir))


def conformity_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of unflagged rows per domain and overall."""
    return flags.compute_conformity_rates(
        Models.from_extracts(spark, data_dir).quality_synthesis
    )


def quality_drift_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return whether each monitored quality metric has drifted from its baseline."""
    return log_drift(
        Models.from_extracts(spark, data_dir), new_warehouse(spark), utc_now()
    ).drop("nb_derives")


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = FRESHNESS_CHECKED_AT
) -> DataFrame:
    """Return each source's freshness status based on the age of its latest load."""
    return freshness.check_source_freshness(SourceSystems(spark, data_dir), now)


def all_domains_fresh_gate(
    spark: SparkSession, data_dir: str, days: Sequence[date] = FRESHNESS_GATE_DAYS
) -> DataFrame:
    """Check whether all domains are fresh enough for the build to start on each of the given days."""
    return freshness.evaluate_freshness_gate(
        SourceSystems(spark, data_dir),
        [datetime.combine(day, BUILD_TIME) for day in days],
    )


def _run_quality_check(
    spark: SparkSession, data_dir: str, check_name: str, *model_names: str
) -> DataFrame:
    return run_check(
        Models.from_extracts(spark, data_dir).prepared(*model_names),
        new_warehouse(spark),
        check_name,
    )
