"""Marketing models and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.jobs import facts
from comptoir.jobs.segment import export_segment
from comptoir.models import marketing
from comptoir.models.catalog import Models
from comptoir.plans.sandbox import new_warehouse, publish_model, iter_quarterly_filters
from comptoir.reports import marketing as reports
from comptoir.sources.systems import SourceSystems
from comptoir.storage.scratch import scratch_folder
from comptoir.storage.warehouse import Warehouse


def dim_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contact dimension, flagging duplicate sign-ups and garbled names."""
    return publish_model(spark, data_dir, "dim_contact")


def fact_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sends fact table, normalizing French and English statuses."""
    return publish_model(spark, data_dir, "fact_sends")


def fact_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the web events fact table with a full refresh."""
    return publish_model(spark, data_dir, "fact_web_events")


def fact_web_events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append web events incrementally by quarter, dropping late events older than the high-water mark."""
    return load_web_events_by_quarter(
        Models.from_extracts(spark, data_dir), new_warehouse(spark)
    )


def load_web_events_by_quarter(models: Models, warehouse: Warehouse) -> DataFrame:
    """Run the incremental load on the rows ingested by the end of each quarter."""
    raw_events = models.raw.read("marketing_evenements_web")
    for cutoff_filter in iter_quarterly_filters():
        facts.load_web_events(
            warehouse, raw_events.where(cutoff_filter), models.contacts
        )
    return warehouse.read("fact_web_events")


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the email provider's reported metrics with counts recomputed from the sends."""
    return publish_model(spark, data_dir, "campaign_performance")


def marketing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marketing scorecard."""
    models = Models.from_extracts(spark, data_dir)
    return reports.build_scorecard(
        models.campaign_performance, models.sends, models.dim_contact
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each campaign's funnel of sends, opens and clicks."""
    return reports.build_funnel(
        Models.from_extracts(spark, data_dir).campaign_statistics
    )


def send_to_visit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's conversions from clicks to visits and form submissions."""
    models = Models.from_extracts(spark, data_dir)
    return reports.compute_conversions(
        models.campaigns, models.sends, models.web_events
    )


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried events and return each web session's time span, landing page and outcome."""
    raw_events = SourceSystems(spark, data_dir).read("marketing_evenements_web")
    return reports.aggregate_sessions(
        marketing.clean_web_events(marketing.deduplicate_web_events(raw_events))
    )


def approx_web_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions and identified visitors per month and traffic source."""
    return reports.estimate_web_reach(Models.from_extracts(spark, data_dir).web_events)


def export_engaged_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the contacts who clicked and never unsubscribed, then read back the delivered payload."""
    return export_segment(
        Models.from_extracts(spark, data_dir).sends, scratch_folder(spark, "outbox")
    )
