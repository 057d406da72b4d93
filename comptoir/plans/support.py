"""Support models and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.models.catalog import Models
from comptoir.plans.sandbox import publish_model
from comptoir.reports import support as reports


def fact_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ticket fact table, flattened from both document schemas."""
    return publish_model(spark, data_dir, "fact_tickets")


def support_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the support scorecard overall, per category, and per status and priority."""
    return reports.scorecard(Models.from_extracts(spark, data_dir).fact_tickets)


def tickets_created_vs_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets created and resolved per day, along with the backlog."""
    return reports.compute_daily_backlog(
        Models.from_extracts(spark, data_dir).fact_tickets
    )


def ticket_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a ticket's order number matches a sales order, per month."""
    models = Models.from_extracts(spark, data_dir)
    return reports.count_order_references(models.fact_tickets, models.orders)
