"""Models and reports that span several domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.functions.times import utc_now
from comptoir.jobs.attribution import attribute_revenue
from comptoir.jobs.monitoring import log_digest
from comptoir.models.catalog import Models
from comptoir.models.parties import build_party_dimension
from comptoir.plans.sandbox import new_warehouse, publish_model
from comptoir.reports import cross_domain as reports
from comptoir.sources.systems import SourceSystems


def calendar_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shared date dimension and return daily sales, spending and sends."""
    models = Models.from_extracts(spark, data_dir)
    dim_date = new_warehouse(spark).publish("dim_date", models.dim_date)
    return reports.build_daily_facts(
        dim_date, models.orders, models.ledger_entries, models.sends
    )


def monthly_synthesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary of marketing, sales and spending."""
    return publish_model(spark, data_dir, "monthly_synthesis")


def monthly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly profit and loss before tax."""
    models = Models.from_extracts(spark, data_dir)
    return reports.compute_profit_and_loss(models.orders, models.ledger_entries)


def indexed_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, spending and clicks, each indexed to a starting value of 100."""
    models = Models.from_extracts(spark, data_dir)
    return reports.build_indexed_series(
        models.sends, models.orders, models.ledger_entries
    )


def marketing_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations between monthly clicks, revenue and spending."""
    return reports.compute_series_correlations(
        Models.from_extracts(spark, data_dir).monthly_synthesis
    )


def fit_revenue_on_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress daily revenue on clicks, controlling for trend and weekends."""
    models = Models.from_extracts(spark, data_dir)
    return reports.fit_revenue_model(models.orders, models.sends)


def shared_party_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every client, supplier and contact to its party ID."""
    return build_party_dimension(Models.from_extracts(spark, data_dir).parties)


def campaign_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each active order to the last campaign clicked by a contact of the same party."""
    return attribute_revenue(SourceSystems(spark, data_dir), new_warehouse(spark))


def weekly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return the weekly summary of sales, finance and marketing."""
    models = Models.from_extracts(spark, data_dir).prepared(
        "fact_orders", "reconcile_invoices", "campaign_performance"
    )
    return log_digest(models, new_warehouse(spark), utc_now())
