"""Sales models and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.jobs import facts
from comptoir.models import sales
from comptoir.models.catalog import Models
from comptoir.plans.sandbox import new_warehouse, publish_model, iter_quarterly_filters
from comptoir.reports import sales as reports
from comptoir.sources.systems import SourceSystems
from comptoir.storage.warehouse import Warehouse


def stage_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned current clients, with probable duplicates flagged."""
    return Models.from_extracts(spark, data_dir).stage_clients


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed order lines, with unknown clients flagged."""
    return Models.from_extracts(spark, data_dir).stage_orders


def stage_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one discount rate per manually entered client name, resolving conflicts between sheet versions."""
    return Models.from_extracts(spark, data_dir).stage_discounts


def discount_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client names with conflicting rates across discount sheet versions."""
    return reports.find_discount_conflicts(
        SourceSystems(spark, data_dir).read("ventes_remises")
    )


def dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client dimension, with each client's best-matching discount and its similarity score."""
    return publish_model(spark, data_dir, "dim_client")


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the orders fact table with a full refresh."""
    return publish_model(spark, data_dir, "fact_orders")


def fact_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders fact table incrementally by quarter; a re-exported order replaces its earlier rows."""
    return load_orders_by_quarter(
        Models.from_extracts(spark, data_dir), new_warehouse(spark)
    )


def load_orders_by_quarter(models: Models, warehouse: Warehouse) -> DataFrame:
    """Run the incremental load on the rows ingested by the end of each quarter."""
    for cutoff_filter in iter_quarterly_filters():
        facts.load_orders(warehouse, models.fact_orders.where(cutoff_filter))
    return warehouse.read("fact_orders")


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales with the budget, splitting the variance into volume and price effects."""
    return publish_model(spark, data_dir, "budget_variance")


def budget_variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget variance as the steps of a bridge (waterfall) chart."""
    return reports.build_variance_bridge(
        Models.from_extracts(spark, data_dir).budget_variance
    )


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales scorecard per month and overall."""
    return reports.scorecard(Models.from_extracts(spark, data_dir).fact_orders)


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten client names by revenue."""
    models = Models.from_extracts(spark, data_dir)
    return reports.get_top_clients(models.orders, models.clients)


def client_quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of duplicate clients, clients with a discount and discounts matched to a client."""
    models = Models.from_extracts(spark, data_dir)
    return reports.summarise_client_quality(models.dim_client, models.stage_discounts)


def cluster_duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the clients in each town into connected components by name similarity."""
    return sales.cluster_clients(Models.from_extracts(spark, data_dir).clients)


def match_discounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match clients to discounts by name and return all matching pairs, with no false negatives."""
    models = Models.from_extracts(spark, data_dir)
    return sales.find_discount_matches(models.clients, models.stage_discounts)
