"""Stock models and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.models import stock
from comptoir.models.catalog import Models
from comptoir.plans.sandbox import publish_model
from comptoir.reports import stock as reports


def dim_stock_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the article dimension, including its two stock alert flags."""
    return publish_model(spark, data_dir, "dim_stock_articles")


def fact_stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stock movement fact table, with duplicate scans removed."""
    return publish_model(spark, data_dir, "fact_stock_movements")


def stock_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock scorecard."""
    models = Models.from_extracts(spark, data_dir)
    return reports.scorecard(models.dim_stock_articles, models.fact_stock_movements)


def lowest_stock_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten articles with the lowest stock."""
    return reports.get_lowest_stock_articles(
        Models.from_extracts(spark, data_dir).dim_stock_articles
    )


def stock_movements_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound, outbound and adjustment quantities per article and month."""
    return reports.pivot_monthly_movements(
        Models.from_extracts(spark, data_dir).fact_stock_movements
    )


def stock_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's running stock balance after every movement."""
    return stock.compute_running_balance(
        Models.from_extracts(spark, data_dir).fact_stock_movements
    )
