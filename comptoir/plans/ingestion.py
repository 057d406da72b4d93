"""Nightly ingestion and rerun for each domain, and the daily warehouse build."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from comptoir.jobs import ingestion
from comptoir.jobs.build import BuildStatus, build_warehouse, count_published_rows
from comptoir.jobs.refresh import refresh_facts
from comptoir.models.catalog import Models
from comptoir.operators.frames import create_literal_df, union_all
from comptoir.plans.finance import load_ledger_by_quarter
from comptoir.plans.marketing import load_web_events_by_quarter
from comptoir.plans.sales import load_orders_by_quarter
from comptoir.plans.sandbox import new_raw_zone, new_warehouse
from comptoir.session import run_concurrently
from comptoir.sources.systems import SourceSystems
from comptoir.storage.raw_zone import RawZone

LAST_LOAD_DAY = date(2026, 9, 1)


def ingest_sales_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded and stored row counts for two sales loads, seeded with previously landed clients and orders."""
    return _load_twice(
        spark,
        data_dir,
        ingestion.ingest_sales,
        landed=["ventes_clients", "ventes_commandes"],
    )


def ingest_finance_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded and stored row counts for two finance loads, starting from an empty raw zone."""
    return _load_twice(spark, data_dir, ingestion.ingest_finance)


def ingest_marketing_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded and stored row counts for two marketing loads, seeded with previously landed web events."""
    return _load_twice(
        spark, data_dir, ingestion.ingest_marketing, landed=["marketing_evenements_web"]
    )


def nightly_warehouse_build(
    spark: SparkSession, data_dir: str, run_day: date = LAST_LOAD_DAY
) -> DataFrame:
    """Build a new warehouse and return row counts per published table, or no rows if any domain is stale."""
    warehouse = new_warehouse(spark)
    if (
        build_warehouse(SourceSystems(spark, data_dir), warehouse, run_day)
        is BuildStatus.WAITING
    ):
        return create_literal_df(spark, [], "table_name string, row_count bigint")
    return count_published_rows(warehouse)


def full_refresh_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three fact tables incrementally by quarter, then report the rows added and removed by a full refresh."""
    sources = SourceSystems(spark, data_dir)
    warehouse = new_warehouse(spark)
    models = Models(sources)
    loads = {
        "orders": lambda: load_orders_by_quarter(models, warehouse),
        "ledger": lambda: load_ledger_by_quarter(sources, warehouse),
        "events": lambda: load_web_events_by_quarter(models, warehouse),
    }
    run_concurrently(spark, loads)
    return refresh_facts(models, warehouse)


def _load_twice(
    spark: SparkSession,
    data_dir: str,
    load: Callable[[SourceSystems, RawZone], ingestion.LoadReport],
    landed: Sequence[str] = (),
) -> DataFrame:
    sources = SourceSystems(spark, data_dir)
    raw_zone = new_raw_zone(spark)
    ingestion.adopt_landed(sources, raw_zone, *landed)
    return union_all(
        load(sources, raw_zone).counts().select(lit(run_no).alias("run_no"), "*")
        for run_no in (1, 2)
    )
