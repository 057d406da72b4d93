"""Streaming jobs, backfilled from full source tables in three batches with a restart after each."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from comptoir.plans.sandbox import new_raw_zone, new_warehouse
from comptoir.sources.campaign_stats import STAT_PAGES
from comptoir.sources.invoices import ALL_INVOICES
from comptoir.sources.schemas import DROP_FOLDER, SUPPLIER_CDC_TABLE
from comptoir.sources.systems import SourceSystems
from comptoir.storage.incremental import EVENT_DAY
from comptoir.streaming import (
    campaign_stats,
    invoices,
    stock_levels,
    suppliers,
    web_events,
)
from comptoir.streaming.feeds import replay


def watch_incoming_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest invoice files from both channels in arrival order and return the raw invoices."""
    files = SourceSystems(spark, data_dir).deliveries().where(ALL_INVOICES.claims())
    raw_zone = new_raw_zone(spark)
    replay(
        files,
        DROP_FOLDER,
        partial(invoices.watch_invoices, zone=raw_zone),
        order="ingested_at",
    )
    return raw_zone.read(invoices.TABLE)


def refresh_campaign_stats_on_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest campaign statistics pages in arrival order and return the current statistics."""
    pages = SourceSystems(spark, data_dir).deliveries().where(STAT_PAGES.claims())
    raw_zone = new_raw_zone(spark)
    replay(
        pages,
        DROP_FOLDER,
        partial(campaign_stats.watch_campaign_stats, zone=raw_zone),
        order="ingested_at",
    )
    return raw_zone.read(campaign_stats.TABLE).drop("source_file", "ingested_at")


def stream_supplier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the supplier CDC feed and return the current suppliers."""
    cdc_log = SourceSystems(spark, data_dir).extract(SUPPLIER_CDC_TABLE)
    warehouse = new_warehouse(spark)
    replay(
        cdc_log,
        SUPPLIER_CDC_TABLE,
        partial(suppliers.watch_suppliers, warehouse=warehouse),
        order="ingested_at",
    )
    return suppliers.read_current_suppliers(warehouse).drop(
        "source_file", "ingested_at"
    )


def stream_web_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the web event stream, keeping each event's earliest ingestion time."""
    table_name = "marketing_evenements_web"
    warehouse = new_warehouse(spark)
    events = SourceSystems(spark, data_dir).extract(table_name)
    replay(
        events,
        table_name,
        partial(web_events.deduplicate_events, warehouse=warehouse),
        order="ingested_at",
    )
    return warehouse.read(web_events.TABLE).drop(EVENT_DAY)


def stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the scanner feed and return each article's net stock movement."""
    table_name = "stock_mouvements"
    warehouse = new_warehouse(spark)
    scans = SourceSystems(spark, data_dir).extract(table_name)
    replay(
        scans,
        table_name,
        partial(stock_levels.watch_stock, warehouse=warehouse),
        order="mvtid",
    )
    return stock_levels.read_current_levels(warehouse)
