"""The three SCD Type 2 history tables and point-in-time reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from comptoir.jobs import facts
from comptoir.models import sales
from comptoir.models.catalog import Models
from comptoir.operators.frames import collect_as_literal
from comptoir.plans.sandbox import new_warehouse
from comptoir.reports.finance import find_bank_account_changes
from comptoir.sources.schemas import SUPPLIER_CDC_TABLE
from comptoir.sources.supplier_log import get_suppliers_as_of
from comptoir.sources.systems import SourceSystems
from comptoir.storage.warehouse import Warehouse

SUPPLIER_SNAPSHOT_TIMES = [datetime(2026, month, 1, 5) for month in (1, 3, 5, 7, 9)]


def snapshot_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each client's name, town and postcode."""
    return _build_history(
        SourceSystems(spark, data_dir).extract("ventes_clients"),
        facts.record_client_history,
    )


def snapshot_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each contact's address and names."""
    return _build_history(
        SourceSystems(spark, data_dir).extract("marketing_contacts"),
        facts.record_contact_history,
    )


def snapshot_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each supplier from periodic snapshots, one per run."""
    cdc_log = SourceSystems(spark, data_dir).extract(SUPPLIER_CDC_TABLE)
    warehouse = new_warehouse(spark)
    for snapshot_time in SUPPLIER_SNAPSHOT_TIMES:
        facts.record_supplier_history(
            warehouse, get_suppliers_as_of(cdc_log, [snapshot_time])
        )
    return warehouse.read("snapshot_suppliers")


def orders_with_client_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its client's name and town as of the order date."""
    models = Models.from_extracts(spark, data_dir)
    history = facts.record_client_history(
        new_warehouse(spark), models.raw.read("ventes_clients")
    )
    return sales.join_orders_to_client_history(models.orders, history)


def supplier_bank_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank account change in the supplier CDC log, with the entries posted under the new account."""
    sources = SourceSystems(spark, data_dir)
    return find_bank_account_changes(
        sources.extract(SUPPLIER_CDC_TABLE), Models(sources).ledger_entries
    )


def _build_history(
    extracts: DataFrame, record_history: Callable[[Warehouse, DataFrame], DataFrame]
) -> DataFrame:
    """Backfill history from the earlier extracts, then update it with the latest."""
    warehouse = new_warehouse(extracts.sparkSession)
    record_history(
        warehouse,
        extracts.where(
            col("ingested_at") < collect_as_literal(extracts, F.max("ingested_at"))
        ),
    )
    return record_history(warehouse, extracts)
