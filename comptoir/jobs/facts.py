"""Incremental loads for the three large fact tables and updates for the three history tables.

Incremental cursors have no lookback window. Use :func:`replace_fact` to write a full rebuild from all raw rows,
which picks up late-arriving rows and schema changes. Like an initial load, it keeps every row of a
duplicated order number.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from comptoir.functions.times import timestamp_ntz_literal
from comptoir.models import finance, marketing, sales
from comptoir.sources.supplier_log import SUPPLIER_VALUE_COLUMNS
from comptoir.storage.history import update_history
from comptoir.storage.incremental import (
    delete_and_insert,
    monthly_partition,
    get_stored_cursor,
)
from comptoir.storage.warehouse import Warehouse

BEGINNING_OF_TIME = datetime(1900, 1, 1)


def replace_fact(warehouse: Warehouse, name: str, rebuilt_df: DataFrame) -> DataFrame:
    """Overwrite a fact table with its full rebuild, using the partitioning that incremental loads expect."""
    table = warehouse.table(name)
    table.replace(
        rebuilt_df,
        partition=monthly_partition("ingested_at") if name == "fact_orders" else None,
    )
    return table.read()


def load_orders(
    warehouse: Warehouse, order_fact: DataFrame, *, full_refresh: bool = False
) -> DataFrame:
    """Upsert orders ingested since the last load; a re-exported order number replaces its existing rows."""
    if full_refresh:
        return replace_fact(warehouse, "fact_orders", order_fact)
    table = warehouse.table("fact_orders")
    new_orders = order_fact.where(
        col("ingested_at")
        > get_stored_cursor(
            table, "ingested_at", timestamp_ntz_literal(BEGINNING_OF_TIME)
        )
    )
    delete_and_insert(table, new_orders, "cmdnum", monthly_partition("ingested_at"))
    return table.read()


def load_ledger(
    warehouse: Warehouse,
    raw_entries: DataFrame,
    suppliers: DataFrame,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Append entries above the max stored id (0 if none). Existing entries and their supplier flag are not updated."""
    name = "fact_ledger_entries"
    if full_refresh:
        return replace_fact(
            warehouse,
            name,
            finance.build_ledger_fact(finance.clean_ledger(raw_entries), suppliers),
        )
    table = warehouse.table(name)
    new_entries = finance.clean_ledger_after(
        raw_entries, get_stored_cursor(table, "ecriture_id", lit(0))
    )
    table.append(finance.build_ledger_fact(new_entries, suppliers))
    return table.read()


def load_web_events(
    warehouse: Warehouse,
    raw_events: DataFrame,
    contacts: DataFrame,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Append events after the max stored timestamp. Only full loads include late-arriving or undated events."""
    table = warehouse.table("fact_web_events")
    if full_refresh or not table.exists:
        table.replace(
            marketing.build_web_event_fact(
                marketing.clean_web_events(raw_events), contacts
            )
        )
    else:
        cursor = get_stored_cursor(
            table, "horodatage", timestamp_ntz_literal(BEGINNING_OF_TIME)
        )
        table.append(
            marketing.build_web_event_fact(
                marketing.clean_web_events_after(raw_events, cursor), contacts
            )
        )
    return table.read()


def record_client_history(warehouse: Warehouse, raw_clients: DataFrame) -> DataFrame:
    """Update the history of client names, towns and postcodes from unprocessed exports."""
    table = warehouse.table("snapshot_clients")
    update_history(
        table,
        sales.get_client_snapshots(raw_clients),
        "clicod",
        sales.CLIENT_TRACKED_COLUMNS,
    )
    return table.read()


def record_supplier_history(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Record the names, company numbers and bank accounts of the snapshots not seen yet."""
    table = warehouse.table("snapshot_suppliers")
    update_history(table, snapshots, "fournisseur_id", SUPPLIER_VALUE_COLUMNS)
    return table.read()


def record_contact_history(warehouse: Warehouse, raw_contacts: DataFrame) -> DataFrame:
    """Update the history of contact addresses and names from unprocessed extracts."""
    table = warehouse.table("snapshot_contacts")
    update_history(
        table,
        marketing.get_contact_snapshots(raw_contacts),
        "contact_id",
        marketing.CONTACT_TRACKED_COLUMNS,
    )
    return table.read()
