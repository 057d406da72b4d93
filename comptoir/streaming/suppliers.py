"""Current supplier state, maintained from a CDC feed that may deliver duplicate or out-of-order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comptoir.sources import supplier_log
from comptoir.storage.incremental import upsert
from comptoir.storage.warehouse import Warehouse
from comptoir.streaming.feeds import run_micro_batches

TABLE = "live/supplier_changes"


def watch_suppliers(
    changes_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Update the table read by :func:`read_current_suppliers` from the stream of changes."""
    run_micro_batches(
        changes_df,
        lambda batch_df: merge_changes(batch_df, warehouse),
        warehouse.path(f"{TABLE}/checkpoint"),
        every,
    )


def merge_changes(changes_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the latest change for each supplier, by log order.

    Taking the maximum is order-independent and idempotent. Deletes are retained as tombstones,
    hidden from readers, so that a late-arriving older change cannot restore a deleted supplier.
    """
    upsert(
        warehouse.table(TABLE),
        supplier_log.get_changes_after(changes_df),
        "fournisseur_id",
        supplier_log.get_latest_changes,
    )


def read_current_suppliers(warehouse: Warehouse) -> DataFrame:
    """Return the suppliers whose latest change is not a delete."""
    return supplier_log.drop_deleted_suppliers(warehouse.read(TABLE))
