"""CDC log of the supplier table. LSNs are fixed-width hexadecimal, so lexicographic order matches log order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from comptoir.functions.times import timestamp_ntz_literal
from comptoir.operators.duplicates import keep_last

INITIAL_SNAPSHOT_LSN = "0" * 20

# CDC operation codes that change a supplier. Code 3, the before image of an update, is excluded.
OPERATIONS = {1: "delete", 2: "insert", 4: "update_after"}

SUPPLIER_VALUE_COLUMNS = ["raison_sociale", "siren", "iban"]

# Operation names sort in the same order as their codes.
LOG_ORDER_COLUMNS = ["cdc_lsn", "cdc_seq", "cdc_operation"]


def get_changes_after(cdc_log: DataFrame, lsn: str | None = None) -> DataFrame:
    """Return deletes, inserts and updates after ``lsn``, mapping operation codes to names. Replayed rows are kept."""
    changes = cdc_log.where(col("cdc_operation").isin(*OPERATIONS))
    if lsn is not None:
        changes = changes.where(col("cdc_lsn") > lsn)
    operation_name = coalesce(
        *(when(col("cdc_operation") == code, name) for code, name in OPERATIONS.items())
    )
    return changes.withColumn("cdc_operation", operation_name)


def get_max_lsn(cdc_log: DataFrame) -> str | None:
    """Return the highest LSN in the log, or None if the log is empty."""
    return cdc_log.agg(F.max("cdc_lsn")).first()[0]


def scan_changes(cdc_log: DataFrame, lsn: str | None) -> DataFrame:
    """Return the distinct changes after ``lsn`` with ``next_lsn``, the LSN to checkpoint once they are applied."""
    changes = get_changes_after(cdc_log, lsn).select(
        *LOG_ORDER_COLUMNS, "fournisseur_id", *SUPPLIER_VALUE_COLUMNS
    )
    return changes.distinct().withColumn(
        "next_lsn", changes.select(F.max("cdc_lsn")).scalar()
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each supplier's latest change in log order, including deletes, regardless of arrival order or replays."""
    return keep_last(changes, ["fournisseur_id"], LOG_ORDER_COLUMNS)


def drop_deleted_suppliers(latest_changes: DataFrame) -> DataFrame:
    """Drop suppliers whose latest change is a delete, and select the raw supplier table's columns."""
    origin = lit("cdc:fournisseurs").alias("source_file")
    active_suppliers = latest_changes.where(col("cdc_operation") != "delete")
    return active_suppliers.select(
        "fournisseur_id",
        *SUPPLIER_VALUE_COLUMNS,
        "cdc_operation",
        "cdc_lsn",
        origin,
        "ingested_at",
    )


def build_current_suppliers(cdc_log: DataFrame) -> DataFrame:
    """Build the current state of the raw supplier table from the full CDC log."""
    return drop_deleted_suppliers(get_latest_changes(get_changes_after(cdc_log)))


def get_suppliers_as_of(
    cdc_log: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Return supplier states as of each snapshot time, based on the log rows ingested by then.

    All snapshots are computed in one pass. A supplier only has a row for a snapshot time (``observed_at``)
    if a change arrived for it since the previous one; otherwise its earlier state still applies.
    """
    observed_at = coalesce(
        *(
            when(
                col("ingested_at") <= timestamp_ntz_literal(ts),
                timestamp_ntz_literal(ts),
            )
            for ts in sorted(snapshot_times)
        )
    )
    changes = (
        get_changes_after(cdc_log)
        .withColumn("observed_at", observed_at)
        .dropna(subset="observed_at")
    )
    latest_change = F.max(struct(*LOG_ORDER_COLUMNS, *SUPPLIER_VALUE_COLUMNS))
    running_window = Window.partitionBy("fournisseur_id").orderBy("observed_at")
    states = changes.groupBy("fournisseur_id", "observed_at").agg(
        F.max(latest_change).over(running_window).alias("state")
    )
    active_suppliers = states.where(col("state.cdc_operation") != "delete")
    return active_suppliers.select(
        "fournisseur_id",
        "observed_at",
        *(f"state.{name}" for name in SUPPLIER_VALUE_COLUMNS),
    )
