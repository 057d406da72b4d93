"""Streaming ingestion of supplier invoice files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comptoir.sources.invoices import ALL_INVOICES
from comptoir.storage.raw_zone import RawZone
from comptoir.streaming.feeds import run_micro_batches

TABLE = "finance_factures_recues"


def watch_invoices(
    files_df: DataFrame, zone: RawZone, every: str | None = None
) -> None:
    """Stream invoices from both channels into the raw table, ingesting each file name only once."""
    run_micro_batches(
        files_df,
        lambda batch_df: load_invoices(batch_df, zone),
        zone.path(f"{TABLE}/checkpoint"),
        every,
    )


def load_invoices(files_df: DataFrame, zone: RawZone) -> None:
    """Load one micro-batch of invoice files.

    The table's manifest tracks processed file names and is shared with the nightly load.
    Malformed files are recorded in the manifest and do not fail the job.
    """
    zone.landing(TABLE).append_files(files_df, ALL_INVOICES)
