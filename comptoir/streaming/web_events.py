"""Streaming deduplication of web events resent by browser retries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comptoir.functions.times import parse_iso_timestamp
from comptoir.models.marketing import deduplicate_web_events
from comptoir.storage.incremental import append_new_rows
from comptoir.storage.warehouse import Warehouse
from comptoir.streaming.feeds import run_micro_batches

TABLE = "live/web_events"


def deduplicate_events(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Stream events into the live table, appending each event only once."""
    run_micro_batches(
        events,
        lambda batch_df: append_new_events(batch_df, warehouse),
        warehouse.path(f"{TABLE}/checkpoint"),
        every,
    )


def append_new_events(events: DataFrame, warehouse: Warehouse) -> None:
    """Append events not yet in the table, each with the ingestion time of its first occurrence.

    Retries can arrive arbitrarily late, so no watermark could safely evict Spark's deduplication state.
    Events are deduplicated against the target table instead, reading only the dates present in the batch.
    """
    deduplicated_df = deduplicate_web_events(events)
    key_columns = deduplicated_df.drop("first_ingested_at").columns
    append_new_rows(
        warehouse.table(TABLE),
        deduplicated_df,
        key_columns,
        parse_iso_timestamp("horodatage"),
    )
