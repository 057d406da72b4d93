"""Update campaign statistics incrementally as pages arrive from the mailing service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.lookup import semi_join, anti_join, lookup
from comptoir.sources.campaign_stats import (
    PAGE_COLUMNS,
    STAT_PAGES,
    get_current_statistics,
)
from comptoir.storage.landing import LandingTable
from comptoir.storage.raw_zone import RawZone
from comptoir.storage.schema import cast_columns, parse_schema
from comptoir.storage.table import StoredTable
from comptoir.streaming.feeds import run_micro_batches

TABLE = "marketing_stats_saas"


def watch_campaign_stats(
    deliveries: DataFrame, zone: RawZone, every: str | None = None
) -> None:
    """Update each account's statistics from its latest pull as soon as that pull is complete."""
    run_micro_batches(
        deliveries,
        lambda batch_df: apply_pages(batch_df, zone),
        zone.path(f"{TABLE}/checkpoint"),
        every,
    )


def apply_pages(deliveries: DataFrame, zone: RawZone) -> None:
    """Append the new pages, then replace the statistics of accounts with a newly completed pull.

    The statistics table bookmarks the last processed version of the pages table, so the next batch
    recovers from a failure between the two writes.
    """
    pages = LandingTable(
        zone.spark, zone.path("marketing_stats_pages"), parse_schema(PAGE_COLUMNS)
    )
    pages.append_files(deliveries, STAT_PAGES)

    stats_table = zone.table(TABLE)
    processed_version = stats_table.bookmark.get("pages_version", 0)
    if processed_version == pages.table.version:
        return
    staged = stats_table.write_draft(
        _get_newly_completed_results(
            pages.read(), pages.read(after_version=processed_version), stats_table
        )
    )
    retained_parts = stats_table.parts
    if staged.row_count and stats_table.has_rows:
        unchanged_df = anti_join(
            stats_table.read(), stats_table.read_draft(staged), ["account"]
        )
        retained_parts = stats_table.write_draft(unchanged_df).parts
    stats_table.publish(
        staged, keep=retained_parts, bookmark={"pages_version": pages.table.version}
    )


def _get_newly_completed_results(
    all_pages: DataFrame, new_pages: DataFrame, stats_table: StoredTable
) -> DataFrame:
    """Return the results of pulls completed by the new pages, if newer than any pull stored for the account."""
    completed_df = get_current_statistics(
        semi_join(all_pages, new_pages, ["account", "pull"])
    )
    stored_pulls = (
        stats_table.read().groupBy("account").agg(F.max("pull").alias("stored_pull"))
    )
    newer_df = lookup(completed_df, stored_pulls, ["account"]).where(
        "stored_pull is null or pull > stored_pull"
    )
    return cast_columns(newer_df, stats_table.schema)
