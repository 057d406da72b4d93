"""Net stock movement per article, updated incrementally from the scanner feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comptoir.models import stock
from comptoir.storage.incremental import append_new_rows, upsert
from comptoir.storage.warehouse import Warehouse
from comptoir.streaming.feeds import run_micro_batches

MOVEMENTS = "live/stock_movements"
LEVELS = "live/stock_levels"


def watch_stock(
    scans_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Update the table read by :func:`read_current_levels` from the stream of scans."""
    run_micro_batches(
        scans_df,
        lambda batch_df: apply_scans(batch_df, warehouse),
        warehouse.path(f"{LEVELS}/checkpoint"),
        every,
    )


def apply_scans(scans_df: DataFrame, warehouse: Warehouse) -> None:
    """Append new movements and add them to the stock levels, ignoring duplicate scans however late they arrive.

    The levels table bookmarks the last movements version it processed. If the job fails between
    the two writes, the next batch catches up without double counting.
    """
    movements_table = warehouse.table(MOVEMENTS)
    deduplicated_df = stock.build_movement_fact(
        scans_df.where("artcod is not null")
    ).drop("mouvement_id")
    append_new_rows(
        movements_table, deduplicated_df, deduplicated_df.columns, "date_mouvement"
    )

    levels_table = warehouse.table(LEVELS)
    processed_version = levels_table.bookmark.get("movements_version", 0)
    if processed_version < movements_table.version:
        deltas_df = stock.compute_level_deltas(
            movements_table.read(after_version=processed_version)
        )
        upsert(
            levels_table,
            deltas_df,
            "article_id",
            stock.merge_partial_levels,
            bookmark={"movements_version": movements_table.version},
        )


def read_current_levels(warehouse: Warehouse) -> DataFrame:
    """Return the stock levels as of the latest batch, one row per article."""
    return warehouse.read(LEVELS)
