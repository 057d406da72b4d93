"""Full refresh of the incremental facts, reporting rows that incremental loads missed, replaced or left stale."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from comptoir.jobs import facts
from comptoir.models.catalog import Models
from comptoir.models.cross_domain import aggregate_by_month
from comptoir.operators.frames import union_all
from comptoir.session import run_concurrently
from comptoir.storage.warehouse import Warehouse

# Maps each incremental fact table to its date column.
INCREMENTAL_FACTS = {
    "fact_orders": "date_commande",
    "fact_ledger_entries": "date_ecriture",
    "fact_web_events": "horodatage",
}


def refresh_facts(
    models: Models,
    warehouse: Warehouse,
    names: Iterable[str] = tuple(INCREMENTAL_FACTS),
) -> DataFrame:
    """Atomically overwrite each fact table with a full rebuild and return monthly counts of added and removed rows.

    Policies are keyed by table name and cursors are derived from the stored rows, so neither needs updating.
    """
    reports = run_concurrently(
        warehouse.spark,
        {name: partial(_refresh_fact, models, warehouse, name) for name in names},
    )
    return union_all(reports.values())


def _refresh_fact(models: Models, warehouse: Warehouse, name: str) -> DataFrame:
    table = warehouse.table(name)
    after_df = facts.replace_fact(warehouse, name, models(name))
    before_df = table.read() if table.exists else after_df.limit(0)
    combined_df = union_all(
        [
            before_df.withColumn("rebuilt", lit(False)),
            after_df.withColumn("rebuilt", lit(True)),
        ]
    )
    row_counts = combined_df.groupBy(*combined_df.drop("rebuilt").columns).agg(
        count_if(~col("rebuilt")).alias("old"), count_if("rebuilt").alias("new")
    )
    metrics = {
        "before": "old",
        "added": "greatest(new - old, 0)",
        "removed": "greatest(old - new, 0)",
        "after": "new",
    }
    aggregations = (
        F.sum(F.expr(expr)).alias(f"rows_{kind}") for kind, expr in metrics.items()
    )
    return aggregate_by_month(
        row_counts, INCREMENTAL_FACTS[name], *aggregations
    ).select(lit(name).alias("table_name"), "*")
