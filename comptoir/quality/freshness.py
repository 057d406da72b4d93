"""Source freshness checks. Only the ingestion timestamp column is read."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from comptoir.functions.times import as_date, hours_between, timestamp_ntz_literal
from comptoir.operators.frames import explode_rows, union_all
from comptoir.sources.systems import RawData

# (warning, error) age thresholds in days for each source.
FRESHNESS_THRESHOLDS = {
    "ventes_clients": (1, 2),
    "ventes_commandes": (1, 2),
    "ventes_remises": (7, 14),
    "finance_fournisseurs_cdc": (1, 2),
    "finance_ecritures": (1, 2),
    "finance_releve_bancaire": (1, 3),
    "finance_factures_recues": (1, 2),
    "marketing_contacts": (1, 2),
    "marketing_campagnes": (1, 2),
    "marketing_envois": (1, 2),
    "marketing_evenements_web": (1, 2),
    "marketing_stats_saas": (1, 2),
    "support_tickets": (1, 2),
    "stock_articles": (1, 2),
    "stock_mouvements": (1, 2),
}

# One table per domain that every successful load updates. The supplier CDC log is excluded
# because it receives no rows on days without changes.
FRESHNESS_GATE_TABLES = (
    "ventes_commandes",
    "finance_ecritures",
    "marketing_contacts",
    "support_tickets",
    "stock_mouvements",
)


def check_source_freshness(raw: RawData, now: datetime) -> DataFrame:
    """Classify each source as pass, warn or error by the age of its latest load. An empty source is an error."""
    max_ingested_at = F.max("ingested_at")
    latest_loads = union_all(
        raw.load_times(name).select(
            lit(name).alias("source_name"),
            max_ingested_at.alias("last_ingested_at"),
            timestamp_ntz_literal(now - timedelta(warning_days)).alias("warn_before"),
            timestamp_ntz_literal(now - timedelta(error_days)).alias("error_before"),
        )
        for name, (warning_days, error_days) in FRESHNESS_THRESHOLDS.items()
    )
    last_ingested_at = col("last_ingested_at")
    status = when(last_ingested_at >= col("warn_before"), "pass").when(
        last_ingested_at >= col("error_before"), "warn"
    )
    age_hours = hours_between(last_ingested_at, timestamp_ntz_literal(now))
    return latest_loads.select(
        "source_name",
        last_ingested_at,
        age_hours.alias("age_hours"),
        status.otherwise("error").alias("status"),
    )


def evaluate_freshness_gate(raw: RawData, run_times: Sequence[datetime]) -> DataFrame:
    """Check whether every gate table had a same-day load as of each run time (one run time per day)."""
    ingested_at = col("ingested_at")
    snapshots = [
        {
            "run_day": as_of.date(),
            "last_ingested_at": F.max(
                when(ingested_at <= timestamp_ntz_literal(as_of), ingested_at)
            ),
        }
        for as_of in run_times
    ]
    latest_loads = union_all(
        raw.load_times(name).select(
            lit(name).alias("table_name"), explode_rows(*snapshots)
        )
        for name in FRESHNESS_GATE_TABLES
    )
    is_fresh = as_date("last_ingested_at").eqNullSafe(col("run_day"))
    all_fresh = F.min(is_fresh).over(Window.partitionBy("run_day"))
    return latest_loads.select(
        "run_day",
        "table_name",
        "last_ingested_at",
        is_fresh.alias("is_fresh"),
        all_fresh.alias("gate_open"),
    )


def find_stale_tables(raw: RawData, now: datetime) -> list[str]:
    """Return the gate tables with no same-day load as of ``now``. The scans skip loads from earlier days."""
    ingested_today = col("ingested_at").between(
        timestamp_ntz_literal(datetime.combine(now, time.min)),
        timestamp_ntz_literal(now),
    )
    loads = union_all(
        raw.load_times(name).where(ingested_today).select(lit(name).alias("name"))
        for name in FRESHNESS_GATE_TABLES
    )
    return sorted(
        set(FRESHNESS_GATE_TABLES) - {row.name for row in loads.distinct().collect()}
    )
