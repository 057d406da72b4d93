"""Daily build of history tables, marts and data quality findings from raw data."""

from __future__ import annotations

import logging
from datetime import date, datetime, time
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from comptoir.functions.times import timestamp_ntz_literal, utc_now
from comptoir.governance.policies import POLICIES
from comptoir.jobs import facts
from comptoir.jobs.budget import get_calendar_range, get_current_budget
from comptoir.models.catalog import Models
from comptoir.models.cross_domain import calendar
from comptoir.operators.frames import union_all
from comptoir.quality.checks import CHECKS, summarise_checks
from comptoir.quality.freshness import find_stale_tables
from comptoir.session import run_concurrently
from comptoir.sources.systems import RawData
from comptoir.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

BUILD_TIME = time(5)

HISTORY_TABLES = ("snapshot_clients", "snapshot_suppliers", "snapshot_contacts")

# A mart is a table that has an access policy.
MARTS = tuple(POLICIES)

BUILD_LOG = "logs/builds"

# Built last because they read the published domain tables.
_CROSS_DOMAIN_MARTS = ("budget_variance", "monthly_synthesis", "quality_synthesis")


class BuildStatus(Enum):
    """Outcome of a triggered build. None of these statuses indicates a failure."""

    BUILT = "built"
    ALREADY_BUILT = "already built"
    WAITING = "waiting for a domain"


def build_warehouse(
    raw: RawData,
    warehouse: Warehouse,
    run_date: date,
    run_time: time = BUILD_TIME,
    *,
    full_refresh: bool = False,
) -> BuildStatus:
    """Build the warehouse for ``run_date``, unless it is already built or a domain has not been loaded that day.

    Safe to trigger after each domain's load: only the last trigger runs the build. Every step is
    idempotent and the date is marked complete last, so an interrupted build can be rerun.
    Failed checks are stored and logged but do not roll back published tables. ``full_refresh``
    also rebuilds the incremental facts, even if the date is already built.
    """
    build_log = warehouse.table(BUILD_LOG)
    last_build_date = build_log.bookmark.get("last_day", "")
    if last_build_date >= run_date.isoformat() and not full_refresh:
        return BuildStatus.ALREADY_BUILT
    now = datetime.combine(run_date, run_time)
    if stale_tables := find_stale_tables(raw, now):
        logger.info("build of %s waits for %s", run_date, ", ".join(stale_tables))
        return BuildStatus.WAITING

    history_tasks = {
        "clients": lambda: facts.record_client_history(
            warehouse, raw.full_extracts("ventes_clients")
        ),
        "suppliers": lambda: facts.record_supplier_history(
            warehouse, raw.supplier_snapshots(now)
        ),
        "contacts": lambda: facts.record_contact_history(
            warehouse, raw.full_extracts("marketing_contacts")
        ),
    }
    run_concurrently(raw.spark, history_tasks)
    models = build_marts(raw, warehouse, full_refresh=full_refresh)

    report = summarise_checks(run_checks(models, warehouse))
    report = report.withColumns(
        {"run_day": lit(run_date), "logged_at": timestamp_ntz_literal(utc_now())}
    )
    build_log.append(
        report, bookmark={"last_day": max(last_build_date, run_date.isoformat())}
    )
    return BuildStatus.BUILT


def build_marts(
    raw: RawData, warehouse: Warehouse, *, full_refresh: bool = False
) -> Models:
    """Publish every mart, building the domains concurrently, and return models backed by the stored tables."""
    models = Models(raw)
    domain_tasks = {
        "sales": lambda: _build_sales(models, warehouse, full_refresh),
        "finance": lambda: _build_finance(models, warehouse, full_refresh),
        "contacts": lambda: _build_contacts(models, warehouse, full_refresh),
        "campaigns": lambda: _build_campaigns(models, warehouse),
        "support": lambda: _publish(models, warehouse, "fact_tickets"),
        "articles": lambda: _publish(models, warehouse, "dim_stock_articles"),
        "movements": lambda: _publish(models, warehouse, "fact_stock_movements"),
        "budget": lambda: _build_budget(models, warehouse),
    }
    run_concurrently(raw.spark, domain_tasks)
    run_concurrently(
        raw.spark,
        {
            name: partial(_publish, models, warehouse, name)
            for name in _CROSS_DOMAIN_MARTS
        },
    )
    return models


def run_checks(models: Models, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Run every registered check and store its findings under the check's name."""
    return run_concurrently(
        warehouse.spark,
        {name: partial(run_check, models, warehouse, name) for name in CHECKS},
    )


def run_check(models: Models, warehouse: Warehouse, name: str) -> DataFrame:
    """Run one check, overwrite its stored findings and return them."""
    return warehouse.publish(f"findings/{name}", CHECKS[name](models))


def count_published_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each published history table and mart."""
    counts = (
        warehouse.read(name).selectExpr(
            f"'{name}' as table_name", "count(*) as row_count"
        )
        for name in (*HISTORY_TABLES, *MARTS)
    )
    return union_all(counts)


def _build_budget(models: Models, warehouse: Warehouse) -> None:
    models.sales_budget = get_current_budget(warehouse)
    models.dim_date = warehouse.publish(
        "dim_date", calendar(warehouse.spark, get_calendar_range(warehouse))
    )


def _build_sales(models: Models, warehouse: Warehouse, full_refresh: bool) -> None:
    models.client_rates = _publish(models, warehouse, "dim_client")
    orders = facts.load_orders(warehouse, models.fact_orders, full_refresh=full_refresh)
    models.fact_orders = models.booked_orders = orders


def _build_finance(models: Models, warehouse: Warehouse, full_refresh: bool) -> None:
    suppliers = _publish(models, warehouse, "dim_supplier")
    needs_full_refresh = (
        full_refresh or not warehouse.table("fact_ledger_entries").has_rows
    )
    ledger = facts.load_ledger(
        warehouse,
        models.raw.read("finance_ecritures"),
        suppliers,
        full_refresh=needs_full_refresh,
    )
    models.fact_ledger_entries = models.ledger_entries = ledger
    _publish(models, warehouse, "reconcile_invoices")


def _build_contacts(models: Models, warehouse: Warehouse, full_refresh: bool) -> None:
    contacts = _publish(models, warehouse, "dim_contact")
    raw_events = models.raw.read("marketing_evenements_web")
    models.fact_web_events = facts.load_web_events(
        warehouse, raw_events, contacts, full_refresh=full_refresh
    )


def _build_campaigns(models: Models, warehouse: Warehouse) -> None:
    models.sends = _publish(models, warehouse, "fact_sends")
    _publish(models, warehouse, "campaign_performance")


def _publish(models: Models, warehouse: Warehouse, name: str) -> DataFrame:
    """Publish a model and point downstream models at the stored table."""
    published_df = warehouse.publish(name, models(name))
    setattr(models, name, published_df)
    return published_df
