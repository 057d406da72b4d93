"""Command line: one subcommand per job. The exit status is 1 when a job reports a failure or an alert."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from comptoir.functions.times import utc_now
from comptoir.governance.audit import PolicyViolation
from comptoir.governance.policies import POLICIES, ROLES, AccessDenied, load_policies
from comptoir.governance.queries import query_as
from comptoir.jobs import budget, build, ingestion, monitoring
from comptoir.jobs.attribution import CAMPAIGN_REVENUE_TABLE, attribute_revenue
from comptoir.jobs.erasure import Erasure, erase_contact, erase_contacts
from comptoir.jobs.extraction import extract_databases
from comptoir.jobs.quality_history import backfill_quality
from comptoir.jobs.refresh import INCREMENTAL_FACTS, refresh_facts
from comptoir.jobs.segment import IncompleteExport, export_segment
from comptoir.models.catalog import Models
from comptoir.operators.duplicates import filter_latest_extract
from comptoir.operators.frames import union_all
from comptoir.quality.freshness import check_source_freshness
from comptoir.reports.catalog import REPORTS, run_report
from comptoir.session import build_session
from comptoir.sources.databases import load_databases
from comptoir.sources.deliveries import read_drop_folder
from comptoir.sources.schemas import LANDED_TABLES, SUPPLIER_CDC_TABLE
from comptoir.sources.systems import SourceSystems
from comptoir.storage.raw_zone import RawZone
from comptoir.storage.schema import SchemaMismatch
from comptoir.storage.table import StoredTable
from comptoir.storage.warehouse import Warehouse
from comptoir.streaming import (
    campaign_stats,
    invoices,
    stock_levels,
    suppliers,
    web_events,
)
from comptoir.streaming.feeds import read_feed

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], bool]

_MAX_DISPLAY_ROWS = 200

_HANDLED_ERRORS = (
    AccessDenied,
    PolicyViolation,
    IncompleteExport,
    SchemaMismatch,
    budget.InvalidBudget,
    FileNotFoundError,
)

_PATH_OPTIONS = {
    "sources": "folder of the source systems' Parquet extracts",
    "raw": "folder of the raw zone",
    "warehouse": "folder of the warehouse",
    "outbox": "folder that the mailing service collects from",
    "target": "folder for the copies",
    "inbox": "folder in which the feed's Parquet files arrive",
    "drop-folder": "folder in which files are delivered",
}
_WATCHERS = {
    "invoices": invoices.watch_invoices,
    "campaign-stats": campaign_stats.watch_campaign_stats,
}
_FEEDS = {
    "suppliers": (SUPPLIER_CDC_TABLE, suppliers.watch_suppliers),
    "web-events": ("marketing_evenements_web", web_events.deduplicate_events),
    "stock": ("stock_mouvements", stock_levels.watch_stock),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("comptoir").setLevel(logging.INFO)
    try:
        return 0 if args.run(build_session(f"comptoir {args.command}"), args) else 1
    except _HANDLED_ERRORS as exc:
        logger.error("%s", exc)
    except AnalysisException as exc:
        logger.error("%s", str(exc).strip().partition("\n")[0])
    return 1


def _adopt(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Bootstrap a new raw zone from the clients, orders and web events landed so far."""
    ingestion.adopt_landed(
        SourceSystems(spark, args.sources), RawZone(spark, args.raw), *LANDED_TABLES
    )
    return True


def _ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load domains into the raw zone."""
    sources = SourceSystems(spark, args.sources, args.drop_folder, args.databases)
    raw_zone = RawZone(spark, args.raw)
    reports = [ingestion.DOMAINS[domain](sources, raw_zone) for domain in args.domains]
    _show(union_all(report.counts() for report in reports))
    tables = [table for report in reports for table in report.loaded]
    _write_or_show(
        raw_zone.refused_files()
        .where(col("raw_table").isin(tables))
        .orderBy(desc("ingested_at")),
        args.refused,
    )
    return not any(report.failure for report in reports)


def _extract(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Extract the database tables, preserving their source column types."""
    _show(
        extract_databases(
            SourceSystems(spark, args.sources, databases=args.databases), args.target
        )
    )
    return True


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build the day's history tables, marts and quality check results once every domain is loaded."""
    warehouse = Warehouse(spark, args.warehouse)
    raw_zone = RawZone(spark, args.raw)
    if args.budget or args.calendar:
        budget.load_budget(warehouse, args.budget, args.calendar)
    status = build.build_warehouse(
        raw_zone, warehouse, args.day, args.at, full_refresh=args.full_refresh
    )
    print(f"{args.day}: {status.value}")
    if status is build.BuildStatus.BUILT:
        _show(build.count_published_rows(warehouse))
        _show(filter_latest_extract(warehouse.read(build.BUILD_LOG), "logged_at"))
    return status is build.BuildStatus.BUILT or not args.full_refresh


def _load_budget(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Overwrite the sales budget from a file and republish the date dimension and budget variance."""
    warehouse = Warehouse(spark, args.warehouse)
    budget.load_budget(warehouse, args.budget, args.calendar)
    _show(warehouse.read(budget.TABLE).orderBy("mois"))
    return True


def _full_refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Fully refresh incremental fact tables and show the differences by month."""
    models = Models(RawZone(spark, args.raw))
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        refresh_facts(models, warehouse, args.facts).orderBy("table_name", "mois"),
        args.output,
    )
    return True


def _attribute_revenue(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Attribute each order to the last campaign that its party clicked."""
    warehouse = Warehouse(spark, args.warehouse)
    attribute_revenue(RawZone(spark, args.raw), warehouse)
    _write_or_show(
        warehouse.read(CAMPAIGN_REVENUE_TABLE).orderBy(desc("ca_ht")), args.output
    )
    return True


def _reconcile_bank(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Reconcile bank statement lines with the ledger entries marked as paid."""
    model_name = "reconcile_bank_payments"
    reconciled_df = Warehouse(spark, args.warehouse).publish(
        model_name, Models(RawZone(spark, args.raw))(model_name)
    )
    _show(reconciled_df.groupBy("etat").count())
    return True


def _backfill_quality(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Backfill the quality flag metrics as of the first day of each month in a range."""
    sources = SourceSystems(spark, args.sources)
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        backfill_quality(sources, warehouse, *args.months).orderBy(
            "flag_id", "measured_at"
        ),
        args.output,
    )
    return True


def _check_freshness(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check each source's freshness based on the age of its latest load."""
    freshness_df = check_source_freshness(RawZone(spark, args.raw), args.now)
    _show(freshness_df)
    return freshness_df.where("status = 'error'").isEmpty()


def _verify_access(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Read every mart as every role and compare actual with expected access."""
    audit_df = monitoring.verify_access(
        Warehouse(spark, args.warehouse), utc_now(), args.grants
    )
    _show(audit_df.orderBy("table_name", "role_name"))
    return True


def _log_digest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Log the weekly summary of sales, finance and marketing."""
    _show(_run_monitoring_job(monitoring.log_digest, spark, args))
    return True


def _check_drift(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Alert when a quality metric has drifted from its baseline."""
    drift_df = _run_monitoring_job(monitoring.log_drift, spark, args)
    _show(drift_df)
    return drift_df.first().nb_derives == 0


def _export_segment(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Export the contacts who clicked and never unsubscribed."""
    exported_df = export_segment(
        Warehouse(spark, args.warehouse).read("fact_sends"), args.outbox
    )
    print(
        f"{exported_df.count()} contact(s) delivered in:",
        *exported_df.inputFiles(),
        sep="\n",
    )
    return True


def _erase(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Process a right-to-erasure request."""
    warehouse = Warehouse(spark, args.warehouse) if args.warehouse else None
    erasure = erase_contact(args.email, RawZone(spark, args.raw), warehouse)
    if erasure.found:
        print(
            f"{erasure.raw_rows} contact row(s) and {erasure.history_rows} history row(s) erased"
        )
    else:
        print(
            "not found: no contact has this address; the request is recorded for later loads"
        )
    _print_folders_to_purge(erasure)
    return erasure.found


def _erase_from_file(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Process erasure requests from a text file with one email address per line."""
    requests_df = spark.read.text(args.requests).toDF("email").where("email != ''")
    erasure = erase_contacts(
        requests_df, RawZone(spark, args.raw), Warehouse(spark, args.warehouse)
    )
    _write_or_show(erasure.report, args.output)
    _print_folders_to_purge(erasure)
    return not erasure.folders_to_purge


def _print_folders_to_purge(erasure: Erasure) -> None:
    if erasure.folders_to_purge:
        print(
            "Not complete until these folders of earlier runs are purged:",
            *erasure.folders_to_purge,
            sep="\n",
        )


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run SQL on the marts as a role."""
    with query_as(Warehouse(spark, args.warehouse), args.role, args.sql) as result_df:
        _write_or_show(result_df, args.output)
    return True


def _report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a standard report on the marts as a role."""
    _write_or_show(
        run_report(Warehouse(spark, args.warehouse), args.name, args.role), args.output
    )
    return True


def _watch(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Stream files from the drop folder into the raw zone."""
    _WATCHERS[args.files](
        read_drop_folder(spark, args.drop_folder, stream=True),
        RawZone(spark, args.raw),
        args.every,
    )
    return True


def _follow(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Update a live warehouse table from a streaming feed."""
    source, job = _FEEDS[args.feed]
    job(
        read_feed(spark, source, args.inbox),
        Warehouse(spark, args.warehouse),
        args.every,
    )
    return True


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List the folders that stored tables no longer use."""
    for path in args.tables:
        print(*StoredTable(spark, path).superseded_folders(), sep="\n")
    return True


def _run_monitoring_job(
    job: Callable[..., DataFrame], spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    return job(monitoring.make_mart_reader(warehouse), warehouse, utc_now())


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="comptoir", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_OPTIONS[option]
            )
        return subparser

    databases_kwargs = {
        "type": load_databases,
        "default": {},
        "help": "JSON file of the tables to read from live databases",
    }
    interval_kwargs = {
        "help": "keep running at this interval, such as '1 minute', instead of stopping once caught up"
    }
    output_kwargs = {
        "help": "write the whole answer to this new folder instead of showing its start"
    }
    budget_kwargs = {
        "help": "comma-separated file of mois, budget_qte and budget_prix_moyen"
    }
    calendar_kwargs = {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "help": "the days of the calendar",
    }
    now = utc_now()

    add_command("adopt", _adopt, "sources", "raw")

    subparser = add_command("ingest", _ingest, "sources", "raw")
    subparser.add_argument("domains", nargs="+", choices=ingestion.DOMAINS)
    subparser.add_argument(
        "--drop-folder", help="read real files here instead of the table of deliveries"
    )
    subparser.add_argument("--databases", **databases_kwargs)
    subparser.add_argument(
        "--refused", help="write the whole list of refused files to this new folder"
    )

    add_command("extract", _extract, "sources", "target").add_argument(
        "--databases", **databases_kwargs
    )

    subparser = add_command("build", _build, "raw", "warehouse")
    subparser.add_argument(
        "--day",
        type=date.fromisoformat,
        default=now.date(),
        help="default: today, in UTC",
    )
    subparser.add_argument(
        "--at", type=time.fromisoformat, default=now.time(), help="default: now, in UTC"
    )
    subparser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the incremental facts from all raw rows",
    )
    subparser.add_argument("--budget", **budget_kwargs)
    subparser.add_argument("--calendar", **calendar_kwargs)

    subparser = add_command("load-budget", _load_budget, "warehouse")
    subparser.add_argument("budget", **budget_kwargs)
    subparser.add_argument("--calendar", **calendar_kwargs)

    subparser = add_command("refresh", _full_refresh, "raw", "warehouse")
    subparser.add_argument("facts", nargs="+", choices=INCREMENTAL_FACTS)
    subparser.add_argument("--output", **output_kwargs)

    add_command("attribute", _attribute_revenue, "raw", "warehouse").add_argument(
        "--output", **output_kwargs
    )
    add_command("reconcile-bank", _reconcile_bank, "raw", "warehouse")

    subparser = add_command(
        "backfill-quality", _backfill_quality, "sources", "warehouse"
    )
    subparser.add_argument(
        "months",
        nargs=2,
        type=_parse_month,
        metavar="YYYY-MM",
        help="the first and the last month",
    )
    subparser.add_argument("--output", **output_kwargs)

    add_command("freshness", _check_freshness, "raw").add_argument(
        "--now", type=datetime.fromisoformat, default=now
    )
    subparser = add_command("verify-access", _verify_access, "warehouse")
    subparser.add_argument(
        "--grants",
        type=load_policies,
        default=POLICIES,
        help="JSON file of other grants to audit",
    )
    add_command("digest", _log_digest, "warehouse")
    add_command("drift", _check_drift, "warehouse")
    add_command("export-segment", _export_segment, "warehouse", "outbox")

    subparser = add_command("erase", _erase, "raw")
    subparser.add_argument("email")
    subparser.add_argument(
        "--warehouse", help="also erase the contact history and dimension stored here"
    )

    subparser = add_command("erase-list", _erase_from_file, "raw", "warehouse")
    subparser.add_argument("requests")
    subparser.add_argument("--output", **output_kwargs)

    query_parser = add_command("query", _query, "warehouse")
    report_parser = add_command("report", _report, "warehouse")
    query_parser.add_argument("sql")
    report_parser.add_argument("name", choices=REPORTS)
    for subparser in (query_parser, report_parser):
        subparser.add_argument("--role", required=True, choices=ROLES)
        subparser.add_argument("--output", **output_kwargs)

    subparser = add_command("watch", _watch, "drop-folder", "raw")
    subparser.add_argument("files", choices=_WATCHERS)
    subparser.add_argument("--every", **interval_kwargs)

    subparser = add_command("follow", _follow, "inbox", "warehouse")
    subparser.add_argument("feed", choices=_FEEDS)
    subparser.add_argument("--every", **interval_kwargs)

    add_command("superseded", _list_superseded).add_argument(
        "tables", nargs="+", help="folders of stored tables"
    )
    return parser
