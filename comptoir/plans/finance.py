"""Finance models and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from comptoir.functions.times import timestamp_ntz_literal
from comptoir.jobs import facts
from comptoir.jobs.ingestion import apply_supplier_log
from comptoir.models import finance
from comptoir.models.catalog import Models
from comptoir.plans.sandbox import (
    new_raw_zone,
    new_warehouse,
    publish_model,
    iter_quarterly_filters,
)
from comptoir.reports import finance as reports
from comptoir.sources import supplier_log
from comptoir.sources.schemas import SUPPLIER_CDC_TABLE
from comptoir.sources.systems import SourceSystems
from comptoir.storage.warehouse import Warehouse

LOG_LAST_READ = datetime(2026, 5, 1)


def scan_supplier_changes(
    spark: SparkSession, data_dir: str, last_read: datetime = LOG_LAST_READ
) -> DataFrame:
    """Return the supplier CDC changes after the highest LSN ingested before ``last_read``."""
    cdc_log = SourceSystems(spark, data_dir).extract(SUPPLIER_CDC_TABLE)
    return supplier_log.scan_changes(
        cdc_log, _get_log_position_before(cdc_log, last_read)
    )


def apply_supplier_changes(
    spark: SparkSession, data_dir: str, last_read: datetime = LOG_LAST_READ
) -> DataFrame:
    """Return current suppliers after three CDC runs: the initial snapshot, changes up to ``last_read``, then the rest."""
    cdc_log = SourceSystems(spark, data_dir).extract(SUPPLIER_CDC_TABLE)
    raw_zone = new_raw_zone(spark)
    for lsn in (
        supplier_log.INITIAL_SNAPSHOT_LSN,
        _get_log_position_before(cdc_log, last_read),
    ):
        apply_supplier_log(cdc_log.where(col("cdc_lsn") <= lit(lsn)), raw_zone)
    apply_supplier_log(cdc_log, raw_zone)
    return raw_zone.read("finance_fournisseurs").drop("source_file", "ingested_at")


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplier dimension, with malformed company numbers flagged."""
    return publish_model(spark, data_dir, "dim_supplier")


def fact_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger fact table with a full refresh."""
    return publish_model(spark, data_dir, "fact_ledger_entries")


def fact_ledger_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger fact table incrementally by quarter, using the suppliers known at each run."""
    return load_ledger_by_quarter(SourceSystems(spark, data_dir), new_warehouse(spark))


def load_ledger_by_quarter(sources: SourceSystems, warehouse: Warehouse) -> DataFrame:
    """Run the incremental load on the rows ingested by the end of each quarter."""
    entries = sources.extract("finance_ecritures")
    cdc_log = sources.extract(SUPPLIER_CDC_TABLE)
    for cutoff_filter in iter_quarterly_filters():
        facts.load_ledger(
            warehouse,
            entries.where(cutoff_filter),
            supplier_log.build_current_suppliers(cdc_log.where(cutoff_filter)),
        )
    return warehouse.read("fact_ledger_entries")


def stage_bank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed bank statement lines with replayed duplicates removed."""
    return Models.from_extracts(spark, data_dir).stage_bank_lines


def stage_received_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices from both channels in one typed table."""
    return Models.from_extracts(spark, data_dir).stage_received_invoices


def reconcile_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each invoice to the nearest ledger entry with the same supplier and amount."""
    return publish_model(spark, data_dir, "reconcile_invoices")


def assign_invoices_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match distinct invoices to ledger entries, using each entry at most once."""
    models = Models.from_extracts(spark, data_dir)
    return finance.reconcile_invoices_one_to_one(
        models.attributed_invoices, models.ledger_entries
    )


def match_bank_labels_to_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by bank label and match each label to the most similar supplier."""
    models = Models.from_extracts(spark, data_dir)
    return finance.match_bank_labels(models.stage_bank_lines, models.dim_supplier)


def reconcile_bank_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile statement lines with paid ledger entries, keeping unmatched rows from both sides."""
    return publish_model(spark, data_dir, "reconcile_bank_payments")


def invoice_match_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate, unmatched amount and posting lag per invoice channel."""
    return reports.compute_match_rates(
        Models.from_extracts(spark, data_dir).reconcile_invoices
    )


def supplier_invoice_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each supplier's share of scanned invoices and their unmatched totals."""
    models = Models.from_extracts(spark, data_dir)
    return reports.summarise_invoices_by_supplier(
        models.reconcile_invoices, models.dim_supplier
    )


def supplier_quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shares of malformed company numbers and of entries without a known supplier."""
    models = Models.from_extracts(spark, data_dir)
    return reports.summarise_supplier_quality(
        models.dim_supplier, models.ledger_entries
    )


def ledger_by_account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entry counts and amounts by ledger account and payment status."""
    return reports.summarise_payables(
        Models.from_extracts(spark, data_dir).ledger_entries
    )


def _get_log_position_before(cdc_log: DataFrame, cutoff: datetime) -> str | None:
    return supplier_log.get_max_lsn(
        cdc_log.where(col("ingested_at") < timestamp_ntz_literal(cutoff))
    )
