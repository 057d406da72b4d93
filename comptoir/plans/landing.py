"""Load each file type in the drop folder into its raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.jobs import ingestion
from comptoir.jobs.extraction import extract_databases
from comptoir.plans.sandbox import new_raw_zone
from comptoir.sources.campaign_stats import STAT_PAGES
from comptoir.sources.delimited import BANK_STATEMENTS, DISCOUNT_SHEETS
from comptoir.sources.deliveries import FileFormat, refused_files
from comptoir.sources.fixed_width import (
    CLIENT_FILES,
    ORDER_FILES,
    in_latest_client_export,
    inspect_files,
)
from comptoir.sources.invoices import TEXT_INVOICES, XML_INVOICES
from comptoir.sources.schemas import LANDED_TABLES
from comptoir.sources.systems import SourceSystems
from comptoir.sources.web_events import WEB_EVENT_FILES
from comptoir.storage.scratch import scratch_folder


def land_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files not yet ingested, rejecting malformed files."""
    return _land_files(spark, data_dir, "ventes_commandes", ORDER_FILES).drop("row_id")


def land_latest_client_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest client export, or return no rows if any of its part files is malformed."""
    raw_zone = new_raw_zone(spark)
    ingestion.replace_clients(SourceSystems(spark, data_dir), raw_zone)
    return raw_zone.read("ventes_clients").drop("row_id")


def check_fixed_width_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each client and order file against its layout and report the first invalid line."""
    return inspect_files(
        SourceSystems(spark, data_dir).deliveries(), [CLIENT_FILES, ORDER_FILES]
    )


def land_discount_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every version of the discount sheets, including invalid values."""
    discounts = _land_files(spark, data_dir, "ventes_remises", DISCOUNT_SHEETS)
    return discounts.select(
        "source_file", "row_no", *DISCOUNT_SHEETS.columns, "ingested_at"
    )


def land_bank_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bank statement lines with their raw values."""
    return _land_files(spark, data_dir, "finance_releve_bancaire", BANK_STATEMENTS)


def land_xml_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the invoices from all well-formed XML files."""
    return _land_files(spark, data_dir, "finance_factures_recues", XML_INVOICES)


def land_text_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parseable fields from each block of scanned invoice text."""
    return _land_files(spark, data_dir, "finance_factures_recues", TEXT_INVOICES)


def land_web_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and flatten the web events from files not yet ingested."""
    return _land_files(spark, data_dir, "marketing_evenements_web", WEB_EVENT_FILES)


def land_campaign_stat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the campaign metrics from each account's latest complete pull."""
    raw_zone = new_raw_zone(spark)
    ingestion.replace_table(
        SourceSystems(spark, data_dir), raw_zone, "marketing_stats_saas"
    )
    return raw_zone.read("marketing_stats_saas").drop("source_file", "ingested_at")


def list_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivered file that a load would reject, with the reason, so that a resend can be requested.

    Part files from older client exports are marked ``superseded`` because they are no longer loaded.
    """
    formats = (
        CLIENT_FILES,
        ORDER_FILES,
        DISCOUNT_SHEETS,
        BANK_STATEMENTS,
        XML_INVOICES,
        WEB_EVENT_FILES,
        STAT_PAGES,
    )
    deliveries = SourceSystems(spark, data_dir).deliveries()
    superseded = CLIENT_FILES.claims() & ~in_latest_client_export(deliveries)
    return refused_files(deliveries, formats).withColumn("superseded", superseded)


def extract_live_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven database tables concurrently and return each column's type and value count."""
    return extract_databases(
        SourceSystems(spark, data_dir), scratch_folder(spark, "extracts")
    )


def _land_files(
    spark: SparkSession, data_dir: str, table: str, file_format: FileFormat
) -> DataFrame:
    sources = SourceSystems(spark, data_dir)
    raw_zone = new_raw_zone(spark)
    already_loaded = sources.extract(table) if table in LANDED_TABLES else None
    raw_zone.landing(table).append_files(
        sources.deliveries(), file_format, skip=already_loaded
    )
    return raw_zone.read(table)
