"""Read raw data directly from the source systems, before it is loaded into the raw zone."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from comptoir.functions.times import timestamp_ntz_literal, utc_now
from comptoir.sources import supplier_log
from comptoir.sources.campaign_stats import STAT_PAGES, get_current_statistics
from comptoir.sources.databases import DatabaseTable
from comptoir.sources.delimited import BANK_STATEMENTS, DISCOUNT_SHEETS
from comptoir.sources.deliveries import read_drop_folder
from comptoir.sources.documents import serialise_documents
from comptoir.sources.invoices import ALL_INVOICES
from comptoir.sources.schemas import (
    DROP_FOLDER,
    EXTRACT_SCHEMAS,
    ORIGINS,
    SUPPLIER_CDC_TABLE,
)
from comptoir.storage.schema import SchemaMismatch, cast_columns, parse_schema
from comptoir.storage.scratch import materialize

# File name prefix of each raw table that is sourced only from files.
FILE_PREFIXES = {
    "ventes_remises": "remises_ventes_",
    "finance_releve_bancaire": "releve_bancaire_",
    "finance_factures_recues": "factures_",
    "marketing_stats_saas": "stats_",
}

# Supplier snapshots are taken every two months, starting at this timestamp.
FIRST_SUPPLIER_SNAPSHOT = datetime(2026, 1, 1, 5)


class RawData(Protocol):
    """Input interface for the models, implemented by the source systems and the raw zone."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared types, plus ``source_file`` and ``ingested_at``."""

    def full_extracts(self, name: str) -> DataFrame:
        """Like :meth:`read`, for a table of full extracts: all rows of an extract share the same ``ingested_at``."""

    def load_times(self, name: str) -> DataFrame:
        """Return the ``ingested_at`` values of a source."""

    def supplier_snapshots(self, until: datetime) -> DataFrame:
        """Return the supplier snapshots up to ``until``, with the snapshot time in ``observed_at``."""


@dataclass(frozen=True)
class SourceSystems:
    """Reader for the source extracts in ``folder``, each stored as ``<name>.parquet``.

    ``databases`` overrides individual extracts with live reads, and ``drop_folder`` overrides the deliveries
    table with a folder of files. ``as_of`` filters stored extracts to rows ingested at or before that time.
    """

    spark: SparkSession
    folder: str
    drop_folder: str | None = None
    databases: Mapping[str, DatabaseTable] = field(default_factory=dict)
    as_of: datetime | None = None

    def extract(self, name: str) -> DataFrame:
        """Read a table listed in ``EXTRACT_SCHEMAS`` with its declared schema."""
        if name == DROP_FOLDER and self.drop_folder:
            return read_drop_folder(self.spark, self.drop_folder)
        if name in self.databases:
            return self._live_extract(name)
        df = self.spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(self._path(name))
        if name == DROP_FOLDER:
            df = df.selectExpr(
                "*",
                "concat(_metadata.row_index, '@', _metadata.file_path) as delivery_id",
            )
        return (
            df
            if self.as_of is None
            else df.where(col("ingested_at") <= timestamp_ntz_literal(self.as_of))
        )

    def extract_as_is(self, name: str) -> DataFrame:
        """Read a database table with its source schema instead of the declared one."""
        if name in self.databases:
            return self.databases[name].read(self.spark)
        return self.spark.read.parquet(self._path(name))

    def require_columns(self, name: str) -> None:
        """Raise if an extract lacks a declared column, which Spark would otherwise fill with nulls."""
        if name in EXTRACT_SCHEMAS and name not in self.databases:
            actual_columns = {
                column.lower() for column in self.extract_as_is(name).columns
            }
            if missing := [
                column
                for column in parse_schema(EXTRACT_SCHEMAS[name]).names
                if column not in actual_columns
            ]:
                raise SchemaMismatch(missing[0], f"is missing from the extract {name}")

    def deliveries(self) -> DataFrame:
        """Read the drop folder as one row per delivery."""
        return self.extract(DROP_FOLDER)

    def read(self, name: str) -> DataFrame:
        match name:
            case "ventes_remises":
                return DISCOUNT_SHEETS.read(self.deliveries())
            case "finance_releve_bancaire":
                return BANK_STATEMENTS.read(self.deliveries())
            case "finance_factures_recues":
                return ALL_INVOICES.read(self.deliveries())
            case "marketing_stats_saas":
                return get_current_statistics(
                    materialize(STAT_PAGES.read(self.deliveries()), "stat-pages")
                )
            case "finance_fournisseurs":
                return supplier_log.build_current_suppliers(
                    self.extract(SUPPLIER_CDC_TABLE)
                )
            case _ if name in ORIGINS:
                return self.extract(name).withColumn("source_file", lit(ORIGINS[name]))
            case _:
                return self.extract(name)

    def full_extracts(self, name: str) -> DataFrame:
        return self.read(name)

    def load_times(self, name: str) -> DataFrame:
        if name not in FILE_PREFIXES:
            return self.extract(name).select("ingested_at")
        files = self.deliveries().where(
            col("source_file").startswith(FILE_PREFIXES[name])
        )
        return (
            files.groupBy("source_file")
            .agg(F.min("ingested_at").alias("ingested_at"))
            .select("ingested_at")
        )

    def supplier_snapshots(self, until: datetime) -> DataFrame:
        start = FIRST_SUPPLIER_SNAPSHOT
        scheduled_times = (
            start.replace(year, month)
            for year in range(start.year, until.year + 1)
            for month in range(1, 13, 2)
        )
        snapshot_times = [*(ts for ts in scheduled_times if ts < until), until]
        return supplier_log.get_suppliers_as_of(
            self.extract(SUPPLIER_CDC_TABLE), snapshot_times
        )

    def _live_extract(self, name: str) -> DataFrame:
        df = self.extract_as_is(name).withColumnsRenamed(
            dict(self.databases[name].columns)
        )
        if name == "support_tickets" and "document_json" not in df.columns:
            df = serialise_documents(df, "ticket_id")
        return cast_columns(
            df.withColumn("ingested_at", timestamp_ntz_literal(utc_now())),
            parse_schema(EXTRACT_SCHEMAS[name]),
        )

    def _path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"
