"""The raw zone: source data stored as received, as strings, with its origin and ingestion time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from comptoir.functions.times import timestamp_ntz_literal
from comptoir.operators.frames import collect_as_literal, union_all
from comptoir.sources.schemas import PROVENANCE_COLUMNS, RAW_COLUMNS, SUPPLIER_CDC_TABLE
from comptoir.sources.supplier_log import SUPPLIER_VALUE_COLUMNS
from comptoir.storage.landing import LandingTable
from comptoir.storage.schema import cast_columns, parse_schema
from comptoir.storage.table import StoredTable

# Raw tables that are loaded from the drop folder and have a file manifest.
FILE_TABLES = (
    "ventes_clients",
    "ventes_commandes",
    "ventes_remises",
    "finance_releve_bancaire",
    "finance_factures_recues",
    "marketing_evenements_web",
)

# Incremental loads filter on these columns, so they must stay numeric for predicate pushdown.
_CURSOR_COLUMNS = ("ecriture_id",)


@dataclass(frozen=True)
class RawZone:
    """The raw tables under one folder. Scalars are stored as strings and cast to their declared types on read."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> StoredTable:
        """Open a raw table that is loaded from an extract."""
        return StoredTable(
            self.spark, self.path(name), _build_schema_with_provenance(name)
        )

    def landing(self, name: str) -> LandingTable:
        """Open a raw table that is loaded from files."""
        return LandingTable(self.spark, self.path(name), _build_text_schema(name))

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def replace(self, name: str, extract_df: DataFrame) -> int:
        """Overwrite a table with a full extract and return the row count.

        An empty extract most likely indicates a source failure, so it leaves the table unchanged.
        """
        table = self.table(name)
        staged = table.write_draft(
            cast_columns(extract_df, _build_schema_with_provenance(name))
        )
        if staged.row_count:
            table.publish(staged, keep=[])
        return staged.row_count

    def refused_files(self) -> DataFrame:
        """Return every file rejected as malformed, with its rejection reason."""
        manifests = (
            self.landing(name).manifest().select(lit(name).alias("raw_table"), "*")
            for name in FILE_TABLES
        )
        return union_all(manifests).dropna(subset="refusal")

    def read(self, name: str) -> DataFrame:
        table = self.landing(name) if name in FILE_TABLES else self.table(name)
        return cast_columns(
            table.read(), parse_schema(f"{RAW_COLUMNS[name]}, {PROVENANCE_COLUMNS}")
        )

    def full_extracts(self, name: str) -> DataFrame:
        """Read a full extract. All rows of a multi-file extract get the ``ingested_at`` of its latest file."""
        df = self.read(name)
        completed_at = (
            collect_as_literal(df, F.max("ingested_at"))
            if name in FILE_TABLES
            else None
        )
        return (
            df if completed_at is None else df.withColumn("ingested_at", completed_at)
        )

    def load_times(self, name: str) -> DataFrame:
        return self.read(
            "finance_fournisseurs" if name == SUPPLIER_CDC_TABLE else name
        ).select("ingested_at")

    def supplier_snapshots(self, until: datetime) -> DataFrame:
        suppliers = self.read("finance_fournisseurs")
        return suppliers.select(
            "fournisseur_id",
            timestamp_ntz_literal(until).alias("observed_at"),
            *SUPPLIER_VALUE_COLUMNS,
        )


def _build_schema_with_provenance(name: str) -> StructType:
    return StructType([*_build_text_schema(name), *parse_schema(PROVENANCE_COLUMNS)])


def _build_text_schema(name: str) -> StructType:
    def to_storage_field(field: StructField) -> StructField:
        keeps_type = field.name in _CURSOR_COLUMNS or isinstance(
            field.dataType, ArrayType | StructType
        )
        return field if keeps_type else StructField(field.name, StringType())

    return StructType(list(map(to_storage_field, parse_schema(RAW_COLUMNS[name]))))
