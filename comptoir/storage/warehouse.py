"""The warehouse: marts, history tables, data quality results and job logs under one folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from comptoir.functions.times import timestamp_ntz_literal
from comptoir.governance.policies import POLICIES, Policies, read_as
from comptoir.storage.schema import parse_schema
from comptoir.storage.table import StoredTable

# Schema contracts for the fact tables that reports depend on. Writes with other column names or types are rejected.
DECLARED_SCHEMAS = {
    "fact_orders": (
        "row_id bigint, cmdnum string, clicod string, date_commande date, artcod string, qte_commandee int,"
        " prix_unitaire_eur decimal(18,2), montant_ht_eur decimal(18,2), remise_pct decimal(9,4),"
        " montant_net_eur decimal(18,2), statut string, client_connu boolean,"
        " source_file string, ingested_at timestamp_ntz"
    ),
    "fact_ledger_entries": (
        "ecriture_id bigint, fournisseur_id bigint, fournisseur_connu boolean, numero_facture string,"
        " date_ecriture date, montant_ht_eur decimal(18,2), taux_tva decimal(18,2), montant_ttc_eur decimal(18,2),"
        " compte_comptable string, statut_paiement string"
    ),
    "fact_sends": (
        "envoi_id bigint, contact_id bigint, contact_connu boolean, campagne_id bigint, campagne_nom string,"
        " date_envoi date, statut string"
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables under one folder, accessed by name."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> StoredTable:
        """Open a table, with its declared schema if it has one."""
        declared_schema = (
            parse_schema(DECLARED_SCHEMAS[name]) if name in DECLARED_SCHEMAS else None
        )
        return StoredTable(self.spark, self.path(name), declared_schema)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table without access policies. Intended for jobs; user access goes through :meth:`read_as`."""
        table = self.table(name)
        if not table.exists:
            raise FileNotFoundError(f"{name} has not been built in {self.folder}")
        return table.read()

    def read_as(
        self,
        role: str,
        name: str,
        columns: Sequence[str] | None = None,
        *,
        policies: Policies = POLICIES,
    ) -> DataFrame:
        """Read a mart with the role's access policies applied; raise ``AccessDenied`` if the role has no grant."""
        return read_as(role, name, self.read(name), columns, policies=policies)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return its stored rows."""
        table = self.table(name)
        table.replace(rows)
        return table.read()

    def log(self, name: str, rows: DataFrame, logged_at: datetime) -> DataFrame:
        """Append timestamped rows to a log table and return them as stored, without the ``logged_at`` column."""
        table = self.table(f"logs/{name}")
        previous_version = table.version
        table.append(rows.withColumn("logged_at", timestamp_ntz_literal(logged_at)))
        return table.read(after_version=previous_version).drop("logged_at")
