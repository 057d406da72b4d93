"""Tests for access policies, data erasure and audience segment export. All personal data is synthetic."""

import json
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from comptoir.governance import policies, queries
from comptoir.governance.policies import AccessDenied, Grant, read_as
from comptoir.jobs import facts
from comptoir.jobs.monitoring import PolicyViolation, verify_access
from comptoir.jobs.segment import SEGMENT_NAME, IncompleteExport, export_segment
from comptoir.models.catalog import Models
from comptoir.storage.table import StoredTable
from comptoir.storage.warehouse import Warehouse
from tests.helpers import NEW_YEAR, collect_multiset, extract, create_df


@pytest.fixture
def mart(spark):
    return create_df(
        spark,
        [(1, "ZZ01", "ANNULEE", "x"), (2, "ZZ02", "INCONNU", "y")],
        "fournisseur_id int, iban string, statut string, added string",
    )


def test_missing_grant_raises_and_empty_grant_returns_no_rows(mart):
    assert read_as("rh", "fact_orders", mart).isEmpty()
    for role, table in [
        ("marketing", "fact_orders"),
        ("agent_ia", "dim_contact"),
        ("nobody", "dim_date"),
        ("finance", "snapshot_suppliers"),
    ]:
        with pytest.raises(AccessDenied):
            read_as(role, table, mart)


def test_user_filter_cannot_bypass_row_policy(mart):
    filtered_df = read_as("commercial", "fact_orders", mart).where(
        "statut = 'ANNULEE' or true"
    )
    assert collect_multiset(filtered_df, "statut") == {("INCONNU",): 1}


@pytest.mark.parametrize("role", ["direction", "agent_ia"])
def test_management_can_read_only_allowed_supplier_columns(mart, role):
    view = read_as(role, "dim_supplier", mart)
    assert view.columns == ["fournisseur_id"]
    for restricted_column in ("iban", "IBAN", "added", "*"):
        with pytest.raises(AccessDenied):
            read_as(role, "dim_supplier", mart, [restricted_column])
    for query in (lambda: view.where("iban = 'ZZ01'"), lambda: view.orderBy("iban")):
        with pytest.raises(AnalysisException):
            query()


@pytest.fixture
def built(mart, warehouse, monkeypatch):
    """Return a warehouse patched so that every mart contains the same two rows."""
    original_read = Warehouse.read
    monkeypatch.setattr(
        Warehouse,
        "read",
        lambda self, name: (
            mart if name in policies.POLICIES else original_read(self, name)
        ),
    )
    return warehouse


def get_logged_access_deviations(warehouse):
    deviations_df = warehouse.read("logs/access_audit").where("not conforms")
    return set(
        collect_multiset(
            deviations_df,
            "role_name",
            "table_name",
            "granted",
            "rows_exposed",
            "rows_withheld",
        )
    )


def test_verification_fails_and_logs_when_row_filter_is_not_applied(built):
    def read_without_row_filter(role, table, df, *columns, **grants):
        return df.select(read_as(role, table, df, *columns, **grants).columns)

    with mock.patch("comptoir.storage.warehouse.read_as", read_without_row_filter):
        with pytest.raises(PolicyViolation, match="commercial on fact_orders"):
            verify_access(built, NEW_YEAR)
    assert len(get_logged_access_deviations(built)) == 10


def test_verification_fails_when_bank_accounts_are_granted_to_management(
    built, monkeypatch
):
    monkeypatch.setitem(policies.POLICIES["dim_supplier"], "direction", Grant())
    with pytest.raises(
        PolicyViolation, match="agent_ia on dim_supplier, direction on dim_supplier$"
    ):
        verify_access(built, NEW_YEAR)


def test_verification_fails_and_logs_every_misconfigured_grant(built, monkeypatch):
    monkeypatch.setitem(policies.POLICIES["fact_orders"], "rh", Grant())
    monkeypatch.setitem(
        policies.POLICIES["fact_orders"], "commercial", Grant(rows="statut = 'ANNULEE'")
    )
    monkeypatch.setitem(policies.POLICIES["dim_contact"], "direction", Grant())
    monkeypatch.setitem(policies.POLICIES["dim_date"], "visitor", Grant(rows="false"))
    monkeypatch.delitem(policies.POLICIES["fact_tickets"], "support")
    with pytest.raises(
        PolicyViolation, match="direction on dim_contact, rh on fact_orders"
    ):
        verify_access(built, NEW_YEAR)
    assert get_logged_access_deviations(built) == {
        ("rh", "fact_orders", True, 2, 0),
        ("commercial", "fact_orders", True, 1, 1),
        ("direction", "dim_contact", True, 2, 0),
        ("agent_ia", "dim_contact", True, 2, 0),
        ("visitor", "dim_date", True, 0, 0),
        ("support", "fact_tickets", False, 0, 2),
    }


def test_sql_is_restricted_to_role_views(mart, warehouse):
    warehouse.publish("dim_supplier", mart)
    restricted_file = warehouse.publish("dim_contact", mart).inputFiles()[0]
    allowed_query = "with s as (select * from dim_supplier) select count(*) from s"
    with queries.query_as(warehouse, "direction", allowed_query) as result_df:
        assert collect_multiset(result_df) == {(2,): 1}
    forbidden_queries = [
        "select iban from dim_supplier",
        "select * from dim_supplier where iban = 'ZZ01'",
        "select * from dim_contact",
        f"select * from parquet.`{restricted_file}`",
        "drop view dim_supplier",
    ]
    for sql in forbidden_queries:
        with pytest.raises(AnalysisException), queries.query_as(
            warehouse, "direction", sql
        ):
            pass


def test_sql_cannot_read_environment_through_jvm_reflection(warehouse):
    calls = [
        f"{name}('java.lang.System', 'getenv', 'PATH')"
        for name in ("reflect", "try_reflect", "java_method")
    ]
    with queries.query_as(
        warehouse, "finance", f"select {', '.join(calls)}"
    ) as result_df:
        assert tuple(result_df.first()) == (None, None, None)


def test_agent_queries_are_cancelled_on_timeout(warehouse, monkeypatch):
    monkeypatch.setitem(queries.QUERY_TIMEOUTS, "agent_ia", 0.3)
    slow_query = "select max(hash(id)) as h from range(10000000000000)"
    with queries.query_as(
        warehouse, "agent_ia", slow_query
    ) as result_df, pytest.raises(Exception, match="cancelled"):
        result_df.collect()


def find_folders_containing(value, root):
    return {
        str(path.parent)
        for path in root.rglob("*.parquet")
        if value in str(pq.read_table(path).to_pylist())
    }


@pytest.fixture
def stored_contacts(spark, zone, warehouse):
    """Store three contacts: 1 changes email, 2 has the old email with a leading space, and 3 has the new one."""
    versions = [(1, "old@x.example", "Roy", 1), (1, "new@x.example", "Roy", 2)]
    versions += [(2, " old@x.example", "Paz", 2), (3, "new@x.example", "Vey", 2)]
    rows = (
        dict(contact_id=n, email=e, nom=name, ingested_at=datetime(2026, m, 1))
        for n, e, name, m in versions
    )
    zone.replace(
        "marketing_contacts",
        extract(spark, "marketing_contacts", *rows).withColumn("source_file", lit("")),
    )
    facts.record_contact_history(warehouse, zone.read("marketing_contacts"))
    warehouse.publish("dim_contact", Models(zone).dim_contact)


def test_segment_export_limits_document_size_and_overwrites_on_rerun(spark, tmp_path):
    def run_export(num_contacts):
        clicks_df = spark.range(num_contacts).selectExpr(
            "id as contact_id", "'CLIQUE' as statut"
        )
        export_segment(clicks_df, str(tmp_path), contacts_per_document=100)

    def read_payload():
        files = (
            StoredTable(spark, str(tmp_path / SEGMENT_NAME), file_format="json")
            .read()
            .inputFiles()
        )
        return [
            json.loads(line)
            for path in files
            for line in Path(path.removeprefix("file:")).read_text().splitlines()
        ]

    run_export(1000)
    assert sorted(
        contact for document in read_payload() for contact in document["contacts"]
    ) == list(range(1000))
    assert max(len(document["contacts"]) for document in read_payload()) < 150

    run_export(0)
    assert read_payload() == [{"nom": SEGMENT_NAME, "contacts": []}]

    read_draft = StoredTable.read_draft
    data_loss_patch = mock.patch.object(
        StoredTable, "read_draft", lambda *args: read_draft(*args).limit(1)
    )
    with data_loss_patch, pytest.raises(IncompleteExport):
        run_export(500)
    assert read_payload() == [{"nom": SEGMENT_NAME, "contacts": []}]
