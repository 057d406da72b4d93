"""Tests for incremental loads of the supplier CDC log, the three fact tables and the SCD history tables."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from comptoir.functions.times import timestamp_ntz_literal
from comptoir.jobs import facts
from comptoir.sources.schemas import SUPPLIER_CDC_TABLE
from comptoir.storage.schema import SchemaMismatch
from comptoir.storage.table import StoredTable
from comptoir.storage.warehouse import DECLARED_SCHEMAS, Warehouse
from tests.helpers import (
    collect_multiset,
    collect_by_key,
    extract,
    create_df,
    fail_before_publish,
)


def create_supplier_log(spark, *changes):
    columns = "cdc_lsn", "cdc_seq", "cdc_operation", "fournisseur_id", "raison_sociale"
    return extract(
        spark,
        SUPPLIER_CDC_TABLE,
        *(
            dict(zip(columns, (f"{lsn:020x}", *rest), strict=True))
            for lsn, *rest in changes
        ),
    )


def test_order_load_replaces_re_exported_orders_and_is_idempotent(spark, warehouse):
    def create_orders_df(*rows):
        records = [
            {
                "row_id": n,
                "cmdnum": order_number,
                "ingested_at": datetime(2026, month, 1),
            }
            for n, order_number, month in rows
        ]
        return create_df(spark, records, DECLARED_SCHEMAS["fact_orders"])

    initial_rows = [(1, "A", 1), (2, "B", 2), (3, "B", 2)]
    facts.load_orders(warehouse, create_orders_df(*initial_rows))
    all_orders_df = create_orders_df(
        *initial_rows,
        (4, "tie with the cursor", 2),
        (5, "B", 3),
        (6, "C", 3),
        (7, "C", 4),
    )
    with fail_before_publish("fact_orders"):
        facts.load_orders(warehouse, all_orders_df)
    for _ in range(2):
        assert collect_by_key(
            facts.load_orders(warehouse, all_orders_df), "row_id", "cmdnum"
        ) == {1: "A", 5: "B", 6: "C", 7: "C"}
    assert warehouse.table("fact_orders").version == 2


def test_stored_ledger_entries_are_not_reprocessed(spark, warehouse):
    def load(entries, known_supplier_id):
        columns = "ecriture_id", "fournisseur_id", "numero_facture", "date_ecriture"
        raw_df = extract(
            spark,
            "finance_ecritures",
            *(dict(zip(columns, entry, strict=True)) for entry in entries),
        )
        stored_df = facts.load_ledger(
            warehouse,
            raw_df,
            create_df(spark, [(known_supplier_id,)], "fournisseur_id bigint"),
        )
        return collect_by_key(stored_df, "ecriture_id", "fournisseur_connu")

    initial_entries = [(10, 1, "A", date(2026, 1, 1)), (20, 2, "B", None)]
    assert load(initial_entries, known_supplier_id=1) == {10: True, 20: False}
    late_entry = (15, 2, "C", None)
    duplicates = [(30, 1, " A", date(2026, 1, 1)), (31, 2, "B", None)]
    new_entry = (
        40,
        2,
        "A",
        date(2026, 1, 1),
    )
    for _ in range(2):
        assert load(
            [*initial_entries, late_entry, *duplicates, new_entry], known_supplier_id=2
        ) == {10: True, 20: False, 40: True}


def test_schema_mismatch_blocks_load_until_full_refresh(spark, warehouse):
    StoredTable(spark, warehouse.path("fact_ledger_entries")).replace(
        spark.range(5).toDF("ecriture_id")
    )
    entries_df = extract(
        spark,
        "finance_ecritures",
        *({"ecriture_id": n, "numero_facture": f"F{n}"} for n in (2, 9)),
    )
    with pytest.raises(SchemaMismatch):
        facts.load_ledger(warehouse, entries_df, entries_df)
    assert warehouse.table("fact_ledger_entries").version == 1
    refreshed_df = facts.load_ledger(
        warehouse, entries_df, entries_df, full_refresh=True
    )
    assert collect_multiset(refreshed_df, "ecriture_id") == {(2,): 1, (9,): 1}


def test_only_initial_load_includes_late_and_undated_events(spark, warehouse):
    def load(*days):
        raw_df = extract(
            spark,
            "marketing_evenements_web",
            *({"horodatage": f"2026-01-{day}T00:00:00"} for day in days),
        )
        stored_df = facts.load_web_events(
            warehouse, raw_df, extract(spark, "marketing_contacts")
        )
        return sorted(
            row.horodatage.day if row.horodatage else 0 for row in stored_df.collect()
        )

    assert load("??") == [0]
    assert load("??", "10", "10") == [0, 10, 10]
    assert load("??", "09", "10") == [0, 10, 10]
    assert load("10", "11", "11") == [0, 10, 10, 11, 11]


def test_incremental_scd_history_matches_backfill(spark, warehouse, tmp_path):
    rng = random.Random(1)
    load_times = [datetime(2026, month, 1) for month in range(1, 6)]
    rows = [
        {
            "contact_id": contact_id,
            "ingested_at": ingested_at,
            "nom": rng.choice([None, None, "a", "A"]),
            "date_creation": ingested_at.date(),
        }
        for ingested_at in load_times
        for contact_id in range(40)
        if rng.random() < 0.7
    ]
    expected, current_versions = [], {}
    for row in rows:
        version = current_versions.get(row["contact_id"])
        if version is None or version[3] != row["nom"]:
            if version:
                version[2] = row["ingested_at"]
            current_versions[row["contact_id"]] = [
                row["contact_id"],
                row["ingested_at"],
                None,
                row["nom"],
                row["date_creation"],
            ]
            expected.append(current_versions[row["contact_id"]])
    extracts_df = extract(spark, "marketing_contacts", *rows)

    for ingested_at in load_times:
        batch_df = extracts_df.where(
            col("ingested_at") == timestamp_ntz_literal(ingested_at)
        )
        if ingested_at == load_times[2]:
            with fail_before_publish("snapshot_contacts"):
                facts.record_contact_history(warehouse, batch_df)
        facts.record_contact_history(warehouse, batch_df)
    incremental_df = facts.record_contact_history(warehouse, extracts_df)
    backfill_df = facts.record_contact_history(
        Warehouse(spark, str(tmp_path / "other")), extracts_df
    )

    assert warehouse.table("snapshot_contacts").version == len(load_times)
    assert collect_multiset(incremental_df) == collect_multiset(backfill_df)
    versions = collect_by_key(
        backfill_df,
        "scd_id",
        "contact_id",
        "valid_from",
        "valid_to",
        "nom",
        "date_creation",
    )
    assert sorted(versions.values()) == sorted(map(tuple, expected))
