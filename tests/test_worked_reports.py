"""Tests for reports and review lists, using small synthetic datasets and hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import functions as F

from comptoir.models import marketing
from comptoir.plans import finance as finance_plans
from comptoir.plans.landing import list_refused_files
from comptoir.quality.checks import count_mart_key_violations
from comptoir.quality.defects import compute_defect_rates
from comptoir.quality.flags import get_flagged_records
from comptoir.reports import finance
from comptoir.reports.marketing import aggregate_sessions
from comptoir.reports.sales import find_discount_conflicts
from comptoir.sources.delimited import DISCOUNT_SHEETS
from comptoir.sources.schemas import DROP_FOLDER, RAW_COLUMNS, SUPPLIER_CDC_TABLE
from tests.helpers import (
    collect_multiset,
    collect_by_key,
    deliveries,
    extract,
    create_df,
)


def test_scanned_invoices_without_siren_match_by_name_or_group_as_unknown_supplier(
    spark,
):
    scan_channel = "non_structure"
    invoices = [
        (1, "Brezac", "facturx", True, 100),
        (1, "Brezac", "facturx", False, 10),
        (None, "BREZAC s.a.", scan_channel, False, 20),
        (None, "Brezac SA", scan_channel, False, None),
        (None, "Twin", scan_channel, False, 40),
        (None, None, scan_channel, False, 80),
    ]
    ddl = "fournisseur_id long, fournisseur_nom string, canal string, rapprochee boolean, montant_ttc_eur int"
    suppliers = create_df(
        spark,
        [(1, "Brezac SA"), (2, "Twin"), (3, "TWIN")],
        "fournisseur_id long, raison_sociale string",
    )
    assert set(
        collect_multiset(
            finance.summarise_invoices_by_supplier(
                create_df(spark, invoices, ddl), suppliers
            )
        )
    ) == {
        (1, "Brezac SA", 4, 0.5, 3, 2, 30, 20),
        (None, None, 2, 1.0, 2, 2, 120, 120),
    }


def test_channel_report_totals_reconcile_with_match_kpis(spark, extracts):
    shared_columns = ["nb_factures", "montant_non_rapproche_eur"]
    sum_exprs = map(F.sum, [*shared_columns, "montant_non_rapproche_non_structure_eur"])
    kpis_by_channel = collect_by_key(
        finance_plans.invoice_match_kpis(spark, extracts), "canal", *shared_columns
    )
    expected = (
        *map(sum, zip(*kpis_by_channel.values(), strict=True)),
        kpis_by_channel["non_structure"][1],
    )
    assert (
        tuple(
            finance_plans.supplier_invoice_channels(spark, extracts)
            .agg(*sum_exprs)
            .first()
        )
        == expected
    )


def test_reverted_iban_change_is_reported_with_entries_posted_while_active(spark):
    changes = [
        ("00", 2, "ZZ-OLD", 1),
        ("01", 4, " ZZ-OLD ", 5),
        ("02", 3, "ZZ-OLD", 10),
        ("02", 4, "ZZ-NEW", 10),
    ]
    changes += [("03", 4, "ZZ-OLD", 13), ("02", 4, "ZZ-NEW", 20)]
    rows = (
        dict(
            cdc_lsn=lsn,
            cdc_seq=1,
            cdc_operation=op,
            fournisseur_id=1,
            iban=iban,
            ingested_at=datetime(2026, 3, day),
        )
        for lsn, op, iban, day in changes
    )
    ledger_rows = [(1, date(2026, 3, day), day) for day in (9, 11, 11, 13)] + [
        (2, date(2026, 3, 11), 500)
    ]
    entries = create_df(
        spark,
        ledger_rows,
        "fournisseur_id long, date_ecriture date, montant_ttc_eur int",
    )
    assert collect_multiset(
        finance.find_bank_account_changes(
            extract(spark, SUPPLIER_CDC_TABLE, *rows), entries
        )
    ) == {
        (1, datetime(2026, 3, 10), datetime(2026, 3, 13), "ZZ-OLD", "ZZ-NEW", 2, 22): 1,
        (1, datetime(2026, 3, 13), None, "ZZ-NEW", "ZZ-OLD", 1, 13): 1,
    }


def test_counts_null_and_duplicate_keys(spark):
    df = create_df(spark, [("a",), ("a",), ("a",), ("b",), (None,)], "k string")
    assert collect_multiset(count_mart_key_violations(lambda _: df, {"mart": "k"})) == {
        ("mart", "k", 5, 1, 2, False): 1
    }


def test_rejected_files_from_older_client_export_are_marked_superseded(spark, tmp_path):
    files = [
        ("CLIENTS_AS400_202605_1.txt", "short"),
        ("CLIENTS_AS400_202606_1.txt", "x" * 63 + "\n?"),
        ("factures_facturx_1.xml", "<Invoices>"),
        ("factures_facturx_2.xml", "<Invoices/>"),
        ("factures_facturx_2.xml", "<"),
    ]
    deliveries(spark, *files).write.parquet(f"{tmp_path}/{DROP_FOLDER}.parquet")
    assert collect_by_key(
        list_refused_files(spark, str(tmp_path)), "source_file", "refusal", "superseded"
    ) == {
        "CLIENTS_AS400_202605_1.txt": ("line 1 is 5 characters wide, not 63", True),
        "CLIENTS_AS400_202606_1.txt": ("line 2 is 1 characters wide, not 63", False),
        "factures_facturx_1.xml": ("not well-formed", False),
    }


def test_computes_defect_rates_for_ledger_entries(spark):
    entries = [
        {"montant_ttc": "1 234,56", "fournisseur_id": 1},
        {"montant_ttc": "12,3,4"},
        {"montant_ttc": "5.00"},
    ]
    raw_zone = SimpleNamespace(
        read=lambda name: create_df(
            spark, entries * (name == "finance_ecritures"), RAW_COLUMNS[name]
        )
    )
    assert collect_by_key(
        compute_defect_rates(raw_zone).where("nb_rows = 3"),
        "defect",
        "nb_affected",
        "pct_affected",
    ) == {
        "decimal comma": (2, Decimal("66.67")),
        "no usable amount": (1, Decimal("33.33")),
        "no supplier": (2, Decimal("66.67")),
    }


def test_flagged_records_include_record_id_flag_and_value(spark):
    models = {
        "stage_clients": "(1L, 'Twin', true), (2L, 'Alone', false) t(row_id, clinom, est_doublon_probable)",
        "dim_supplier": "(3L, null, null), (4L, '111111111', true) t(fournisseur_id, siren_normalise, siren_valide)",
        "fact_ledger_entries": "(5L, 99, false), (6L, 4, true) t(ecriture_id, fournisseur_id, fournisseur_connu)",
        "dim_contact": "(7L, 'a@x.example', true) t(contact_id, email_normalise, contact_doublon_probable)",
    }
    flagged_df = get_flagged_records(lambda name: spark.sql(f"values {models[name]}"))
    assert collect_by_key(flagged_df, "record_id", "flag_id", "valeur") == {
        1: ("Ventes.est_doublon_probable", "Twin"),
        3: ("Finance.siren_valide", None),
        5: ("Finance.fournisseur_connu", "99"),
        7: ("Marketing.contact_doublon_probable", "a@x.example"),
    }


def test_discount_conflicts_include_only_rates_changed_in_newer_sheet(spark):
    header = "Remises\nClient;Remise (%);Commentaire;Valable jusqu'au\n"
    older = "remises_ventes_v3.csv"
    newer = "remises_ventes_v4.csv"
    rates = {
        newer: "Same;5.0;;\nRaised;8;;\nNew;1;;\n",
        older: "Same;5;;\nRaised;5;;\n",
    }
    sheets = deliveries(
        spark, *((name, header + lines) for name, lines in rates.items())
    )
    assert collect_multiset(find_discount_conflicts(DISCOUNT_SHEETS.read(sheets))) == {
        ("Raised", 8, newer, 5, older, 3): 1
    }


def test_session_starts_at_first_event_with_valid_timestamp(spark):
    events = [
        (1, None, "pageview", "2026-01-01T10:00:00", "Emial", "/home"),
        (1, 7, "form_submit", "2026-01-01T10:05:00", None, "/form"),
        (1, 7, "pageview", "unreadable", None, "/about"),
        (None, 8, "pageview", "2026-01-01T09:00:00", None, "/lost"),
    ]
    columns = (
        "session_id",
        "contact_id",
        "type_evenement",
        "horodatage",
        "contexte_utm_source",
        "contexte_page",
    )
    raw_df = extract(
        spark,
        "marketing_evenements_web",
        *(dict(zip(columns, event, strict=True)) for event in events),
    )
    session_bounds = datetime(2026, 1, 1, 10), datetime(2026, 1, 1, 10, 5)
    assert collect_multiset(aggregate_sessions(marketing.clean_web_events(raw_df))) == {
        (1, 7, *session_bounds, 3, "/home", "email", True): 1
    }
