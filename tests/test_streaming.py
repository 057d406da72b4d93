"""Tests for the streaming jobs with out-of-order input and injected failures. The malformed files are synthetic."""

import json
from datetime import datetime
from functools import partial

import pytest

from comptoir.sources.schemas import DROP_FOLDER, SUPPLIER_CDC_TABLE
from comptoir.streaming import (
    campaign_stats,
    invoices,
    stock_levels,
    suppliers,
    web_events,
)
from comptoir.streaming.feeds import read_feed
from tests.helpers import (
    collect_multiset,
    collect_by_key,
    deliveries,
    extract,
    fail_before_publish,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends optional rows to a source's inbox and runs a job on all available input."""

    def run_stream(job, source_name, df=None):
        inbox = str(tmp_path / "inbox")
        if df is not None:
            df.write.parquet(inbox, mode="append")
        job(read_feed(spark, source_name, inbox))

    return run_stream


def test_invoice_files_are_deduplicated_by_name(spark, feed, zone):
    run_stream = partial(feed, partial(invoices.watch_invoices, zone=zone), DROP_FOLDER)
    scanned_file = "factures_non_structurees_1.txt"
    malformed_file = "factures_facturx_1.xml"
    xml = "<Invoices><Invoice><InvoiceNumber>A</InvoiceNumber></Invoice></Invoices>"

    run_stream(
        deliveries(
            spark,
            (scanned_file, "FACTURE N. A"),
            (malformed_file, xml[:-1]),
            ("notes.txt", "FACTURE N. Z"),
        )
    )
    with fail_before_publish(invoices.TABLE):
        run_stream(
            deliveries(
                spark,
                (scanned_file, "FACTURE N. B"),
                (malformed_file, xml),
                ("factures_facturx_2.xml", xml),
            )
        )
    run_stream()

    assert collect_multiset(zone.read(invoices.TABLE), "numero_facture", "canal") == {
        ("A", "non_structure"): 1,
        ("A", "facturx"): 1,
    }
    assert collect_multiset(zone.refused_files(), "source_file") == {
        (malformed_file,): 1
    }


def test_account_stats_update_only_when_new_pull_is_complete(spark, feed, zone):
    run_stream = partial(
        feed, partial(campaign_stats.watch_campaign_stats, zone=zone), DROP_FOLDER
    )

    def make_page(name, has_next, campaign_id):
        return f"stats_{name}.json", json.dumps(
            {"a_page_suivante": has_next, "resultats": [{"campagne_id": campaign_id}]}
        )

    def read_stats():
        return collect_by_key(
            zone.read(campaign_stats.TABLE), "campagne_id", "account", "pull"
        )

    run_stream(
        deliveries(
            spark,
            make_page("a_02_1", False, 1),
            make_page("b_02_1", False, 2),
            make_page("a_03_2", False, 3),
        )
    )
    assert read_stats() == {1: ("a", "02"), 2: ("b", "02")}
    with fail_before_publish(campaign_stats.TABLE):
        run_stream(
            deliveries(
                spark,
                make_page("a_03_1", True, 4),
                make_page("a_03_2", False, 9),
                make_page("b_01_1", False, 9),
            )
        )
    run_stream()
    assert read_stats() == {2: ("b", "02"), 3: ("a", "03"), 4: ("a", "03")}


def test_late_cdc_event_does_not_overwrite_newer_or_restore_deleted_rows(
    spark, feed, warehouse
):
    run_stream = partial(
        feed,
        partial(suppliers.watch_suppliers, warehouse=warehouse),
        SUPPLIER_CDC_TABLE,
    )

    def make_changes(*rows):
        columns = "cdc_lsn", "cdc_seq", "cdc_operation", "fournisseur_id"
        return extract(
            spark,
            SUPPLIER_CDC_TABLE,
            *(dict(zip(columns, row, strict=True)) for row in rows),
        )

    run_stream(make_changes(("05", 1, 4, 1), ("05", 2, 1, 2), ("05", 3, 1, 3)))
    late_changes = make_changes(
        ("01", 1, 2, 1), ("05", 1, 4, 2), ("06", 1, 2, 3), ("07", 1, 3, 1)
    )
    with fail_before_publish(suppliers.TABLE):
        run_stream(late_changes)
    run_stream(late_changes)
    assert collect_by_key(
        suppliers.read_current_suppliers(warehouse), "fournisseur_id", "cdc_lsn"
    ) == {1: "05", 3: "06"}


def test_event_deduplication_keeps_only_first_occurrence_regardless_of_lateness(
    spark, feed, warehouse
):
    run_stream = partial(
        feed,
        partial(web_events.deduplicate_events, warehouse=warehouse),
        "marketing_evenements_web",
    )

    def make_events(*rows):
        records = (
            {
                "horodatage": event_time,
                "ingested_at": datetime(year, 1, 1),
                "source_file": str(year),
            }
            for event_time, year in rows
        )
        return extract(spark, "marketing_evenements_web", *records)

    noon = "2020-01-01T12:00:00"
    old_event_time = "1999-01-01T00:00:00"
    run_stream(
        make_events((noon, 2022), (noon, 2021), (None, 2021), ("unreadable", 2022))
    )
    late_events = make_events(
        (noon, 2030),
        (None, 2030),
        ("unreadable", 2030),
        (old_event_time, 2030),
        ("", 2030),
    )
    run_stream(late_events)
    run_stream(late_events)

    first_seen = collect_by_key(
        warehouse.read(web_events.TABLE), "horodatage", "first_ingested_at"
    )
    assert {
        event_time: ingested_at.year for event_time, ingested_at in first_seen.items()
    } == {
        noon: 2021,
        None: 2021,
        "unreadable": 2022,
        old_event_time: 2030,
        "": 2030,
    }


@pytest.mark.parametrize("stop_at", [stock_levels.MOVEMENTS, stock_levels.LEVELS])
def test_stock_scans_are_deduplicated_across_batches_and_failures(
    spark, feed, warehouse, stop_at
):
    run_stream = partial(
        feed, partial(stock_levels.watch_stock, warehouse=warehouse), "stock_mouvements"
    )

    def make_scans(*rows):
        columns = "mvtid", "artcod", "type_mvt", "quantite", "date_mvt"
        return extract(
            spark,
            "stock_mouvements",
            *(dict(zip(columns, row, strict=True)) for row in rows),
        )

    march = datetime(2026, 3, 29, 2, 30)
    january = datetime(2026, 1, 1)
    run_stream(
        make_scans(
            (1, "A", "ENTREE", 5, march),
            (2, "A", "ENTREE", 5, march),
            (3, "B", "sortie", 1, None),
            (4, None, "ENTREE", 1, march),
        )
    )
    with fail_before_publish(stop_at):
        run_stream(
            make_scans(
                (5, "A", "ENTREE", 5, march),
                (6, "A", "SORTIE", 7, january),
                (7, "B", "sortie", 1, None),
            )
        )
    run_stream()
    run_stream(make_scans((8, "A", "SORTIE", 7, january)))

    assert collect_multiset(stock_levels.read_current_levels(warehouse)) == {
        ("A", 2, -2, True, march): 1,
        ("B", 1, 0, False, None): 1,
    }


def test_levels_table_has_one_row_per_article_after_each_micro_batch(spark, warehouse):
    def make_scans(num_articles, quantity):
        rows = (
            {"mvtid": n, "artcod": str(n), "type_mvt": "ENTREE", "quantite": quantity}
            for n in range(num_articles)
        )
        return extract(spark, "stock_mouvements", *rows)

    stock_levels.apply_scans(make_scans(200, 0), warehouse)
    for quantity, expected_level in [
        (1, (2, 1)),
        (2, (3, 3)),
        (3, (4, 6)),
        (1, (4, 6)),
    ]:
        stock_levels.apply_scans(make_scans(1, quantity), warehouse)
        levels = collect_by_key(
            warehouse.read(stock_levels.LEVELS), "article_id", "nb_mouvements", "solde"
        )
        assert levels == {**{str(n): (1, 0) for n in range(200)}, "0": expected_level}
