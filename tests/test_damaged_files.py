"""Check that randomly corrupted sample files are rejected exactly when Python's standard parsers reject them."""

import json
import random
from collections import Counter
from xml.etree import ElementTree

import pyarrow.parquet as pq

from comptoir.sources.invoices import XML_INVOICES
from comptoir.sources.web_events import WEB_EVENT_FILES
from tests.helpers import collect_multiset, deliveries


def generate_corrupted_copies(data_dir, prefix, suffix, count=600):
    """Yield (name, content) copies corrupted by truncation, a deleted or duplicated range, or an inserted byte."""
    rng = random.Random(prefix)
    rows = pq.read_table(f"{data_dir}/fichiers_recus.parquet").to_pylist()
    originals = [
        row["contenu"] for row in rows if row["source_file"].startswith(prefix)
    ]
    for i in range(count):
        content = rng.choice(originals)
        start = rng.choice(
            [rng.randrange(len(content)), len(content) - rng.randrange(15)]
        )
        end = start + rng.choice([1, 5, 200])
        head = content[:start]
        middle = content[start:end]
        tail = content[end:]
        extra_byte = bytes([rng.choice(b'<>&"]},x ')])
        corrupted_variants = [
            head,
            head + tail,
            head + middle * 2 + tail,
            head + extra_byte + middle + tail,
        ]
        yield f"{prefix}{i}{suffix}", rng.choice(corrupted_variants)


def test_xml_invoice_parsing_matches_element_tree(spark, small_extracts):
    files = list(generate_corrupted_copies(small_extracts, "factures_facturx_", ".xml"))
    expected = Counter()
    for name, content in files:
        try:
            invoices = ElementTree.fromstring(content).findall("Invoice")
        except ElementTree.ParseError:
            continue
        paths = "InvoiceNumber", "Seller/Name", "GrandTotalAmount"
        expected.update(
            (name, *(invoice.findtext(path) or None for path in paths))
            for invoice in invoices
        )

    invoices_df = XML_INVOICES.read(deliveries(spark, *files))

    actual = collect_multiset(
        invoices_df, "source_file", "numero_facture", "fournisseur_nom", "montant_ttc"
    )
    assert expected and (actual - expected, expected - actual) == ({}, {})


def test_web_event_parsing_matches_json_module(spark, small_extracts):
    files = list(generate_corrupted_copies(small_extracts, "evenements_web_", ".json"))
    expected = Counter()
    for name, content in files:
        try:
            events = json.loads(content.decode())
        except ValueError:
            continue
        if isinstance(events, list) and all(
            isinstance(event, dict) for event in events
        ):
            expected.update(
                (name, event.get("type"), (event.get("contexte") or {}).get("page"))
                for event in events
            )

    actual = collect_multiset(
        WEB_EVENT_FILES.read(deliveries(spark, *files)),
        "source_file",
        "type_evenement",
        "contexte_page",
    )
    assert expected and (actual - expected, expected - actual) == ({}, {})
