"""Tests for the file readers on edge cases and malformed files. All data is synthetic."""

import csv
import io
import json
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal
from unittest import mock

import pytest

from comptoir.sources import supplier_log
from comptoir.sources.campaign_stats import STAT_PAGES, get_current_statistics
from comptoir.sources.databases import DatabaseTable, load_databases
from comptoir.sources.delimited import BANK_STATEMENTS, DISCOUNT_SHEETS
from comptoir.sources.documents import serialise_documents, with_parsed_json
from comptoir.sources.fixed_width import CLIENT_FILES, ORDER_FILES, inspect_files
from comptoir.sources.invoices import ALL_INVOICES, TEXT_INVOICES, XML_INVOICES
from comptoir.sources.schemas import DROP_FOLDER, SUPPLIER_CDC_TABLE
from comptoir.sources.systems import SourceSystems
from comptoir.sources.web_events import WEB_EVENT_FILES
from comptoir.streaming import invoices
from comptoir.streaming.feeds import read_feed
from tests.helpers import (
    NEW_YEAR,
    collect_multiset,
    collect_by_key,
    deliveries,
    extract,
    create_df,
)


def get_rejection_reasons(file_format, files):
    receipts = file_format.read(files, receipts=True).where("is_receipt")
    return {
        name: reason
        for name, reason in collect_by_key(receipts, "source_file", "refusal").items()
        if reason
    }


def test_fixed_width_fields_are_split_trimmed_and_decoded(spark):
    line = f"{'cl01':8}{' Sœurs d’Ouest €\t':30}{'':20}00123"
    files = deliveries(
        spark,
        ("CLIENTS_AS400_202601_1.txt", f"{line}\r\n{line}\n{line}".encode("cp1252")),
    )
    assert collect_multiset(CLIENT_FILES.read(files), *CLIENT_FILES.widths) == {
        ("cl01", "Sœurs d’Ouest €", "", "00123"): 3
    }


def test_invalid_fixed_width_file_is_rejected_and_first_bad_line_is_reported(spark):
    valid_line = "x" * 65
    contents = {
        "good": f"{valid_line}\r\n{valid_line}\r\n",
        "empty": "",
        "blank": "\n",
        "gap": f"{valid_line}\n\n{valid_line}x\n",
        "extra_end": f"{valid_line}\r\n\r\n",
        "lone_cr": f"{valid_line}\r",
    }
    files = deliveries(
        spark,
        *((f"CMDES_AS400_{name}.txt", content) for name, content in contents.items()),
    )

    report = collect_by_key(
        inspect_files(files, [CLIENT_FILES, ORDER_FILES]),
        "source_file",
        "nb_lines",
        "nb_bad",
        "first_bad_line",
        "first_bad_width",
    )

    assert [report[f"CMDES_AS400_{name}.txt"] for name in contents] == [
        (2, 0, None, None),
        (0, 0, None, None),
        (1, 1, 1, 0),
        (3, 2, 2, 0),
        (2, 1, 2, 0),
        (1, 1, 1, 66),
    ]
    assert collect_multiset(ORDER_FILES.read(files), "source_file") == {
        ("CMDES_AS400_good.txt",): 2
    }
    assert (
        get_rejection_reasons(ORDER_FILES, files)["CMDES_AS400_gap.txt"]
        == "line 2 is 0 characters wide, not 65"
    )


def test_files_are_deduplicated_by_name_keeping_earliest_even_if_malformed(spark):
    files = deliveries(
        spark,
        ("CMDES_AS400_1.txt", "a" * 65),
        ("CMDES_AS400_2.txt", "short"),
        ("CMDES_AS400_1.txt", "b" * 65),
        ("CMDES_AS400_2.txt", "c" * 65),
        ("CMDESxAS400_3.txt", "d" * 65),
        ("CMDES_AS400_4.txt.bak", "e" * 65),
    )
    assert collect_multiset(
        ORDER_FILES.read(files.union(files)), "stcmd", "ingested_at"
    ) == {("aaaaaa", NEW_YEAR): 1}


def test_sheets_round_trip_arbitrary_cell_values(spark):
    rng = random.Random(1)
    grid = [
        ["".join(rng.choices('ab é;"\n=', k=rng.randrange(4))) for _ in range(4)]
        for _ in range(300)
    ]
    grid += [[""] * 4, ['x"' * 50_000, "", "", ""]]
    buffer = io.StringIO()
    header = [
        ["Title; with a separator"],
        ["Client", "Remise (%)", "Commentaire", "Valable jusqu'au"],
    ]
    csv.writer(buffer, delimiter=";").writerows(header + grid)

    df = DISCOUNT_SHEETS.read(
        deliveries(spark, ("remises_ventes_v3.csv", buffer.getvalue()))
    )

    expected = {
        row_no: tuple(cell or None for cell in row)
        for row_no, row in enumerate(grid, start=3)
        if any(row)
    }
    assert collect_by_key(df, "row_no", *DISCOUNT_SHEETS.columns) == expected


def test_sheet_columns_are_resolved_by_header(spark):
    sheet = 'Title\nNote;REMISE %;Client\nx;5;A\n\n"";;\ny\nz;7;B "bis";surplus'
    df = DISCOUNT_SHEETS.read(
        deliveries(
            spark, ("remises_ventes_v4.csv", sheet), ("remises_ventes_empty.csv", "")
        )
    )
    assert collect_by_key(df, "row_no", "client", "remise", "commentaire") == {
        3: ("A", "5", None),
        6: (None, None, None),
        7: ('B "bis"', "7", None),
    }


def test_bank_statements_preserve_raw_values_of_non_empty_lines(spark):
    statement = "Date operation;Libelle;Montant;Devise\r\n"
    statement += '01/02/2026;"VIR A;""Œ""";-1 000,5; €\r\n\r\n;;;\r\n02/02/2026\r\n'
    df = BANK_STATEMENTS.read(
        deliveries(spark, ("releve_bancaire_1.csv", statement.encode("cp1252")))
    )
    assert collect_multiset(df, *BANK_STATEMENTS.columns) == Counter(
        [
            ("01/02/2026", 'VIR A;"Œ"', "-1 000,5", " €"),
            (None, None, None, None),
            ("02/02/2026", None, None, None),
        ]
    )


def test_bank_statement_requires_valid_header(spark):
    header = "Date opération;Libellé;Montant;Devise\n"
    line = "01/02/2026;VIR A;-1;EUR\n"
    contents = {"accents": header + line, "shifted": "\n" + header + line, "empty": ""}
    files = deliveries(
        spark,
        *(
            (f"releve_bancaire_{name}.csv", text.encode("cp1252"))
            for name, text in contents.items()
        ),
    )
    assert collect_multiset(BANK_STATEMENTS.read(files), *BANK_STATEMENTS.columns) == {
        ("01/02/2026", "VIR A", "-1", "EUR"): 1
    }
    assert get_rejection_reasons(BANK_STATEMENTS, files).keys() == {
        "releve_bancaire_shifted.csv"
    }


INVOICE = (
    "<Invoice><InvoiceNumber> 007</InvoiceNumber><Buyer><Name>Us</Name><SIREN>1</SIREN></Buyer>"
    "<Seller><Name>A &amp; B&#233;<![CDATA[<c>]]></Name><SIREN/></Seller>"
    '<GrandTotalAmount currency="EUR">010.50</GrandTotalAmount></Invoice>'
)


def test_xml_invoices_preserve_field_text_and_ignore_other_nodes(spark):
    root = f'<Lot n="1">{INVOICE}{INVOICE}<Invoice/><Old>{INVOICE}</Old></Lot>'
    document = f'<?xml version="1.0"?>\n<!-- a -->{root}\n<!-- b -->'
    df = XML_INVOICES.read(
        deliveries(spark, ("factures_facturx_1.xml", "\ufeff" + document))
    )
    columns = (
        "numero_facture",
        "fournisseur_nom",
        "fournisseur_siren",
        "montant_ht",
        "montant_ttc",
        "canal",
    )
    assert collect_multiset(df, *columns) == {
        (" 007", "A & Bé<c>", None, None, "010.50", "facturx"): 2,
        (None, None, None, None, None, "facturx"): 1,
    }


def test_repeated_xml_element_uses_first_occurrence(spark):
    repeated = INVOICE.replace(
        "</Invoice>", "<InvoiceNumber>2</InvoiceNumber><Seller/></Invoice>"
    )
    df = XML_INVOICES.read(
        deliveries(
            spark, ("factures_facturx_1.xml", f"<Invoices>{repeated}</Invoices>")
        )
    )
    assert collect_multiset(df, "numero_facture", "fournisseur_nom") == {
        (" 007", "A & Bé<c>"): 1
    }


def test_well_formed_xml_is_loaded_and_malformed_variants_are_rejected(
    spark, zone, tmp_path
):
    def make_document(prolog="", extra="", name="Bé", root="Invoices"):
        return f"{prolog}<{root}>{extra}<Invoice><Seller><Name>{name}</Name></Seller></Invoice></{root}>"

    def make_encoding_case(encoding):
        return make_document(f"<?xml version='1.0' encoding='{encoding}'?>\n"), encoding

    entities = '<!DOCTYPE Invoices [<!-- it\'s ] --><!ENTITY e "&#233;"><!ENTITY name "B&e;">]>'
    utf8_documents = [
        make_document("<!DOCTYPE Invoices>"),
        make_document('<?xml version="1.0"?><!DOCTYPE Invoices SYSTEM "absent>.dtd">'),
        make_document(entities, "<![CDATA[&name;]]>", name="&name;"),
        make_document(extra="<Invoices>old</Invoices>"),
        make_document(extra="<!-- </Invoices> -->"),
        make_document(extra="<Note><![CDATA[</Invoices>]]></Note>"),
        make_document(root="Invoice"),
    ]
    cases = [(text, "utf-8") for text in utf8_documents] + list(
        map(make_encoding_case, ["ISO-8859-1", "cp1252", "UTF-16", "UTF-16BE"])
    )
    files = {}
    for index, (text, encoding) in enumerate(cases):
        variants = [
            text,
            text[:-2],
            f"{text}junk",
            f"{text}<More/>",
            f"{text}</Invoices>",
            f"{text}<!-- open",
        ]
        files |= {
            f"factures_facturx_{index}_{n}.xml": variant.encode(encoding)
            for n, variant in enumerate(variants)
        }
        files[f"factures_facturx_{index}_odd.xml"] = text.encode(encoding)[:-1]
    entity_bomb = "".join(
        f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(12)
    )
    files["factures_facturx_bomb.xml"] = make_document(
        f'<!DOCTYPE Invoices [<!ENTITY e0 "a">{entity_bomb}]>', name="&e12;"
    )
    (external_file := tmp_path / "outside.txt").write_text("not for invoices")
    xxe_doctype = f'<!DOCTYPE Invoices [<!ENTITY e SYSTEM "{external_file.as_uri()}">]>'
    files["factures_facturx_external.xml"] = make_document(xxe_doctype, name="&e;")
    expected = {f"factures_facturx_{index}_0.xml": "Bé" for index in range(len(cases))}

    files_df = deliveries(spark, *files.items())
    files_df.write.parquet(inbox := str(tmp_path / "inbox"))
    invoices.watch_invoices(read_feed(spark, DROP_FOLDER, inbox), zone)

    for df in (XML_INVOICES.read(files_df), zone.read(invoices.TABLE)):
        assert collect_by_key(df, "source_file", "fournisseur_nom") == expected


def test_malformed_xml_yields_no_invoices(spark):
    valid_xml = f"<Invoices>{INVOICE}</Invoices>"
    malformed = [
        valid_xml[:-3],
        valid_xml[:-11],
        valid_xml + "x",
        valid_xml + valid_xml,
        valid_xml.replace("&amp;", "&"),
        "",
        b"<a>\xff</a>",
    ]
    files = deliveries(
        spark,
        *(
            (f"factures_facturx_{index}.xml", content)
            for index, content in enumerate(malformed)
        ),
        ("factures_facturx_none.xml", "<Invoices/>\n"),
        ("factures_facturx_long.xml", f"<Invoices>{INVOICE * 8000}</Invoices>"),
    )
    assert collect_multiset(ALL_INVOICES.read(files), "source_file") == {
        ("factures_facturx_long.xml",): 8000
    }
    assert get_rejection_reasons(ALL_INVOICES, files).keys() == {
        f"factures_facturx_{index}.xml" for index in range(len(malformed))
    }


def test_parseable_fields_are_extracted_from_scanned_invoices(spark):
    blocks = [
        "FACTURE N. F1\nFournisseur: Bœuf SA \nSIREN: 123 456\nDate: 2026-01-02\nMontant TTC: 12,50 EUR",
        "FACTURE N.F2\nMontant TTC: 12.3?,XX EUR\nMontant TTC: 1.00 EUR\n---\nfournisseur: b",
        " \n\t",
        "smudge",
    ]
    df = TEXT_INVOICES.read(
        deliveries(
            spark, ("factures_non_structurees_1.txt", "\n\n---\n\n".join(blocks))
        )
    )
    assert collect_multiset(df.drop("canal", "source_file", "ingested_at")) == Counter(
        [
            ("F1", "2026-01-02", "Bœuf SA ", "123", None, None, "12,50"),
            ("F2", *[None] * 6),
            (None,) * 7,
        ]
    )


def test_web_events_are_flattened(spark):
    events = [
        {
            "session_id": 2**60,
            "type": "pageview",
            "extra": [1],
            "contexte": {"page": "", "utm_source": " É", "x": {}},
        },
        {"contact_id": 7, "contexte": None},
        {"contexte": "none", "contact_id": 8},
        {},
    ]
    df = WEB_EVENT_FILES.read(
        deliveries(spark, ("evenements_web_1.json", json.dumps(events, indent=2)))
    )
    assert collect_multiset(
        df,
        "session_id",
        "contact_id",
        "type_evenement",
        "contexte_utm_source",
        "contexte_page",
    ) == Counter(
        [
            (2**60, None, "pageview", " É", ""),
            (None, 7, None, None, None),
            (None, 8, None, None, None),
            (None,) * 5,
        ]
    )


def test_web_event_file_must_be_single_json_array_of_objects(spark):
    contents = [
        '[{"type":"a"},{"ty',
        '{"type":"a"}',
        "[{}] [{}]",
        "[{},1]",
        "[{},null]",
        "[{},[]]",
        "[{'a':1}]",
        "",
        "null",
    ]
    contents += [
        b'[{"type":"\xe9"}]',
        '[{}],"value":[]',
        '[{"contexte": {"page": "/\n}}]',
    ]
    files = deliveries(
        spark,
        *(
            (f"evenements_web_{index}.json", content)
            for index, content in enumerate(contents)
        ),
        ("evenements_web_none.json", "[]"),
    )
    assert WEB_EVENT_FILES.read(files).isEmpty()
    assert get_rejection_reasons(WEB_EVENT_FILES, files).keys() == {
        f"evenements_web_{index}.json" for index in range(len(contents))
    }


def make_page_json(has_next, *campaign_ids):
    results = [
        {"campagne_id": campaign_id, "taux_clic": 0.0941}
        for campaign_id in campaign_ids
    ]
    return json.dumps({"a_page_suivante": has_next, "resultats": results})


def test_statistics_use_latest_complete_pull_per_account(spark):
    older = [
        (f"stats_{account}_01_1.json", make_page_json(False, 1))
        for account in ("gap", "cut", "open", "empty", "new_one")
    ]
    newer = [
        ("stats_gap_02_1.json", make_page_json(True, 2)),
        ("stats_gap_02_3.json", make_page_json(False, 3)),
        ("stats_cut_02_1.json", make_page_json(True, 2)),
        ("stats_cut_02_2.json", make_page_json(False, 3)[:-1]),
        ("stats_cut_02_2.json", make_page_json(False, 3)),
        ("stats_open_02_1.json", make_page_json(True, 2)),
        ("stats_empty_02_1.json", make_page_json(False)),
        ("stats_empty_02_2.json", make_page_json(False, 2)),
        ("stats_new_one_02_1.json", make_page_json(True, 2, 2)),
        ("stats_new_one_02_2.json", make_page_json("true", 3)),
        ("stats_new_one_02_3.json", "not JSON"),
        ("stats_new_one_02_4.json", make_page_json(False, 4)),
        *(
            (f"stats_long_02_{page_no}.json", make_page_json(page_no < 11, 5))
            for page_no in range(1, 12)
        ),
    ]
    statistics = get_current_statistics(
        STAT_PAGES.read(deliveries(spark, *newer, *older))
    )
    assert collect_multiset(statistics, "account", "pull", "campagne_id") == {
        **{(account, "01", 1): 1 for account in ("gap", "cut", "open", "empty")},
        ("new_one", "02", 2): 2,
        ("new_one", "02", 3): 1,
        ("long", "02", 5): 11,
    }
    assert set(collect_multiset(statistics, "taux_clic", "envoyes")) == {
        (Decimal("0.0941"), None)
    }


def test_page_with_duplicate_json_key_is_valid(spark):
    text = '{"page": 1, "page": 1, "a_page_suivante": false, "resultats": [{"campagne_id": 1, "campagne_id": 2}]}'
    statistics = get_current_statistics(
        STAT_PAGES.read(deliveries(spark, ("stats_a_1_1.json", text)))
    )
    assert collect_multiset(statistics, "campagne_id") == {(2,): 1}


def test_json_injection_cannot_escape_parsing_wrapper(spark):
    suffixes = [
        "",
        '],"x":[1',
        '],"values":[{"a":2}',
        '],"closed":true}',
        ']},"parts":{"x":[1',
        "]}}",
        ",{}",
        " x",
    ]
    df = create_df(spark, [('{"a":1}' + suffix,) for suffix in suffixes], "text string")
    parsed_df = with_parsed_json(df, "value", df.text, "struct<a int>").where(
        "value is not null"
    )
    assert collect_multiset(parsed_df, "text", "value.a") == {('{"a":1}', 1): 1}


def test_pull_completeness_matches_sequential_pagination(spark):
    rng = random.Random(2)
    files, expected = [], Counter()
    for account in range(150):
        latest_results = []
        for pull in ("1", "2"):
            page_numbers = [page_no for page_no in range(1, 6) if rng.random() < 0.7]
            pages = {
                page_no: (rng.random() < 0.7, [page_no] * rng.randrange(2))
                for page_no in page_numbers
            }
            files += [
                (f"stats_{account}_{pull}_{n}.json", make_page_json(has_next, *ids))
                for n, (has_next, ids) in pages.items()
            ]
            page_no, results = 1, []
            while page_no in pages:
                results += [
                    (str(account), pull, campaign_id)
                    for campaign_id in pages[page_no][1]
                ]
                if not pages[page_no][0]:
                    latest_results = results or latest_results
                    break
                page_no += 1
        expected.update(latest_results)
    statistics = get_current_statistics(STAT_PAGES.read(deliveries(spark, *files)))
    assert (
        expected
        and collect_multiset(statistics, "account", "pull", "campagne_id") == expected
    )


def test_cdc_scan_from_returned_lsn_is_empty(spark):
    changes = [
        ("01", 2),
        ("02", 3),
        ("02", 4),
        ("02", 4),
        ("03", 1),
        ("04", 3),
        ("05", 9),
    ]
    rows = (
        {"cdc_lsn": lsn, "cdc_seq": 1, "cdc_operation": op, "fournisseur_id": 1}
        for lsn, op in changes
    )
    cdc_log = extract(spark, SUPPLIER_CDC_TABLE, *rows)
    changes_df = supplier_log.scan_changes(cdc_log, "01")
    assert collect_multiset(changes_df, "cdc_lsn", "cdc_operation", "next_lsn") == {
        ("02", "update_after", "03"): 1,
        ("03", "delete", "03"): 1,
    }
    assert supplier_log.scan_changes(cdc_log, "03").isEmpty()


def test_documents_round_trip_through_json(spark):
    opened = datetime(2026, 3, 29, 2, 30, 0, 123456)
    rows = [(1, 'a "b" é', 3, {"opened": opened}), (2, None, None, {"opened": None})]
    documents = create_df(
        spark,
        rows,
        "id int, label string, score int, dates struct<opened timestamp_ntz>",
    )
    json_by_id = collect_by_key(
        serialise_documents(documents, "id"), "id", "document_json"
    )
    assert {key: json.loads(text) for key, text in json_by_id.items()} == {
        "1": {"label": 'a "b" é', "score": 3, "dates": {"opened": opened.isoformat()}},
        "2": {"dates": {}},
    }


@pytest.mark.parametrize("bounds", [(5, 900), (5, 5), (None, None)])
def test_jdbc_read_is_partitioned_by_split_column(monkeypatch, bounds):
    # The URL and password are fake and the session is mocked, so no database is accessed.
    monkeypatch.setenv("LEDGER_PASSWORD", "made-up")
    session = mock.Mock()
    session.read.load.return_value.first.return_value = bounds
    options = {"url": "jdbc:sqlserver://ledger.example", "dbtable": "dbo.entries"}

    DatabaseTable(
        options, password_variable="LEDGER_PASSWORD", split_column="id", connections=4
    ).read(session)

    bounds_options, scan_options = (
        call.kwargs for call in session.read.load.call_args_list
    )
    assert (
        bounds_options["dbtable"]
        == "(select min(id) as low_end, max(id) as high_end from dbo.entries) bounds"
    )
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": "5",
        "upperBound": "900",
        "numPartitions": "4",
    }
    expected = {
        "format": "jdbc",
        **options,
        "password": "made-up",
        "fetchsize": "10000",
        "preferTimestampNTZ": "true",
    }
    assert scan_options == (
        expected | partition_options if bounds == (5, 900) else expected
    )


def test_configured_connector_overrides_extract(spark, tmp_path):
    (tmp_path / "articles.csv").write_text(
        "ARTCOD,LIBELLE,EMPLACEMENT,SEUIL,QUANTITE_STOCK\nA1,Vis,B2,5,-3\n"
    )
    table_config = {
        "connector": "csv",
        "options": {"path": str(tmp_path / "articles.csv"), "header": "true"},
        "columns": {"SEUIL": "seuil_reappro"},
    }
    (tmp_path / "databases.json").write_text(
        json.dumps({"stock_articles": table_config})
    )
    sources = SourceSystems(
        spark, str(tmp_path), databases=load_databases(str(tmp_path / "databases.json"))
    )

    assert sources.extract_as_is("stock_articles").columns[3] == "SEUIL"
    assert collect_multiset(sources.read("stock_articles").drop("ingested_at")) == {
        ("A1", "Vis", "B2", 5, -3, "firebird:articles"): 1
    }


def test_document_collection_is_ingested_as_json_strings(spark, tmp_path):
    (tmp_path / "tickets.json").write_text(
        '{"_id": 1, "statut": "ouvert", "messages": [{"texte": "a"}]}\n{"_id": 2}\n'
    )
    collection = DatabaseTable(
        {"path": str(tmp_path / "tickets.json")}, "json", columns={"_id": "ticket_id"}
    )
    tickets = SourceSystems(
        spark, str(tmp_path), databases={"support_tickets": collection}
    ).read("support_tickets")
    assert {
        key: json.loads(text)
        for key, text in collect_by_key(tickets, "ticket_id", "document_json").items()
    } == {
        "1": {"statut": "ouvert", "messages": [{"texte": "a"}]},
        "2": {},
    }
