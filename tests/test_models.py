"""Business rule edge cases not covered by the sample extracts. All people and companies are fictional."""

import json
from datetime import date
from decimal import Decimal

from comptoir.models import cross_domain, finance, marketing, sales, support
from comptoir.reports import cross_domain as cross_domain_reports
from comptoir.reports import marketing as marketing_reports
from comptoir.reports import sales as sales_reports
from comptoir.sources.delimited import DISCOUNT_SHEETS
from tests.helpers import (
    collect_multiset,
    collect_by_key,
    deliveries,
    extract,
    create_df,
)


def clients(spark, *rows):
    records = (
        dict(zip(("row_id", "clicod", "clinom", "clivil"), row, strict=False))
        for row in rows
    )
    return sales.clean_clients(extract(spark, "ventes_clients", *records))


def orders(spark, *rows):
    return sales.clean_orders(
        extract(
            spark,
            "ventes_commandes",
            *({"row_id": row_id, **row} for row_id, row in enumerate(rows)),
        )
    )


def build_discounts(spark, **sheets):
    files = (
        (f"remises_ventes_{name}.csv", f"Title\nClient;Remise (%)\n{lines}")
        for name, lines in sheets.items()
    )
    return sales.deduplicate_discounts(DISCOUNT_SHEETS.read(deliveries(spark, *files)))


def sends(spark, *rows):
    return marketing.clean_sends(
        extract(
            spark,
            "marketing_envois",
            *({"envoi_id": send_id, **row} for send_id, row in enumerate(rows)),
        )
    )


def test_v4_discount_sheet_takes_precedence_even_if_older_or_invalid(spark):
    discounts_df = build_discounts(
        spark, v4="A;=B9\nB;1\n B ;14.\nD;123456\n;3", v3="A;5\nB;6\nC;7,5\nE;1e1\nF;"
    )
    assert collect_by_key(
        discounts_df, "client_nom_saisi", "remise_valide", "remise_pct"
    ) == {
        "A": (False, None),
        "B": (True, 14),
        "C": (False, None),
        "D": (True, None),
        "E": (False, None),
        "F": (None, None),
        None: (True, 3),
    }


def test_client_dimension_reports_low_match_scores_but_only_discounts_high_ones(spark):
    clients_df = clients(
        spark,
        (1, "a", "Dubois & Fils"),
        (2, "b", "Dupont"),
        (3, "c", "Xyz"),
        (4, "d", "é"),
        (5, "e", None),
    )
    discounts_df = build_discounts(
        spark, v4="dubois-fils;5\nDUBOIS FILS;7\nDupont;n/a\nè;9"
    )

    dim_client_df = sales.build_client_dimension(clients_df, discounts_df)

    assert collect_by_key(
        dim_client_df,
        "row_id",
        "remise_pct",
        "remise_source_nom",
        "remise_score_confiance",
    ) == {
        1: (7, "DUBOIS FILS", 1.0),
        2: (None, None, 2 / 16),
        3: (None, None, 0.0),
        4: (None, None, 0.0),
        5: (None, None, None),
    }
    assert collect_multiset(
        sales.client_rates(clients_df, discounts_df)
    ) == collect_multiset(dim_client_df, "row_id", "clicod", "remise_pct")
    no_candidates_df = sales.build_client_dimension(
        clients_df, build_discounts(spark, v4="Dupont;n/a")
    )
    assert collect_multiset(no_candidates_df, "remise_score_confiance") == {(None,): 5}


def test_duplicate_client_code_uses_first_row_without_join_fan_out(spark):
    rows = [
        (2, "A", Decimal(50)),
        (1, "A", None),
        (3, "B", Decimal("12.5")),
        (4, None, Decimal(9)),
    ]
    rates_df = create_df(
        spark, rows, "row_id bigint, clicod string, remise_pct decimal(9,4)"
    )
    orders_df = orders(
        spark, *({"clicod": code, "mttht": "10000"} for code in ("a", " b", "z", None))
    )
    assert collect_by_key(
        sales.build_order_fact(orders_df, rates_df),
        "clicod",
        "montant_net_eur",
        "client_connu",
    ) == {
        "A": (100, True),
        "B": (Decimal("87.50"), True),
        "Z": (100, False),
        None: (100, False),
    }


def test_top_clients_ranks_null_names_last_on_ties(spark):
    orders_df = orders(
        spark,
        *({"clicod": code, "mttht": "100"} for code in ("A", "B", "Z")),
        {"clicod": "C"},
    )
    ranking_df = sales_reports.get_top_clients(
        orders_df,
        clients(spark, (1, "A", "alpha"), (2, "B", "Zulu"), (3, "C", "No amount")),
    )
    assert collect_by_key(ranking_df, "rang", "clinom") == {
        1: "Zulu",
        2: "alpha",
        3: None,
    }


def test_budget_variance_when_returns_net_quantity_to_zero(spark):
    orders_df = orders(
        spark,
        {"cmddat": "20260105", "qtecmd": "3600", "mttht": "93600000"},
        {"cmddat": "20260105", "qtecmd": "1", "mttht": "100", "stcmd": "ANN"},
        {"cmddat": "20260205", "qtecmd": "5", "mttht": "100"},
        {"cmddat": "20260206", "qtecmd": "-5", "mttht": "100"},
        {"cmddat": "20261005", "qtecmd": "1", "mttht": "100"},
    )
    variance_df = cross_domain.budget_variance(
        orders_df, cross_domain.sales_budget(spark)
    )
    assert collect_by_key(
        variance_df,
        "mois",
        "prix_reel_moyen",
        "ecart_volume",
        "ecart_prix",
        "ecart_total",
    ) == {
        "2026-01": (260, 25500, 18000, 43500),
        "2026-02": (None, -3780 * 255, None, None),
    }


def test_year_to_date_resets_each_year_and_index_requires_complete_month(spark):
    orders_df = orders(
        spark,
        *(
            {"cmddat": day, "mttht": "100"}
            for day in ("20251105", "20251205", "20260105", None)
        ),
    )
    ledger_df = finance.clean_ledger(extract(spark, "finance_ecritures"))
    pnl_df = cross_domain_reports.compute_profit_and_loss(orders_df, ledger_df)
    assert collect_by_key(pnl_df, "mois", "resultat_ytd") == {
        "2025-11": 1,
        "2025-12": 2,
        "2026-01": 1,
    }
    assert collect_multiset(
        cross_domain_reports.build_indexed_series(sends(spark), orders_df, ledger_df),
        "indice",
    ) == {(None,): 9}


def test_unsubscribe_with_null_contact_id_empties_engaged_segment(spark):
    send_history = [
        (1, "click"),
        (1, "CLIQUE"),
        (2, "click"),
        (2, "Unsub"),
        (3, "open"),
        (None, "click"),
    ]
    rows = [
        {"contact_id": contact_id, "statut": status}
        for contact_id, status in send_history
    ]
    assert collect_multiset(marketing.get_engaged_contacts(sends(spark, *rows))) == {
        (1,): 1
    }
    assert marketing.get_engaged_contacts(
        sends(spark, *rows, {"statut": "unsub"})
    ).isEmpty()


def test_attribution_window_covers_send_date_and_next_two_days(spark):
    campaigns_df = extract(
        spark,
        "marketing_campagnes",
        {"campagne_id": 1, "utm_campaign": " tag "},
        {"campagne_id": 2},
    )
    clicks = [
        {
            "campagne_id": 1,
            "contact_id": contact_id,
            "date_envoi": date(2026, 1, 10),
            "statut": "click",
        }
        for contact_id in (1, 1, 2, 3, None)
    ]
    visits = [
        (1, "tag", "2026-01-12T23:59:59", "form_submit"),
        (1, "tag", "2026-01-12T23:59:59", "form_submit"),
        (2, "tag", "2026-01-10T00:00:00", None),
        (2, "tag", "2026-01-13T00:00:00", "form_submit"),
        (3, "tag", "2026-01-09T23:59:59", "form_submit"),
        (3, "Tag", "2026-01-10T12:00:00", "form_submit"),
        (None, "tag", "2026-01-10T12:00:00", "form_submit"),
    ]
    columns = "contact_id", "contexte_utm_campaign", "horodatage", "type_evenement"
    events_df = extract(
        spark,
        "marketing_evenements_web",
        *(dict(zip(columns, visit, strict=True)) for visit in visits),
    )
    sends_df = sends(spark, *clicks, {**clicks[0], "statut": "open"})
    funnel_df = marketing_reports.compute_conversions(
        marketing.clean_campaigns(campaigns_df),
        sends_df,
        marketing.clean_web_events(events_df),
    )
    assert collect_multiset(funnel_df) == {(1, 6, 5, 3, 2): 1, (2, 0, 0, 0, 0): 1}


TICKET_CASES = [
    (
        {"customer_ref": "C1", "satisfaction": "4", "messages": [1, {}, None]},
        ("C1", True, 3, 4, None),
    ),
    (
        {"client_id": "C2", "customer_ref": "C1", "satisfaction": 4.5},
        ("C2", False, 0, None, None),
    ),
    (
        {"client_id": None, "customer_ref": "C1", "satisfaction": ""},
        ("C1", False, 0, None, None),
    ),
    ({"customer_ref": None, "satisfaction": 10**12}, (None, True, 0, None, None)),
    (
        {"messages": "[1]", "client_id": 42, "satisfaction": 5},
        ("42", False, 0, 5, None),
    ),
    (
        {"messages": {"client_id": "C3"}, "origine": {"customer_ref": "C3"}},
        (None, False, 0, None, None),
    ),
    (
        {
            "date_creation": "2026-01-03T00:00:00",
            "date_derniere_maj": "2026-01-01T00:00:00.5",
        },
        (None, False, 0, None, -1),
    ),
    ([{"client_id": "C4"}], (None, False, 0, None, None)),
    ('{"customer_ref": "C5", "messages": [', (None, False, 0, None, None)),
]


def test_ticket_fact_handles_schema_variants_and_malformed_json(spark):
    documents = (
        document if isinstance(document, str) else json.dumps(document)
        for document, _ in TICKET_CASES
    )
    raw_df = extract(
        spark,
        "support_tickets",
        *(
            {"ticket_id": str(i), "document_json": text}
            for i, text in enumerate(documents)
        ),
    )
    actual = collect_by_key(
        support.build_ticket_fact(raw_df),
        "ticket_id",
        "client_id",
        "schema_ancien",
        "nb_messages",
        "satisfaction",
        "delai_resolution_jours",
    )
    assert actual == {str(i): expected for i, (_, expected) in enumerate(TICKET_CASES)}
