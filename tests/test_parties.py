"""Tests for party entity resolution and campaign attribution of orders. All people and companies are fictional."""

from datetime import date

import pytest

from comptoir.models import finance, marketing, parties
from comptoir.sources.schemas import RAW_COLUMNS
from tests.helpers import collect_multiset, collect_by_key, extract, create_df
from tests.test_models import clients

CLIENTS = [
    ("A", "Brézac S.A.R.L.", "Lyon"),
    ("B", "BREZAC SARL", "LYON"),
    ("b", "Renamed", "Lyon"),
    ("F", "Brezak", "Pau"),
    ("C", "Martin SA", "Lille"),
    ("D", "Martin SA", "Nice"),
    ("E", "Copied Number", "Paris"),
    ("", "No Code", None),
    ("", "Nor This", None),
]
CARDS = [
    (
        1,
        " a ",
        "111 111 111",
        [" Staff@Host.example", None, "n/c", "accueil@host.example"],
    ),
    (2, "F", "111111111", None),
    (3, "C", "222222222", ["both@host.example"]),
    (4, "E", "222222222", ["both@host.example"]),
    (5, "", "111111111", []),
]
SUPPLIERS = [
    (1, "Another Name", "111111111"),
    (2, "Doubtful", "222222222"),
    (3, "Own", "333333333"),
    (4, "Odd", "?"),
]
EMAILS = [
    "staff@host.example",
    "twice@x.example",
    " Twice@X.example",
    "accueil@host.example",
    "both@host.example",
]
DECLARATIONS = [
    (1, 1, ("Own", None, "333333333")),
    (2, 3, ("brezac", "", "en cours")),
    (3, 6, (None, None, "333 333 333")),
    (4, 7, ("Martin", None, None)),
    (5, 8, None),
]


def build_party_members(spark, first_row_id):
    suppliers = [
        dict(zip(("fournisseur_id", "raison_sociale", "siren"), row, strict=True))
        for row in SUPPLIERS
    ]
    contacts = (
        {"contact_id": n, "email": email}
        for n, email in enumerate([*EMAILS, None, "", ""], start=1)
    )
    return parties.resolve_party_members(
        clients(
            spark, *((row_id, *row) for row_id, row in enumerate(CLIENTS, first_row_id))
        ),
        spark.createDataFrame(CARDS, RAW_COLUMNS["ventes_fiches"]),
        finance.build_supplier_dimension(
            create_df(spark, suppliers, RAW_COLUMNS["finance_fournisseurs"])
        ),
        marketing.clean_contacts(extract(spark, "marketing_contacts", *contacts)),
        spark.createDataFrame(DECLARATIONS, RAW_COLUMNS["marketing_declarations"]),
    )


@pytest.fixture(scope="module")
def linked(spark):
    return build_party_members(spark, 1)


def test_links_exact_matches_across_systems_and_ignores_ambiguous_matches(linked):
    rows = parties.build_party_dimension(linked).collect()
    merged_records = {
        row.record_id: row.party_id for row in rows if row.record_id != row.party_id
    }
    brezac_record_ids = [
        "client:B",
        "client:F",
        "fournisseur:1",
        "contact:1",
        "contact:2",
        "contact:3",
    ]

    assert len(rows) == len(CLIENTS) + len(SUPPLIERS) + 8
    assert merged_records == {
        **dict.fromkeys(brezac_record_ids, "client:A"),
        "contact:6": "fournisseur:3",
    }
    assert {row.party_id: row.party_size for row in rows if row.party_size > 1} == {
        "client:A": 8,
        "fournisseur:3": 2,
    }
    assert all(row.multi_domaine == (row.party_size > 1) for row in rows)


def test_party_ids_are_stable_when_export_is_reloaded_with_new_row_ids(spark, linked):
    assert collect_multiset(
        build_party_members(spark, 995).drop("source_id")
    ) == collect_multiset(linked.drop("source_id"))


def test_order_is_attributed_to_last_click_of_its_party(spark, linked):
    sends = [
        (1, 1, 10, 5, "CLIQUE"),
        (2, 3, 20, 5, "CLIQUE"),
        (3, 1, 30, 8, "CLIQUE"),
        (4, 1, None, 9, "CLIQUE"),
    ]
    sends += [(5, 1, 40, 9, "OUVERT"), (6, 4, 50, 9, "CLIQUE")]
    orders = [
        (1, "A", 4),
        (2, "F", 5),
        (3, "B", 20),
        (4, "A", None),
        (5, "C", 20),
        (6, "?", 20),
        (7, "", 20),
    ]

    def create_df_with_date(rows, schema, date_column):
        return create_df(spark, rows, schema).selectExpr(
            "*", f"date '{date(2026, 1, 1)}' + day as {date_column}"
        )

    attributed_df = parties.attribute_orders_to_last_click(
        create_df_with_date(
            orders, "row_id int, clicod string, day int", "date_commande"
        ).selectExpr("*", "'LIVREE' as statut", "1.50 as montant_ht_eur"),
        create_df_with_date(
            sends,
            "envoi_id long, contact_id long, campagne_id long, day int, statut string",
            "date_envoi",
        ),
        linked,
    )

    expected = {**dict.fromkeys((1, 4, 5, 6, 7), (None, None)), 2: (20, 0), 3: (30, 12)}
    assert (
        collect_by_key(attributed_df, "row_id", "campagne_id", "delai_jours")
        == expected
    )
    assert collect_by_key(
        parties.aggregate_campaign_revenue(attributed_df), "campagne_id", "ca_ht"
    ) == {20: 1.5, 30: 1.5, None: 7.5}
