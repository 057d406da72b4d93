"""Boundary tests for data quality check thresholds."""

from datetime import datetime, timedelta
from decimal import Decimal
from types import SimpleNamespace

from comptoir.quality import checks, flags, freshness
from tests.helpers import collect_multiset, collect_by_key, create_df

NOW = datetime(2026, 9, 3, 5)


def loaded(spark, **load_times):
    return SimpleNamespace(
        load_times=lambda name: create_df(
            spark,
            [(ts,) for ts in load_times.get(name, [])],
            "ingested_at timestamp_ntz",
        )
    )


def test_drift_is_flagged_strictly_above_ten_percentage_points(spark):
    models = {
        "stage_clients": spark.range(1000).selectExpr(
            "id < 189 as est_doublon_probable"
        ),
        "dim_supplier": spark.range(1000).selectExpr(
            "if(id < 100, null, id >= 114) as siren_valide"
        ),
        "dim_contact": spark.range(0).selectExpr("true as contact_doublon_probable"),
    }
    assert collect_by_key(
        flags.detect_drift(models.get), "indicateur", "mesure_pct", "statut"
    ) == {
        "clients_doublons": (Decimal("18.9"), "OK"),
        "siren_invalide": (Decimal("11.4"), "DERIVE"),
        "contacts_doublons": (0, "OK"),
    }


def test_source_freshness_allows_age_equal_to_threshold(spark):
    day = timedelta(1)
    microsecond = timedelta(microseconds=1)
    ages = {
        "ventes_clients": day,
        "ventes_commandes": day + microsecond,
        "finance_ecritures": 2 * day,
        "stock_articles": 2 * day + microsecond,
    }
    raw = loaded(spark, **{name: [NOW - age] for name, age in ages.items()})
    status_by_source = collect_by_key(
        freshness.check_source_freshness(raw, NOW), "source_name", "status"
    )
    assert [status_by_source[name] for name in [*ages, "support_tickets"]] == [
        "pass",
        "warn",
        "warn",
        "error",
        "error",
    ]


def test_freshness_gate_ignores_loads_after_check_time(spark):
    load_times = {name: [NOW] for name in freshness.FRESHNESS_GATE_TABLES}
    assert freshness.find_stale_tables(loaded(spark, **load_times), NOW) == []
    load_times |= {
        "support_tickets": [NOW - timedelta(hours=6), NOW + timedelta(seconds=1)],
        "stock_mouvements": [],
    }
    assert freshness.find_stale_tables(loaded(spark, **load_times), NOW) == [
        "stock_mouvements",
        "support_tickets",
    ]


def test_order_amount_check_tolerates_one_cent_difference(spark):
    rows = [
        (row_id, "", 3, Decimal(2), amount and Decimal(amount))
        for row_id, amount in enumerate(["6.01", "5.99", "5.98", None])
    ]
    orders_df = create_df(
        spark,
        rows,
        "row_id int, cmdnum string, qte_commandee int, prix_unitaire_eur decimal(18,2), montant_ht_eur decimal(18,2)",
    )
    assert collect_by_key(
        checks.find_inconsistent_order_amounts(lambda _: orders_df),
        "row_id",
        "ecart_eur",
    ) == {2: Decimal("-0.02")}


def test_summary_counts_failed_constraints_and_violation_rows(spark):
    models = {
        "some": create_df(spark, [(None,), (None,), ("",), ("",), ("a",)], "k string"),
        "none": create_df(spark, [], "k string"),
    }
    check_results = {
        "nulls": checks.count_nulls(models.get, {"some": ["k"], "none": ["k"]}),
        "repeats": checks.count_duplicate_keys(models.get, {"some": "k", "none": "k"}),
        "values": checks.find_unexpected_values(models.get, {"some": {"k": ["", "a"]}}),
    }
    assert collect_multiset(check_results["repeats"]) == {
        ("some", "k", 1, 2, False): 1,
        ("none", "k", 0, 0, True): 1,
    }
    assert collect_multiset(checks.summarise_checks(check_results)) == {
        ("nulls", 1, False): 1,
        ("repeats", 1, False): 1,
        ("values", 0, True): 1,
    }
