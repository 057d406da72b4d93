"""Declarative data quality checks. Each takes a function that loads a model by name and returns its results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from comptoir.functions.numbers import ONE_CENT, TOTAL_TYPE, zero_if_null
from comptoir.operators.frames import explode_rows, union_all
from comptoir.operators.lookup import anti_join

ModelSource = Callable[[str], DataFrame]
AcceptedValues = Mapping[str, Sequence[str]]

REQUIRED_COLUMNS = {
    "stage_clients": ["clicod"],
    "stage_orders": ["cmdnum", "date_commande"],
    "stage_discounts": ["client_nom_saisi"],
    "fact_orders": ["montant_net_eur"],
    "dim_supplier": ["fournisseur_id"],
    "fact_ledger_entries": ["ecriture_id", "montant_ttc_eur"],
    "stage_bank_lines": ["montant_eur"],
    "dim_contact": ["contact_id"],
    "fact_sends": ["envoi_id"],
    "fact_web_events": ["session_id"],
    "campaign_performance": ["campagne_id"],
    "fact_tickets": ["ticket_id", "client_id"],
    "dim_stock_articles": ["article_id"],
    "fact_stock_movements": ["mouvement_id"],
    "monthly_synthesis": ["mois"],
}

BUSINESS_KEYS = {
    "stage_clients": "clicod",
    "stage_orders": "cmdnum",
    "stage_discounts": "client_nom_saisi",
    "dim_supplier": "fournisseur_id",
    "fact_ledger_entries": "ecriture_id",
    "dim_contact": "contact_id",
    "fact_sends": "envoi_id",
    "campaign_performance": "campagne_id",
    "fact_tickets": "ticket_id",
    "dim_stock_articles": "article_id",
    "fact_stock_movements": "mouvement_id",
}

# Join keys that reports use for the remaining marts; each must be non-null and unique.
MART_KEYS = {
    "dim_client": "clicod",
    "fact_orders": "cmdnum",
    "campaigns": "campagne_id",
    "dim_date": "date_jour",
    "budget_variance": "mois",
    "monthly_synthesis": "mois",
    "quality_synthesis": "flag_id",
}

ACCEPTED_VALUES = {
    "stage_orders": {"statut": ["VALIDEE", "LIVREE", "ANNULEE", "INCONNU"]},
    "fact_sends": {"statut": ["ENVOYE", "OUVERT", "CLIQUE", "DESABONNE", "INCONNU"]},
    "stage_received_invoices": {"canal": ["facturx", "non_structure"]},
    "fact_tickets": {
        "statut": ["ouvert", "en_cours", "resolu", "ferme"],
        "categorie": ["livraison", "produit", "facturation", "autre"],
    },
    "fact_stock_movements": {
        "type_mouvement": ["ENTREE", "SORTIE", "INVENTAIRE"],
        "source_mouvement": ["SCANNER", "MANUEL", "SYNC"],
    },
}


def count_nulls(
    model: ModelSource, required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> DataFrame:
    """Count nulls in each required column, in a single pass per model."""

    def check_model(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        null_counts = (
            {"column_name": name, "nb_failures": count_if(isnull(name))}
            for name in columns
        )
        return df.select(explode_rows(*null_counts), count("*").alias("nb_rows"))

    counts = _check_each_model(model, required, check_model)
    return counts.select(
        "model",
        "column_name",
        "nb_rows",
        "nb_failures",
        (col("nb_failures") == 0).alias("passed"),
    )


def count_duplicate_keys(
    model: ModelSource, keys: Mapping[str, str] = BUSINESS_KEYS
) -> DataFrame:
    """For each key, count the duplicated non-null values and the rows that contain them."""

    def check_model(df: DataFrame, key: str) -> DataFrame:
        duplicates = df.where(isnotnull(key)).groupBy(key).count().where("count > 1")
        return duplicates.select(
            lit(key).alias("column_name"),
            count("*").alias("nb_repeated_values"),
            zero_if_null(F.sum("count")).alias("nb_rows_involved"),
        )

    return _check_each_model(model, keys, check_model).withColumn(
        "passed", col("nb_repeated_values") == 0
    )


def count_mart_key_violations(
    model: ModelSource, keys: Mapping[str, str] = MART_KEYS
) -> DataFrame:
    """For each key, count nulls and duplicates beyond the first occurrence of each value."""

    def check_model(df: DataFrame, key: str) -> DataFrame:
        return df.select(
            lit(key).alias("column_name"),
            count("*").alias("nb_rows"),
            (count("*") - count(key)).alias("nb_missing"),
            (count(key) - count_distinct(key)).alias("nb_surplus"),
        )

    return _check_each_model(model, keys, check_model).withColumn(
        "passed", col("nb_missing") + col("nb_surplus") == 0
    )


def find_unexpected_values(
    model: ModelSource,
    accepted_by_model: Mapping[str, AcceptedValues] = ACCEPTED_VALUES,
) -> DataFrame:
    """Return each non-null value outside its column's accepted values, with its row count.

    Invalid rows are selected first, so the predicate is pushed down below the model's own shuffles.
    """

    def check_model(df: DataFrame, accepted_values: AcceptedValues) -> DataFrame:
        invalid_conditions = {
            name: ~col(name).isin(*accepted)
            for name, accepted in accepted_values.items()
        }
        values = (
            {"column_name": name, "bad_value": when(is_invalid, col(name))}
            for name, is_invalid in invalid_conditions.items()
        )
        return (
            df.where(reduce(or_, invalid_conditions.values()))
            .select(explode_rows(*values))
            .dropna(subset="bad_value")
        )

    violations = _check_each_model(model, accepted_by_model, check_model)
    return violations.groupBy(*violations.columns).agg(count("*").alias("nb_rows"))


def _check_each_model[T](
    model: ModelSource,
    rules: Mapping[str, T],
    check: Callable[[DataFrame, T], DataFrame],
) -> DataFrame:
    return union_all(
        check(model(name), rule).select(lit(name).alias("model"), "*")
        for name, rule in rules.items()
    )


def find_orphan_movements(model: ModelSource) -> DataFrame:
    """Return movements that reference an article missing from the article dimension."""
    movements = model("fact_stock_movements").where(isnotnull("article_id"))
    orphans = anti_join(
        movements, model("dim_stock_articles"), ["article_id"], unique=True
    )
    return orphans.select("mouvement_id", "article_id", "date_mouvement")


def find_inconsistent_order_amounts(model: ModelSource) -> DataFrame:
    """Return orders whose amount differs from quantity times unit price by more than one cent."""
    quantity, price, amount = map(
        col, ("qte_commandee", "prix_unitaire_eur", "montant_ht_eur")
    )
    amount_diff = (amount - quantity * price).cast(TOTAL_TYPE).alias("ecart_eur")
    return (
        model("orders")
        .select("row_id", "cmdnum", quantity, price, amount, amount_diff)
        .where(F.abs("ecart_eur") > ONE_CENT)
    )


def find_campaign_count_mismatches(model: ModelSource) -> DataFrame:
    """Return campaigns where the mailing service's send count differs from the recomputed count."""
    mismatches = model("campaign_performance").where(~col("coherent_avec_mysql"))
    count_diff = col("envoyes") - col("envoyes_calcules")
    return mismatches.select(
        "campagne_id", "envoyes", "envoyes_calcules", count_diff.alias("ecart")
    )


# All checks, keyed by the name of the table that stores their results.
CHECKS: dict[str, Callable[[ModelSource], DataFrame]] = {
    "check_not_null": count_nulls,
    "check_unique_keys": count_duplicate_keys,
    "check_mart_keys": count_mart_key_violations,
    "check_accepted_values": find_unexpected_values,
    "check_movement_articles": find_orphan_movements,
    "check_order_amounts": find_inconsistent_order_amounts,
    "check_campaign_totals": find_campaign_count_mismatches,
}


def summarise_checks(results: Mapping[str, DataFrame]) -> DataFrame:
    """Count failures per check: rows where ``passed`` is false, or all rows if there is no such column."""
    counts = union_all(
        (df.where(~col("passed")) if "passed" in df.columns else df).select(
            lit(name).alias("check_name"), count("*").alias("nb_failures")
        )
        for name, df in results.items()
    )
    return counts.withColumn("passed", col("nb_failures") == 0)
