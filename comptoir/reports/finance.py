"""Finance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    trim,
    when,
)

from comptoir.functions.numbers import zero_if_null, safe_divide, fraction_where, total
from comptoir.functions.text import empty_to_null, normalize_name
from comptoir.operators.frames import join_aggregates
from comptoir.operators.lookup import lookup
from comptoir.operators.running import add_running_total
from comptoir.sources.supplier_log import LOG_ORDER_COLUMNS
from comptoir.storage.scratch import materialize


def compute_match_rates(reconciliation: DataFrame) -> DataFrame:
    """Compute the ledger match rate, unmatched amount and mean posting lag per invoice channel."""
    matched_count = count_if("rapprochee")
    return reconciliation.groupBy("canal").agg(
        count("*").alias("nb_factures"),
        matched_count.alias("nb_rapprochees"),
        fraction_where("rapprochee").alias("taux_rapprochement"),
        zero_if_null(total(when(~col("rapprochee"), col("montant_ttc_eur")))).alias(
            "montant_non_rapproche_eur"
        ),
        safe_divide(zero_if_null(F.sum("ecart_jours")), matched_count).alias(
            "ecart_jours_moyen"
        ),
    )


def summarise_invoices_by_supplier(
    reconciliation: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Summarise scanned and unmatched invoices per supplier, to prioritise suppliers for migration.

    Scans often lack a readable company number. Those invoices fall back to a unique match on supplier
    name, or else go in the null supplier row, so the totals agree with :func:`compute_match_rates`.
    """
    suppliers_by_name = suppliers.groupBy(
        empty_to_null(normalize_name("raison_sociale")).alias("key")
    )
    suppliers_by_name = suppliers_by_name.agg(
        when(count("*") == 1, F.min("fournisseur_id")).alias("named_id")
    )
    invoices = lookup(
        reconciliation.withColumn("key", normalize_name("fournisseur_nom")),
        suppliers_by_name,
        ["key"],
    )
    is_scanned = col("canal") == "non_structure"
    is_unmatched = ~col("rapprochee")
    amount = col("montant_ttc_eur")
    totals = invoices.groupBy(
        coalesce("fournisseur_id", "named_id").alias("fournisseur_id")
    ).agg(
        count("*").alias("nb_factures"),
        fraction_where(is_scanned).alias("part_non_structurees"),
        count_if(is_unmatched).alias("nb_non_rapprochees"),
        count_if(is_unmatched & is_scanned).alias("nb_non_rapprochees_non_structurees"),
        zero_if_null(total(when(is_unmatched, amount))).alias(
            "montant_non_rapproche_eur"
        ),
        zero_if_null(total(when(is_unmatched & is_scanned, amount))).alias(
            "montant_non_rapproche_non_structure_eur"
        ),
    )
    totals_with_names = lookup(
        totals, suppliers.select("fournisseur_id", "raison_sociale"), ["fournisseur_id"]
    )
    return totals_with_names.select(
        "fournisseur_id", "raison_sociale", *totals.columns[1:]
    )


def find_bank_account_changes(supplier_log: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each supplier bank account change with its fraud exposure: the amount posted under the new account.

    Changes come from the CDC log, so quickly reverted ones are included. A change takes effect when it
    is first ingested, and covers entries from that day up to, but excluding, the day of the next change.
    """
    upserts = supplier_log.where("cdc_operation in (2, 4)").groupBy(
        "fournisseur_id", *LOG_ORDER_COLUMNS
    )
    upserts = upserts.agg(
        F.min("ingested_at").alias("valid_from"),
        F.min(trim("iban")).alias("nouvel_iban"),
    )
    upserts = add_running_total(
        upserts, ["fournisseur_id"], LOG_ORDER_COLUMNS, lit(1), "step"
    )
    previous_ibans = upserts.selectExpr(
        "fournisseur_id", "step + 1 as step", "nouvel_iban as ancien_iban"
    )
    changes = upserts.join(previous_ibans, ["fournisseur_id", "step"]).where(
        "ancien_iban is distinct from nouvel_iban"
    )

    changes = add_running_total(changes, ["fournisseur_id"], ["step"], lit(1), "change")
    next_changes = changes.selectExpr(
        "fournisseur_id", "change - 1 as change", "valid_from as valid_to"
    )
    change_keys = ["fournisseur_id", "change"]
    changes = materialize(
        changes.join(next_changes, change_keys, "left"), "account-changes"
    )

    # Changes superseded the same day cover no entries, so both join sides are bounded by the number of days.
    effective_changes = changes.where(
        "valid_to is null or date(valid_to) > date(valid_from)"
    )
    daily_totals = entries.groupBy("fournisseur_id", "date_ecriture").agg(
        count("*").alias("entries"), total("montant_ttc_eur").alias("amount")
    )
    in_validity_period = expr(
        "date_ecriture >= date(valid_from) and (valid_to is null or date_ecriture < date(valid_to))"
    )
    posted_totals = lookup(
        daily_totals,
        effective_changes,
        ["fournisseur_id"],
        how="inner",
        where=in_validity_period,
    )
    posted_totals = posted_totals.groupBy(*change_keys).agg(
        F.sum("entries").alias("entries"), total("amount").alias("amount")
    )
    return changes.join(posted_totals, change_keys, "left").select(
        *("fournisseur_id", "valid_from", "valid_to", "ancien_iban", "nouvel_iban"),
        zero_if_null("entries").alias("nb_ecritures"),
        zero_if_null("amount").alias("montant_ttc_eur"),
    )


def summarise_supplier_quality(suppliers: DataFrame, entries: DataFrame) -> DataFrame:
    """Malformed company numbers, and the entries that point to such a supplier or to none."""
    per_supplier = join_aggregates(
        [
            suppliers.select(
                "fournisseur_id", "siren_valide", lit(True).alias("known")
            ),
            entries.groupBy("fournisseur_id").agg(count("*").alias("entries")),
        ],
        ["fournisseur_id"],
    )
    is_known = col("known").isNotNull()
    has_invalid_siren = ~col("siren_valide")
    entry_count = zero_if_null(F.sum("entries"))
    orphan_entry_count = zero_if_null(F.sum(when(~is_known, col("entries"))))
    return per_supplier.agg(
        count_if(is_known).alias("nb_fournisseurs"),
        count_if(has_invalid_siren).alias("nb_siren_invalides"),
        count_if(is_known & isnull("siren_valide")).alias("nb_siren_absents"),
        safe_divide(count_if(has_invalid_siren), count_if(is_known)).alias(
            "part_siren_invalides"
        ),
        entry_count.alias("nb_ecritures"),
        zero_if_null(F.sum(when(has_invalid_siren, col("entries")))).alias(
            "nb_ecritures_siren_invalide"
        ),
        orphan_entry_count.alias("nb_ecritures_inconnues"),
        safe_divide(orphan_entry_count, entry_count).alias("part_ecritures_inconnues"),
    )


def summarise_payables(entries: DataFrame) -> DataFrame:
    """Aggregate entry counts and amounts by ledger account and payment status."""
    amounts = (
        total(name).alias(name) for name in ("montant_ht_eur", "montant_ttc_eur")
    )
    return entries.groupBy("compte_comptable", "statut_paiement").agg(
        count("*").alias("nb_ecritures"), *amounts
    )
