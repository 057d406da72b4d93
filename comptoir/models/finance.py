"""Finance: suppliers, the purchase ledger, bank lines and the reconciliation of received invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    trim,
    when,
)

from comptoir.functions.numbers import parse_french_amount, parse_plain_amount, total
from comptoir.functions.text import normalize_siren, full_match, normalize_name
from comptoir.functions.times import abs_days_between, parse_french_date, parse_iso_date
from comptoir.operators.assignment import assign_nearest
from comptoir.operators.duplicates import keep_first
from comptoir.operators.frames import union_all
from comptoir.operators.lookup import flag_key_exists, lookup
from comptoir.operators.nearest import join_nearest_by_date
from comptoir.operators.running import add_running_total
from comptoir.operators.similarity import find_most_similar
from comptoir.storage.scratch import materialize

# Minimum trigram similarity for a truncated bank label to match a supplier.
LABEL_SIMILARITY_THRESHOLD = 0.5

# The payment method prefix that banks add before the payee: transfer or direct debit.
_PAYMENT_METHOD_PATTERN = r"\A(?:VIR|PRLV)\s+"

# Amounts have two decimals, so a sub-cent tolerance is equivalent to equality and the amount can be a join key.
_PAYMENT_MATCH_KEYS = ["montant_ttc_eur", "fournisseur_id"]


def build_supplier_dimension(raw_suppliers: DataFrame) -> DataFrame:
    """Suppliers with a normalised company number; ``siren_valide`` is null when there is none."""
    return raw_suppliers.select(
        "fournisseur_id",
        trim("raison_sociale").alias("raison_sociale"),
        normalize_siren("siren").alias("siren_normalise"),
        trim("iban").alias("iban"),
    ).withColumn("siren_valide", full_match("siren_normalise", "[0-9]{9}"))


def clean_ledger(raw_entries: DataFrame) -> DataFrame:
    """Parse and deduplicate ledger entries, keeping the lowest id among duplicates."""
    parsed = raw_entries.select(
        "ecriture_id",
        "fournisseur_id",
        trim("numero_facture").alias("numero_facture"),
        "date_ecriture",
        parse_french_amount("montant_ht").alias("montant_ht_eur"),
        parse_french_amount("taux_tva").alias("taux_tva"),
        parse_french_amount("montant_ttc").alias("montant_ttc_eur"),
        trim("compte_comptable").alias("compte_comptable"),
        trim("statut_paiement").alias("statut_paiement"),
    )
    return keep_first(
        parsed,
        [*_PAYMENT_MATCH_KEYS, "numero_facture", "date_ecriture"],
        ["ecriture_id"],
    )


def clean_ledger_after(raw_entries: DataFrame, cursor: Column) -> DataFrame:
    """Return the rows of :func:`clean_ledger` whose id is greater than the cursor.

    A new row can only duplicate an existing row with the same posting date, so only dates with
    new rows are cleaned. The date list is bounded by the calendar, so it is safe to broadcast.
    """
    is_new = col("ecriture_id") > cursor
    dates = broadcast(raw_entries.where(is_new).select("date_ecriture").distinct())
    return clean_ledger(
        lookup(raw_entries, dates, ["date_ecriture"], how="left_semi", null_safe=True)
    ).where(is_new)


def build_ledger_fact(entries: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add ``fournisseur_connu`` to cleaned entries; it is false if the supplier is missing, unknown or deleted."""
    leading_cols = ["ecriture_id", "fournisseur_id", "fournisseur_connu"]
    flagged = flag_key_exists(
        entries, suppliers, ["fournisseur_id"], "fournisseur_connu"
    )
    return flagged.select(
        *leading_cols, *(name for name in entries.columns if name not in leading_cols)
    )


def clean_bank_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse bank statement lines, deduplicate those the bank resent and add a key for supplier matching."""
    parsed = raw_lines.select(
        parse_french_date("date_operation").alias("date_operation"),
        trim("libelle").alias("libelle"),
        parse_french_amount("montant").alias("montant_eur"),
        trim("devise").alias("devise"),
        "source_file",
        "ingested_at",
    )
    dedup_keys = ["montant_eur", "date_operation", "libelle"]
    deduped = keep_first(
        parsed, dedup_keys, ["ingested_at", "source_file", isnull("devise"), "devise"]
    )
    payee = normalize_name(
        regexp_replace("libelle", _PAYMENT_METHOD_PATTERN, "")
    ).alias("libelle_normalise")
    return deduped.select(
        "date_operation",
        "libelle",
        "montant_eur",
        payee,
        "devise",
        "source_file",
        "ingested_at",
    )


def clean_invoices(raw_invoices: DataFrame) -> DataFrame:
    """Parse the invoices from both channels. Duplicates are preserved."""
    return raw_invoices.select(
        "numero_facture",
        parse_iso_date("date_facture").alias("date_facture"),
        trim("fournisseur_nom").alias("fournisseur_nom"),
        normalize_siren("fournisseur_siren").alias("siren_normalise"),
        *(
            parse_plain_amount(name).alias(f"{name}_eur")
            for name in ("montant_ht", "montant_tva", "montant_ttc")
        ),
        "canal",
        "source_file",
        "ingested_at",
    )


def match_invoices_to_suppliers(invoices: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each invoice once per supplier that validly holds its company number, or once without a supplier."""
    valid_suppliers = suppliers.where("siren_valide").select(
        "siren_normalise", "fournisseur_id"
    )
    attributed = invoices.join(valid_suppliers, "siren_normalise", "left")
    return attributed.select(
        "numero_facture",
        "fournisseur_nom",
        "fournisseur_id",
        "date_facture",
        "montant_ttc_eur",
        "canal",
    )


def reconcile(attributed_invoices: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each invoice to the ledger entry with the same supplier and amount that is nearest in date.

    Invoice numbers are ignored because the ledger uses its own numbering. One entry may match several invoices.
    """
    matched = join_nearest_by_date(
        materialize(attributed_invoices, "invoices"),
        entries.withColumnRenamed("ecriture_id", "ecriture_rapprochee_id"),
        _PAYMENT_MATCH_KEYS,
        date="date_facture",
        candidate_date="date_ecriture",
        candidate_id="ecriture_rapprochee_id",
    )
    gap_days = abs_days_between("date_facture", "date_ecriture")
    return matched.withColumns(
        {"ecart_jours": gap_days, "rapprochee": isnotnull("ecriture_rapprochee_id")}
    )


def reconcile_invoices_one_to_one(
    attributed_invoices: DataFrame, entries: DataFrame
) -> DataFrame:
    """Match distinct invoices to ledger entries one-to-one, so an unposted recurring invoice stays unmatched."""
    invoices = attributed_invoices.select(
        *_PAYMENT_MATCH_KEYS,
        col("date_facture").alias("day"),
        col("numero_facture").alias("name"),
    )
    candidates = entries.select(
        *_PAYMENT_MATCH_KEYS,
        col("date_ecriture").alias("day"),
        col("ecriture_id").alias("id"),
    )
    return assign_nearest(
        invoices.dropna().distinct(), candidates.dropna(), _PAYMENT_MATCH_KEYS
    ).select(
        "fournisseur_id",
        col("name").alias("numero_facture"),
        col("day").alias("date_facture"),
        "montant_ttc_eur",
        col("offer_id").alias("ecriture_id"),
        abs_days_between("day", "offer_day").alias("ecart_jours"),
    )


def match_bank_labels(bank_lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Aggregate payments by label and fuzzy match each label to the closest supplier name that meets the threshold."""
    lines = bank_lines.where(col("libelle_normalise") != "").withColumnRenamed(
        "libelle_normalise", "key"
    )
    labels = lines.groupBy("key").agg(
        count("*").alias("nb_lignes"), total("montant_eur").alias("montant_eur")
    )
    labels = materialize(labels, "bank-labels")
    candidates = suppliers.select(
        normalize_name("raison_sociale").alias("key"),
        col("fournisseur_id").alias("value"),
    )
    return lookup(
        labels,
        find_most_similar(labels, candidates, LABEL_SIMILARITY_THRESHOLD),
        ["key"],
    ).select(
        col("key").alias("libelle_normalise"),
        "nb_lignes",
        "montant_eur",
        col("value").alias("fournisseur_id"),
        "score",
    )


def reconcile_payments(
    bank_lines: DataFrame, suppliers: DataFrame, entries: DataFrame
) -> DataFrame:
    """Match bank statement lines to ledger entries marked as paid. Each line and paid entry appears exactly once.

    Matching is FIFO per supplier and amount: the oldest line settles the oldest entry.
    Rows with a null supplier, amount or date stay unmatched.
    """
    bank_lines = materialize(bank_lines, "bank-lines")
    payees = match_bank_labels(bank_lines, suppliers).select(
        "libelle_normalise", "fournisseur_id"
    )
    lines = lookup(bank_lines, payees, ["libelle_normalise"]).selectExpr(
        "fournisseur_id",
        "-montant_eur as debt",
        "struct(date_operation, libelle, montant_eur) as line",
    )
    paid_entries = entries.where("statut_paiement = 'PAYEE'").selectExpr(
        "fournisseur_id",
        "montant_ttc_eur as debt",
        "struct(ecriture_id, date_ecriture, montant_ttc_eur) as entry",
    )
    combined = union_all([lines, paid_entries]).selectExpr(
        "*",
        "line is null as is_entry",
        "coalesce(line.date_operation, entry.date_ecriture) as day",
    )
    combined = materialize(combined, "payments")
    match_keys = ["fournisseur_id", "debt"]
    is_matchable = expr(
        "fournisseur_id is not null and debt is not null and day is not null"
    )
    ranked = add_running_total(
        combined.where(is_matchable),
        [*match_keys, "is_entry"],
        ["day", "line", "entry"],
        lit(1),
        "turn",
    )
    paired = ranked.groupBy(*match_keys, "turn").agg(
        F.max("line").alias("line"), F.max("entry").alias("entry")
    )
    status = (
        when(isnull("entry"), "sans_ecriture")
        .when(isnull("line"), "sans_paiement")
        .otherwise("rapproche")
    )
    delay = datediff("line.date_operation", "entry.date_ecriture").alias("delai_jours")
    all_rows = union_all([paired, combined.where(~is_matchable)])
    return all_rows.select(
        status.alias("etat"), "fournisseur_id", "entry.*", "line.*", delay
    )
