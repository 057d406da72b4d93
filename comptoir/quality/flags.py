"""Data quality flag rates and drift detection."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, expr, lit, when

from comptoir.functions.numbers import zero_if_null, percentage, safe_divide
from comptoir.operators.frames import union_all


class QualityFlag(NamedTuple):
    """A model's quality flag: ``flagged`` is its SQL predicate; ``key`` and ``shown`` are the columns reported."""

    domaine: str
    flag: str
    description: str
    severite: str
    model: str
    flagged: str
    key: str
    shown: str


DUPLICATE_CLIENTS = QualityFlag(
    domaine="Ventes",
    flag="est_doublon_probable",
    description="Another client has the same name and town.",
    severite="informatif",
    model="stage_clients",
    flagged="est_doublon_probable",
    key="row_id",
    shown="clinom",
)
INVALID_COMPANY_NUMBERS = QualityFlag(
    domaine="Finance",
    flag="siren_valide",
    description="The supplier's company number is absent or is not nine digits.",
    severite="structurel",
    model="dim_supplier",
    flagged="siren_valide is not true",
    key="fournisseur_id",
    shown="siren_normalise",
)
UNKNOWN_SUPPLIERS = QualityFlag(
    domaine="Finance",
    flag="fournisseur_connu",
    description="The ledger entry names no current supplier.",
    severite="structurel",
    model="fact_ledger_entries",
    flagged="not fournisseur_connu",
    key="ecriture_id",
    shown="fournisseur_id",
)
DUPLICATE_CONTACTS = QualityFlag(
    domaine="Marketing",
    flag="contact_doublon_probable",
    description="Another contact has the same email address.",
    severite="informatif",
    model="dim_contact",
    flagged="contact_doublon_probable",
    key="contact_id",
    shown="email_normalise",
)
QUALITY_FLAGS = (
    DUPLICATE_CLIENTS,
    INVALID_COMPANY_NUMBERS,
    UNKNOWN_SUPPLIERS,
    DUPLICATE_CONTACTS,
)

# Metrics monitored for drift, each with its flag and baseline percentage.
DRIFT_BASELINES = {
    "clients_doublons": (DUPLICATE_CLIENTS, Decimal("8.9")),
    "siren_invalide": (INVALID_COMPANY_NUMBERS, Decimal("1.3")),
    "contacts_doublons": (DUPLICATE_CONTACTS, Decimal("5.8")),
}
DRIFT_TOLERANCE_POINTS = 10


def summarise_flags(model: Callable[[str], DataFrame]) -> DataFrame:
    """Return one row per flag, with its severity and the percentage of rows flagged."""
    counts = union_all(_count_flagged_rows(model, flag) for flag in QUALITY_FLAGS)
    flagged_pct = percentage("lignes_flaguees", "lignes_totales", 2)
    return counts.select(
        concat_ws(".", "domaine", "flag").alias("flag_id"),
        "*",
        flagged_pct.alias("pct_flague"),
    )


def get_flagged_records(model: Callable[[str], DataFrame]) -> DataFrame:
    """Return the records flagged in :func:`summarise_flags` and their offending values, for data steward review."""
    return union_all(
        model(flag.model)
        .where(flag.flagged)
        .select(
            lit(f"{flag.domaine}.{flag.flag}").alias("flag_id"),
            lit(flag.severite).alias("severite"),
            col(flag.key).alias("record_id"),
            col(flag.shown).cast("string").alias("valeur"),
        )
        for flag in QUALITY_FLAGS
    )


def compute_conformity_rates(flag_summary: DataFrame) -> DataFrame:
    """Compute the share of unflagged rows per domain and overall ('Total'), as a ratio of sums."""
    totals = flag_summary.rollup("domaine").agg(
        *(F.sum(name).alias(name) for name in ("lignes_totales", "lignes_flaguees"))
    )
    return totals.fillna({"domaine": "Total"}).withColumn(
        "part_conforme", 1 - safe_divide("lignes_flaguees", "lignes_totales")
    )


def detect_drift(model: Callable[[str], DataFrame]) -> DataFrame:
    """Compare each monitored metric with its baseline, marking it DERIVE if the deviation exceeds the tolerance."""
    pct_type = "decimal(5,1)"
    metrics = union_all(
        _count_flagged_rows(model, flag).select(
            lit(name).alias("indicateur"),
            zero_if_null(percentage("lignes_flaguees", "lignes_totales", 1))
            .cast(pct_type)
            .alias("mesure_pct"),
            lit(baseline).cast(pct_type).alias("reference_pct"),
        )
        for name, (flag, baseline) in DRIFT_BASELINES.items()
    )
    deviation = F.abs(col("mesure_pct") - col("reference_pct")).cast(pct_type)
    return metrics.withColumns(
        {
            "ecart_points": deviation,
            "statut": when(deviation > DRIFT_TOLERANCE_POINTS, "DERIVE").otherwise(
                "OK"
            ),
        }
    )


def _count_flagged_rows(
    model: Callable[[str], DataFrame], flag: QualityFlag
) -> DataFrame:
    labels = (
        lit(getattr(flag, name)).alias(name)
        for name in ("domaine", "flag", "description", "severite")
    )
    return model(flag.model).select(
        *labels,
        count("*").alias("lignes_totales"),
        count_if(expr(flag.flagged)).alias("lignes_flaguees"),
    )
