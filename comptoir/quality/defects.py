"""Raw data profiling: source-level rates of the defects that the models clean up."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from comptoir.functions.numbers import (
    cents_to_euros,
    parse_french_amount,
    percentage,
    parse_plain_amount,
)
from comptoir.functions.text import UNKNOWN_STATUS, normalize_status, normalize_siren
from comptoir.functions.times import (
    parse_compact_date,
    parse_french_date,
    is_day_first,
    parse_iso_timestamp,
)
from comptoir.models.marketing import SEND_STATUSES
from comptoir.models.sales import ORDER_STATUSES
from comptoir.operators.frames import explode_rows, union_all
from comptoir.sources.systems import RawData


def compute_defect_rates(raw: RawData) -> DataFrame:
    """Compute the rate of each defect per raw table, scanning each table once without shuffling its rows."""
    counts = union_all(
        _count_defects(name, raw.read(name), conditions)
        for name, conditions in _get_defect_conditions().items()
    )
    return counts.withColumn("pct_affected", percentage("nb_affected", "nb_rows", 2))


def _get_defect_conditions() -> dict[str, dict[str, Column]]:
    return {
        "ventes_commandes": {
            "day-first date": is_day_first("cmddat"),
            "no usable date": parse_compact_date("cmddat").isNull(),
            "no usable amount": cents_to_euros("mttht").isNull(),
            "unknown status": normalize_status("stcmd", ORDER_STATUSES)
            == UNKNOWN_STATUS,
        },
        "finance_ecritures": {
            "decimal comma": col("montant_ttc").contains(","),
            "no usable amount": parse_french_amount("montant_ttc").isNull(),
            "no supplier": isnull("fournisseur_id"),
        },
        "finance_releve_bancaire": {
            "no usable date": parse_french_date("date_operation").isNull(),
            "no usable amount": parse_french_amount("montant").isNull(),
        },
        "finance_factures_recues": {
            "no company number": normalize_siren("fournisseur_siren").isNull(),
            "no usable amount": parse_plain_amount("montant_ttc").isNull(),
        },
        "marketing_envois": {
            "unknown status": normalize_status("statut", SEND_STATUSES)
            == UNKNOWN_STATUS,
            "no contact": isnull("contact_id"),
        },
        "marketing_evenements_web": {
            "no usable time": parse_iso_timestamp("horodatage").isNull(),
            "no session": isnull("session_id"),
        },
    }


def _count_defects(
    table_name: str, df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    counts = (
        {"defect": defect, "nb_affected": count_if(condition)}
        for defect, condition in conditions.items()
    )
    return df.select(
        lit(table_name).alias("raw_table"),
        explode_rows(*counts),
        count("*").alias("nb_rows"),
    )
