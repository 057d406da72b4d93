"""Support models: a typed fact table built from ticket documents in the legacy and current schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col

from comptoir.functions.numbers import cast_if_matches, zero_if_null
from comptoir.functions.text import empty_to_null
from comptoir.functions.times import parse_iso_timestamp, whole_days_between
from comptoir.sources.documents import with_parsed_json

# The client keys are variants because only that type distinguishes a JSON null from a missing key.
_TICKET_SCHEMA = (
    "struct<client_id variant, customer_ref variant, numero_commande string, categorie string, priorite string,"
    " statut string, date_creation string, date_derniere_maj string, messages array<string>, satisfaction string>"
)


def build_ticket_fact(raw_tickets: DataFrame) -> DataFrame:
    """Build one row per ticket, parsing each document once. Legacy tickets store the client id in ``customer_ref``."""
    ticket = col("ticket")
    flattened = with_parsed_json(
        raw_tickets, "ticket", col("document_json"), _TICKET_SCHEMA
    ).select(
        "ticket_id",
        coalesce(
            ticket["client_id"].cast("string"), ticket["customer_ref"].cast("string")
        ).alias("client_id"),
        (ticket["customer_ref"].isNotNull() & ticket["client_id"].isNull()).alias(
            "schema_ancien"
        ),
        empty_to_null(ticket["numero_commande"]).alias("numero_commande"),
        "ticket.categorie",
        "ticket.priorite",
        "ticket.statut",
        parse_iso_timestamp(ticket["date_creation"], fraction=True).alias(
            "date_creation"
        ),
        parse_iso_timestamp(ticket["date_derniere_maj"], fraction=True).alias(
            "date_derniere_maj"
        ),
        zero_if_null(array_size(ticket["messages"])).alias("nb_messages"),
        cast_if_matches(ticket["satisfaction"], "-?[0-9]+", "int").alias(
            "satisfaction"
        ),
    )
    return flattened.withColumn(
        "delai_resolution_jours",
        whole_days_between("date_creation", "date_derniere_maj"),
    )
