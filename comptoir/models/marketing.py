"""Marketing: contacts, campaigns, sends, web events and the metrics reported by the email provider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    trim,
    when,
)

from comptoir.functions.text import normalize_status, trim_lower
from comptoir.functions.times import as_date, parse_iso_timestamp
from comptoir.operators.duplicates import flag_duplicates, filter_latest_extract
from comptoir.operators.lookup import flag_key_exists, lookup

# Canonical send statuses and the patterns for their French and English variants.
SEND_STATUSES = {
    "ENVOYE": ("ENVOYE%", "SENT"),
    "OUVERT": ("OUVERT%", "OPEN%"),
    "CLIQUE": ("CLIQUE%", "CLICK%"),
    "DESABONNE": ("DESABONNE%", "UNSUB%"),
}

# The first character of an accented letter whose UTF-8 bytes were decoded as Latin-1.
_MOJIBAKE_MARKER = "Ã"

CONTACT_TRACKED_COLUMNS = ["email", "prenom", "nom"]


def is_click() -> Column:
    return col("statut") == "CLIQUE"


def clean_contacts(raw_contacts: DataFrame) -> DataFrame:
    """Return the normalised contacts from the latest extract."""
    return normalise_contacts(filter_latest_extract(raw_contacts))


def normalise_contacts(contacts: DataFrame) -> DataFrame:
    """Normalise email addresses. Last names with encoding errors are flagged but not repaired."""
    return contacts.select(
        "contact_id",
        trim_lower("email").alias("email_normalise"),
        "prenom",
        "nom",
        col("nom").contains(_MOJIBAKE_MARKER).alias("nom_encodage_suspect"),
        "date_creation",
    )


def build_contact_dimension(contacts: DataFrame) -> DataFrame:
    """Flag contacts that share an email address as probable duplicates."""
    return flag_duplicates(contacts, ["email_normalise"], "contact_doublon_probable")


def get_contact_snapshots(raw_contacts: DataFrame) -> DataFrame:
    """Return the raw snapshot of each contact from every extract."""
    return raw_contacts.select(
        "contact_id",
        col("ingested_at").alias("observed_at"),
        *CONTACT_TRACKED_COLUMNS,
        "date_creation",
    )


def clean_campaigns(raw_campaigns: DataFrame) -> DataFrame:
    """Trim each campaign's name, channel and UTM tag, and drop the ingestion metadata."""
    trimmed_cols = {
        name: trim(name) for name in ("nom", "type_campagne", "utm_campaign")
    }
    return raw_campaigns.withColumns(trimmed_cols).drop("source_file", "ingested_at")


def clean_sends(raw_sends: DataFrame) -> DataFrame:
    """Normalise French and English send statuses to their canonical values."""
    status = normalize_status("statut", SEND_STATUSES)
    return raw_sends.select(
        "envoi_id", "contact_id", "campagne_id", "date_envoi", status.alias("statut")
    )


def build_send_fact(
    sends: DataFrame, contacts: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Enrich every cleaned send with its campaign name and a flag for whether the contact is known."""
    campaign_names = campaigns.groupBy("campagne_id").agg(
        F.min("nom").alias("campagne_nom")
    )
    enriched = lookup(
        flag_key_exists(sends, contacts, ["contact_id"], "contact_connu"),
        campaign_names,
        ["campagne_id"],
    )
    return enriched.select(
        "envoi_id",
        "contact_id",
        "contact_connu",
        "campagne_id",
        "campagne_nom",
        "date_envoi",
        "statut",
    )


def deduplicate_web_events(raw_events: DataFrame) -> DataFrame:
    """Remove duplicate raw events caused by browser retries, keeping the earliest ingestion time."""
    dedup_keys = raw_events.drop("source_file", "ingested_at").columns
    return raw_events.groupBy(*dedup_keys).agg(
        F.min("ingested_at").alias("first_ingested_at")
    )


def clean_web_events(raw_events: DataFrame) -> DataFrame:
    """Parse event timestamps and normalise UTM tags. Only the known typo ``emial`` is corrected."""
    utm_source = trim_lower("contexte_utm_source")
    return raw_events.select(
        "session_id",
        "contact_id",
        "type_evenement",
        parse_iso_timestamp("horodatage").alias("horodatage"),
        when(utm_source == "emial", "email")
        .otherwise(utm_source)
        .alias("utm_source_normalise"),
        trim_lower("contexte_utm_medium").alias("utm_medium_normalise"),
        col("contexte_utm_campaign").alias("utm_campaign"),
        col("contexte_page").alias("page"),
    )


def clean_web_events_after(raw_events: DataFrame, cursor: Column) -> DataFrame:
    """Return the rows of :func:`clean_web_events` whose timestamp is after the cursor.

    Valid timestamps sort lexicographically, so a string filter can be pushed down to the scan to skip earlier days.
    """
    recent_events = raw_events.where(
        col("horodatage") >= as_date(cursor).cast("string")
    )
    return clean_web_events(recent_events).where(col("horodatage") > cursor)


def build_web_event_fact(events: DataFrame, contacts: DataFrame) -> DataFrame:
    """Flag whether each event references a known contact. Anonymous events are treated as valid."""
    flagged = flag_key_exists(events, contacts, ["contact_id"], "contact_connu")
    return flagged.withColumn(
        "contact_connu", col("contact_connu") | isnull("contact_id")
    )


def campaign_performance(provider_stats: DataFrame, sends: DataFrame) -> DataFrame:
    """Compare the email provider's metrics with counts recomputed from the sends. A click also counts as an open."""
    send_counts = sends.groupBy("campagne_id").agg(
        count("*").alias("envoyes_calcules"),
        count_if(col("statut").isin("OUVERT", "CLIQUE")).alias("ouverts_calcules"),
        count_if(is_click()).alias("clics_calcules"),
    )
    joined = lookup(
        provider_stats.drop("account", "pull", "source_file", "ingested_at"),
        send_counts,
        ["campagne_id"],
    )
    return joined.withColumn(
        "coherent_avec_mysql", col("envoyes") == col("envoyes_calcules")
    )


def get_engaged_contacts(sends: DataFrame) -> DataFrame:
    """Return the contacts who clicked at least once and never unsubscribed.

    If any unsubscribe has a null ``contact_id``, the result is empty, since it could belong to any contact.
    """
    is_unsubscribe = col("statut") == "DESABONNE"
    no_anonymous_unsubscribes = (
        sends.where(isnull("contact_id")).select(count_if(is_unsubscribe) == 0).scalar()
    )
    interactions = sends.where(isnotnull("contact_id") & (is_click() | is_unsubscribe))
    per_contact = interactions.groupBy("contact_id").agg(
        bool_and(is_click()).alias("only_clicked")
    )
    return per_contact.where(col("only_clicked") & no_anonymous_unsubscribes).select(
        "contact_id"
    )
