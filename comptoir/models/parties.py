"""Entity resolution of clients, suppliers and contacts into parties, and the revenue attribution built on it.

The source systems share no key, and a false match would attribute revenue to the wrong campaign. Records are
therefore linked by exact matches only, and ambiguous keys that match several companies are ignored:

1. Clients are the same company if they share a code; or a name and town; or the SIREN on their billing
   profiles plus either a town or a name prefix, since SIRENs are sometimes copied from other profiles.
2. A supplier is linked to the client company with its SIREN if there is exactly one, else to suppliers sharing it.
3. Contacts with the same personal email address are one person, linked to a company by the highest-priority
   match in :data:`_MATCH_KEYS`. A person never causes two companies to merge.

A ``party_id`` is derived from business keys, so it is stable across reloads of the same data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    explode,
    explode_outer,
    left,
    lit,
    max_by,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
)

from comptoir.functions.numbers import total
from comptoir.functions.text import (
    normalize_siren,
    empty_to_null,
    fold_accents,
    trim_lower,
    full_match,
    normalize_name,
    trim_upper,
)
from comptoir.models.marketing import is_click
from comptoir.models.sales import is_active
from comptoir.operators.components import connected_components
from comptoir.operators.frames import union_all
from comptoir.operators.lookup import lookup
from comptoir.operators.nearest import join_as_of
from comptoir.storage.scratch import materialize

# French legal form suffixes at the end of a normalised name.
_LEGAL_FORM_PATTERN = r"(?<=...)(?:SA|SARL|SAS|SASU|EURL|SNC|SCI)\z"

# Role-based email addresses, which do not identify a person.
_SHARED_MAILBOX_PATTERN = r"\A(?:accueil|contact|info|noreply|no-reply)@"

# Keys that match a person to a company, in priority order: a billing profile email, then the declared employer.
_MATCH_KEYS = (
    ["email"],
    ["number"],
    ["company", "postcode"],
    ["first_word", "postcode"],
    ["company"],
)


def build_party_dimension(members: DataFrame) -> DataFrame:
    """Add the party size and a multi-domain flag to the output of :func:`resolve_party_members`."""
    party_stats = members.groupBy("party_id").agg(
        count("*").alias("party_size"),
        (F.min("type_tiers") < F.max("type_tiers")).alias("multi_domaine"),
    )
    return lookup(members, party_stats, ["party_id"])


def resolve_party_members(
    clients: DataFrame,
    billing_profiles: DataFrame,
    suppliers: DataFrame,
    contacts: DataFrame,
    declarations: DataFrame,
) -> DataFrame:
    """Assign each record a ``party_id``: the lowest ``record_id`` of its party's clients, else suppliers, else contacts."""
    client_parties = materialize(
        _resolve_client_parties(clients, billing_profiles), "client-parties"
    )
    companies = union_all(
        [
            client_parties,
            materialize(
                _resolve_supplier_parties(suppliers, client_parties), "supplier-parties"
            ),
        ]
    )
    contact_parties = _resolve_contact_parties(contacts, declarations, companies)
    columns = ["party_id", "record_id", "type_tiers", "source_id", "cle_metier", "nom"]
    return materialize(
        companies.select(*columns).distinct().union(contact_parties.select(*columns)),
        "parties",
    )


def attribute_orders_to_last_click(
    orders: DataFrame, sends: DataFrame, members: DataFrame
) -> DataFrame:
    """Attribute each active order to the last click, on or before its date, by any contact in the client's party."""
    client_parties = members.where("type_tiers = 'client'").groupBy(
        col("cle_metier").alias("clicod")
    )
    client_parties = client_parties.agg(
        _single_value_or_null("party_id").alias("party_id")
    )
    contact_parties = members.where("type_tiers = 'contact'").select(
        col("source_id").alias("contact_id"), "party_id"
    )
    clicks = lookup(
        sends.where(is_click()).dropna(subset="campagne_id"),
        contact_parties,
        ["contact_id"],
        how="inner",
    )
    attributed = join_as_of(
        lookup(orders.where(is_active()), client_parties, ["clicod"]),
        clicks.select("party_id", "date_envoi", "envoi_id", "campagne_id"),
        ["party_id"],
        date="date_commande",
        candidate_date="date_envoi",
    )
    delay = datediff("date_commande", "date_envoi").alias("delai_jours")
    return attributed.select(
        "row_id",
        "date_commande",
        "montant_ht_eur",
        "party_id",
        "envoi_id",
        "campagne_id",
        delay,
    )


def aggregate_campaign_revenue(attributed_orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by campaign. Unattributed orders are grouped under a null campaign."""
    measures = count("*").alias("nb_commandes"), total("montant_ht_eur").alias("ca_ht")
    return attributed_orders.groupBy("campagne_id").agg(*measures)


def _resolve_client_parties(
    clients: DataFrame, billing_profiles: DataFrame
) -> DataFrame:
    """Assign a ``party_id`` to each client, returning one row per client and billing profile."""
    fallback_key = concat(lit("?"), md5(concat_ws("|", "clinom", "clivil", "clicp")))
    billing_details = billing_profiles.select(
        empty_to_null(trim_upper("clicod")).alias("cle_metier"),
        _parse_siren("siren"),
        "emails",
    )
    records = clients.select(
        *_build_record_columns(
            "client",
            coalesce(empty_to_null("clicod"), fallback_key),
            "row_id",
            "clicod",
            col("clinom"),
        ),
        *_build_company_name_keys("clinom"),
        _normalise_match_key("clivil").alias("town"),
        empty_to_null("clicp").alias("postcode"),
    )
    records = materialize(
        records.join(billing_details, "cle_metier", "left"), "client-records"
    )

    match_keys = array(
        _build_composite_key(lit("place"), _normalise_match_key("nom"), "town"),
        _build_composite_key(lit("number in town"), "number", "town"),
        _build_composite_key(lit("number and name"), "number", left("company", lit(4))),
    )
    record_keys = records.select(
        col("record_id").alias("a"), explode(array_compact(match_keys)).alias("clue")
    )
    edges = lookup(
        record_keys, record_keys.groupBy("clue").agg(F.min("a").alias("b")), ["clue"]
    ).where("a != b")
    components = connected_components(edges).withColumnRenamed("node", "record_id")
    components = lookup(
        components,
        components.groupBy("component").agg(F.min("record_id").alias("party_id")),
        ["component"],
    )
    return lookup(records, components, ["record_id"]).withColumn(
        "party_id", coalesce("party_id", "record_id")
    )


def _resolve_supplier_parties(
    suppliers: DataFrame, client_parties: DataFrame
) -> DataFrame:
    records = suppliers.select(
        *_build_record_columns(
            "fournisseur",
            "fournisseur_id",
            "fournisseur_id",
            "siren_normalise",
            col("raison_sociale"),
        ),
        *_build_company_name_keys("raison_sociale"),
        _parse_siren("siren_normalise"),
    )
    candidates = union_all(
        [
            client_parties.select("number", "party_id"),
            records.select("number", "record_id"),
        ]
    )
    party_by_siren = candidates.groupBy("number").agg(
        coalesce(_single_value_or_null("party_id"), F.min("record_id")).alias(
            "party_id"
        )
    )
    return lookup(records, party_by_siren, ["number"]).withColumn(
        "party_id", coalesce("party_id", "record_id")
    )


def _resolve_contact_parties(
    contacts: DataFrame, declarations: DataFrame, companies: DataFrame
) -> DataFrame:
    email = col("email_normalise")
    full_name = empty_to_null(concat_ws(" ", "prenom", "nom"))
    records = contacts.select(
        *_build_record_columns(
            "contact", "contact_id", "contact_id", "email_normalise", full_name
        ),
        when(email.like("_%@_%") & ~email.rlike(_SHARED_MAILBOX_PATTERN), email).alias(
            "email"
        ),
    ).withColumn("person", coalesce("email", "record_id"))
    employers = declarations.select(
        col("contact_id").alias("source_id"),
        "declaration_id",
        *_build_company_name_keys("societe.nom"),
        _parse_siren("societe.siren"),
        empty_to_null(trim("societe.code_postal")).alias("postcode"),
    )

    match_keys = posexplode(
        array(*(_build_composite_key(*parts) for parts in _MATCH_KEYS))
    ).alias("rank", "clue")
    company_keys = companies.withColumn(
        "email", explode_outer(transform("emails", trim_lower))
    ).select("party_id", match_keys)
    company_keys = (
        company_keys.dropna()
        .groupBy("rank", "clue")
        .agg(_single_value_or_null("party_id").alias("party_id"))
        .dropna()
    )
    contact_keys = (
        records.join(employers, "source_id", "left")
        .select("person", "declaration_id", match_keys)
        .dropna(subset="clue")
    )
    matches = lookup(contact_keys, company_keys, ["rank", "clue"], how="inner")
    best_match = max_by("party_id", struct(-col("rank"), "declaration_id", "party_id"))
    by_person = union_all([matches, records.select("person", "record_id")]).groupBy(
        "person"
    )
    return lookup(
        records,
        by_person.agg(coalesce(best_match, F.min("record_id")).alias("party_id")),
        ["person"],
    )


def _build_record_columns(
    party_type: str,
    key: Column | str,
    source_id_col: str,
    business_key_col: str,
    name: Column,
) -> list[Column]:
    return [
        _build_composite_key(lit(party_type), key).alias("record_id"),
        lit(party_type).alias("type_tiers"),
        col(source_id_col).alias("source_id"),
        col(business_key_col).alias("cle_metier"),
        name.alias("nom"),
    ]


def _build_company_name_keys(name_col: str) -> list[Column]:
    """Return two normalised match keys: the company name without its legal form, and its first word."""
    first_word = _normalise_match_key(regexp_extract(name_col, r"\S+", 0))
    return [
        regexp_replace(_normalise_match_key(name_col), _LEGAL_FORM_PATTERN, "").alias(
            "company"
        ),
        first_word.alias("first_word"),
    ]


def _parse_siren(siren_col: str) -> Column:
    return when(
        full_match(normalize_siren(siren_col), "[0-9]{9}"), normalize_siren(siren_col)
    ).alias("number")


def _single_value_or_null(col_name: str) -> Column:
    """Aggregate a column to its only distinct non-null value, or to null if there are several."""
    return when(F.min(col_name) == F.max(col_name), F.min(col_name))


def _normalise_match_key(text: Column | str) -> Column:
    return empty_to_null(normalize_name(fold_accents(text)))


def _build_composite_key(
    first_part: Column | str, *other_parts: Column | str
) -> Column:
    """Concatenate the parts with colons. The result is null if any part is null."""
    return concat(
        first_part, *(token for part in other_parts for token in (lit(":"), part))
    )
