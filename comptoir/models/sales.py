"""Sales: clients, orders and the manually maintained discounts that must be fuzzy matched to clients by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from comptoir.functions.numbers import (
    RATE_TYPE,
    cast_if_matches,
    cents_to_euros,
    net_of_discount,
)
from comptoir.functions.text import (
    normalize_status,
    empty_to_null,
    full_match,
    normalize_name,
    trim_upper,
)
from comptoir.functions.times import parse_compact_date, is_day_first
from comptoir.operators.components import connected_components
from comptoir.operators.duplicates import (
    flag_duplicates,
    keep_first,
    keep_last,
    filter_latest_extract,
)
from comptoir.operators.lookup import flag_key_exists, lookup
from comptoir.operators.similarity import (
    find_most_similar,
    find_similar_pairs,
    build_similarity_edges,
)
from comptoir.storage.scratch import materialize

# Minimum trigram similarity for two names to be treated as the same company.
NAME_SIMILARITY_THRESHOLD = 0.5

# Canonical order statuses and the prefix patterns for their variants.
ORDER_STATUSES = {"VALIDEE": ("VAL%",), "LIVREE": ("LIV%",), "ANNULEE": ("ANN%",)}

# A discount rate as a plain number.
_RATE_PATTERN = r"-?[0-9]+\.?[0-9]*"

_CLIENTS_PER_SALT_BUCKET = 1000

CLIENT_TRACKED_COLUMNS = ["clinom", "clivil", "clicp"]


def is_active() -> Column:
    """Return whether an order counts as a sale, i.e. is not cancelled."""
    return col("statut") != "ANNULEE"


def is_current_sheet() -> Column:
    """Return whether a discount row comes from version 4 of the spreadsheet, which supersedes the others."""
    return col("source_file").contains("v4")


def clean_clients(raw_clients: DataFrame) -> DataFrame:
    """Return clients from the latest extract, with trimmed fields and a normalised name for matching."""
    return filter_latest_extract(raw_clients).select(
        "row_id",
        trim_upper("clicod").alias("clicod"),
        trim("clinom").alias("clinom"),
        normalize_name("clinom").alias("clinom_normalise"),
        trim("clivil").alias("clivil"),
        trim("clicp").alias("clicp"),
    )


def flag_duplicate_clients(clients: DataFrame) -> DataFrame:
    """Flag clients with the same normalised name and town as probable duplicates. Merging is left to manual review."""
    return flag_duplicates(
        clients, ["clinom_normalise", "clivil"], "est_doublon_probable"
    )


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Parse order lines into typed columns. Unparseable values become null and no rows are dropped."""
    return raw_orders.select(
        "row_id",
        trim_upper("clicod").alias("clicod"),
        trim("cmdnum").alias("cmdnum"),
        parse_compact_date("cmddat").alias("date_commande"),
        is_day_first("cmddat").alias("date_format_derive"),
        trim("artcod").alias("artcod"),
        cast_if_matches("qtecmd", "-?[0-9]{1,5}", "int").alias("qte_commandee"),
        cents_to_euros("prixun").alias("prix_unitaire_eur"),
        cents_to_euros("mttht").alias("montant_ht_eur"),
        normalize_status("stcmd", ORDER_STATUSES).alias("statut"),
        "source_file",
        "ingested_at",
    )


def flag_unknown_clients(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Flag whether each cleaned order references a current client. Unmatched orders are kept."""
    return flag_key_exists(
        orders.drop("source_file", "ingested_at"), clients, ["clicod"], "client_connu"
    )


def deduplicate_discounts(raw_discounts: DataFrame) -> DataFrame:
    """Keep one row per entered client name, preferring sheet v4 and then the latest row, even if its rate is invalid."""
    precedence = [is_current_sheet(), "ingested_at", "source_file", "row_no"]
    deduped = keep_last(
        raw_discounts.withColumn("client", trim("client")), ["client"], precedence
    )
    return deduped.select(
        col("client").alias("client_nom_saisi"),
        normalize_name("client").alias("client_nom_normalise"),
        full_match("remise", _RATE_PATTERN).alias("remise_valide"),
        cast_if_matches("remise", _RATE_PATTERN, RATE_TYPE).alias("remise_pct"),
        empty_to_null(trim("commentaire")).alias("commentaire"),
        empty_to_null(trim("valable_jusqu_au")).alias("valable_jusquau"),
        col("source_file").alias("source_retenue"),
    )


def build_client_dimension(clients: DataFrame, discounts: DataFrame) -> DataFrame:
    """Enrich each cleaned client with the discount whose name is most similar, if it meets the threshold.

    The similarity score is always included so that near misses can be reviewed. It is null only when
    there is nothing to compare: the client name is null, or there are no valid discounts.
    """
    candidates = _get_discount_candidates(discounts)
    matched = lookup(
        flag_duplicate_clients(clients),
        _match_best_discounts(clients, candidates, 0.0),
        ["clinom_normalise"],
    )
    accepted_match = when(col("score") >= NAME_SIMILARITY_THRESHOLD, col("value"))
    is_comparable = (
        col("clinom").isNotNull() & candidates.select(count("*") > 0).scalar()
    )
    return matched.select(
        "row_id",
        "clicod",
        *CLIENT_TRACKED_COLUMNS,
        "est_doublon_probable",
        accepted_match["remise_pct"].alias("remise_pct"),
        accepted_match["client_nom_saisi"].alias("remise_source_nom"),
        when(is_comparable, coalesce("score", lit(0.0))).alias(
            "remise_score_confiance"
        ),
    )


def client_rates(clients: DataFrame, discounts: DataFrame) -> DataFrame:
    """Compute only the ``remise_pct`` of :func:`build_client_dimension`, skipping the below-threshold match search."""
    best_matches = _match_best_discounts(
        clients, _get_discount_candidates(discounts), NAME_SIMILARITY_THRESHOLD
    )
    return lookup(clients, best_matches, ["clinom_normalise"]).select(
        "row_id", "clicod", "value.remise_pct"
    )


def _get_discount_candidates(discounts: DataFrame) -> DataFrame:
    valid_discounts = discounts.where("remise_valide and client_nom_saisi is not null")
    return valid_discounts.select(
        col("client_nom_normalise").alias("key"),
        struct("client_nom_saisi", "remise_pct").alias("value"),
    )


def _match_best_discounts(
    clients: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    best_matches = find_most_similar(
        clients.select(col("clinom_normalise").alias("key")), candidates, threshold
    )
    return best_matches.withColumnRenamed("key", "clinom_normalise")


def build_order_fact(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the client discount and net amount to each cleaned order. Duplicate client codes use the lowest ``row_id``."""
    rates_by_code = rates.groupBy("clicod").agg(
        min_by("remise_pct", "row_id").alias("remise_pct"),
        lit(True).alias("client_connu"),
    )
    return lookup(orders, rates_by_code, ["clicod"]).select(
        "row_id",
        "cmdnum",
        "clicod",
        "date_commande",
        "artcod",
        "qte_commandee",
        "prix_unitaire_eur",
        "montant_ht_eur",
        "remise_pct",
        net_of_discount("montant_ht_eur", "remise_pct").alias("montant_net_eur"),
        "statut",
        col("client_connu").isNotNull().alias("client_connu"),
        "source_file",
        "ingested_at",
    )


def find_discount_matches(clients: DataFrame, discounts: DataFrame) -> DataFrame:
    """Return, for review, all pairs of a client and a valid discount whose names meet the similarity threshold."""
    clients = clients.select("row_id", "clicod", col("clinom_normalise").alias("key"))
    valid_discounts = discounts.where("remise_valide").withColumnRenamed(
        "client_nom_normalise", "other_key"
    )
    pairs = find_similar_pairs(
        clients,
        valid_discounts.select(col("other_key").alias("key")),
        NAME_SIMILARITY_THRESHOLD,
    )

    # Salt the join key to avoid skew: a common name produces far more pairs than it has input rows.
    bucket_counts = clients.groupBy("key").agg(
        ceil(count("*") / _CLIENTS_PER_SALT_BUCKET).alias("stripes")
    )
    salted_clients = lookup(clients, bucket_counts, ["key"], how="inner").selectExpr(
        "*", "pmod(xxhash64(row_id), stripes) as stripe"
    )
    candidates = lookup(
        pairs.join(valid_discounts, "other_key"), bucket_counts, ["key"], how="inner"
    )
    candidates = candidates.selectExpr(
        "*", "explode(sequence(0, stripes - 1)) as stripe"
    )
    num_partitions = int(clients.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matches = salted_clients.repartition(num_partitions, "key", "stripe").join(
        candidates, ["key", "stripe"]
    )
    return matches.select("row_id", "client_nom_saisi", "clicod", "remise_pct", "score")


def cluster_clients(clients: DataFrame) -> DataFrame:
    """Cluster the clients in each town using the connected components of a name similarity graph.

    Rows with the same town and normalised name form a single node, so duplicates add no edges.
    """
    node_keys = ["clivil", "key"]
    clients = clients.withColumn("key", empty_to_null("clinom_normalise"))
    nodes = (
        clients.dropna(subset="key")
        .groupBy(*node_keys)
        .agg(F.min("row_id").alias("value"), count("*").alias("rows"))
    )
    nodes = materialize(nodes, "client-spellings")
    components = connected_components(
        build_similarity_edges(nodes, ["clivil"], NAME_SIMILARITY_THRESHOLD)
    )

    members = lookup(nodes.withColumnRenamed("value", "node"), components, ["node"])
    members = members.withColumn("component", coalesce("component", "node"))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.sum("rows").alias("cluster_size")
    )
    assignments = lookup(members, clusters, ["component"]).select(
        *node_keys, "cluster_id", "cluster_size"
    )
    return lookup(clients, assignments, node_keys, null_safe=True).select(
        "row_id",
        "clicod",
        coalesce("cluster_id", "row_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def get_client_snapshots(raw_clients: DataFrame) -> DataFrame:
    """Return one raw snapshot per client code and extract, keeping the lowest ``row_id`` among duplicates."""
    snapshots = raw_clients.dropna(subset="clicod").select(
        "clicod",
        col("ingested_at").alias("observed_at"),
        "row_id",
        *CLIENT_TRACKED_COLUMNS,
    )
    return keep_first(snapshots, ["clicod", "observed_at"], ["row_id"]).drop("row_id")


def join_orders_to_client_history(
    orders: DataFrame, client_history: DataFrame
) -> DataFrame:
    """Join each order to the client version valid at the start of the order date (a point-in-time join)."""
    day_start = col("date_commande").cast("timestamp_ntz")
    is_effective = (col("valid_from") <= day_start) & (
        col("valid_to").isNull() | (col("valid_to") > day_start)
    )
    joined = lookup(orders, client_history, ["clicod"], where=is_effective)
    return joined.select(
        "row_id",
        "cmdnum",
        "clicod",
        "date_commande",
        *CLIENT_TRACKED_COLUMNS,
        "valid_from",
    )
