"""Support reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from comptoir.functions.numbers import zero_if_null, safe_divide
from comptoir.functions.times import as_date
from comptoir.models.cross_domain import SALES_PERIOD, aggregate_by_month
from comptoir.operators.frames import explode_rows, union_all
from comptoir.operators.lookup import flag_key_exists

OPEN_STATUSES = ("ouvert", "en_cours")

# Maps each aggregation level of the scorecard to its grouping columns.
_GROUPING_SETS = {
    "total": [],
    "categorie": ["categorie"],
    "statut_priorite": ["statut", "priorite"],
}


def scorecard(tickets: DataFrame) -> DataFrame:
    """Compute open tickets, average resolution time, average satisfaction and the legacy-schema rate.

    All three aggregation levels are rolled up from a single pass over the tickets.
    """
    dimensions = ["categorie", "statut", "priorite"]
    additive_measures = {
        "nb_tickets": count("*"),
        "nb_ouverts": count_if(col("statut").isin(*OPEN_STATUSES)),
        "days": F.sum("delai_resolution_jours"),
        "resolved": count("delai_resolution_jours"),
        "points": F.sum("satisfaction"),
        "rated": count("satisfaction"),
        "old": count_if("schema_ancien"),
    }
    subtotals = tickets.groupBy(*dimensions).agg(
        *(measure.alias(name) for name, measure in additive_measures.items())
    )
    sums = [zero_if_null(F.sum(name)).alias(name) for name in additive_measures]
    rollups = union_all(
        subtotals.groupBy(*keys).agg(lit(level).alias("niveau"), *sums)
        for level, keys in _GROUPING_SETS.items()
    )
    return rollups.select(
        "niveau",
        *dimensions,
        "nb_tickets",
        "nb_ouverts",
        safe_divide("days", "resolved").alias("delai_moyen_jours"),
        safe_divide("points", "rated").alias("satisfaction_moyenne"),
        safe_divide("old", "nb_tickets").alias("part_schema_ancien"),
    )


def compute_daily_backlog(tickets: DataFrame) -> DataFrame:
    """Count tickets created and resolved per day, and compute the running backlog.

    The unpartitioned window runs over daily aggregates rather than individual tickets.
    """
    events = explode_rows(
        {"date_jour": as_date("date_creation"), "created": True},
        {"date_jour": as_date("date_derniere_maj"), "created": False},
    )
    daily_counts = (
        tickets.select(events)
        .dropna(subset="date_jour")
        .groupBy("date_jour")
        .agg(
            count_if("created").alias("nb_crees"),
            count_if(~col("created")).alias("nb_resolus"),
        )
    )
    return daily_counts.withColumn(
        "backlog",
        F.sum(col("nb_crees") - col("nb_resolus")).over(Window.orderBy("date_jour")),
    )


def count_order_references(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Count tickets with an order number, and those matching an existing order, per month of the sales period."""
    order_tickets = tickets.where(
        isnotnull("numero_commande") & as_date("date_creation").between(*SALES_PERIOD)
    )
    flagged = flag_key_exists(
        order_tickets.withColumnRenamed("numero_commande", "cmdnum"),
        orders,
        ["cmdnum"],
        "found",
    )
    monthly = aggregate_by_month(
        flagged,
        "date_creation",
        count("*").alias("nb_cites"),
        count_if("found").alias("nb_retrouves"),
    )
    return monthly.withColumn("taux_retrouves", safe_divide("nb_retrouves", "nb_cites"))
