"""Stock reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, when

from comptoir.functions.numbers import fraction_where
from comptoir.models.cross_domain import aggregate_by_month
from comptoir.operators.frames import join_aggregates, get_top_n

# Maps each movement type to the output column for its total quantity.
_QUANTITY_COLUMNS = {
    "ENTREE": "qte_entrees",
    "SORTIE": "qte_sorties",
    "INVENTAIRE": "qte_inventaire",
}


def scorecard(articles: DataFrame, movements: DataFrame) -> DataFrame:
    """Count articles that are out of stock or below their reorder level, and sum quantities by movement type."""
    alerts = articles.agg(
        F.count("*").alias("nb_articles"),
        count_if("stock_negatif").alias("nb_ruptures"),
        count_if("sous_seuil_reappro").alias("nb_sous_seuil"),
        fraction_where("stock_negatif").alias("part_ruptures"),
    )
    return join_aggregates([alerts, movements.agg(*_sum_quantities_by_type())])


def get_lowest_stock_articles(articles: DataFrame, count: int = 10) -> DataFrame:
    """Return the articles with the lowest stock, ignoring null quantities."""
    known_stock = articles.where("quantite_stock is not null").select(
        "article_id", "libelle", "emplacement", "quantite_stock", "seuil_reappro"
    )
    return get_top_n(
        known_stock, [asc("quantite_stock"), asc("article_id")], count, "rang"
    )


def pivot_monthly_movements(movements: DataFrame) -> DataFrame:
    """Pivot inbound, outbound and adjustment quantities into columns for each article and month."""
    monthly = aggregate_by_month(
        movements,
        "date_mouvement",
        F.count("*").alias("nb_mouvements"),
        *_sum_quantities_by_type(),
        also=["article_id"],
    )
    return monthly.select(
        "article_id", "mois", "nb_mouvements", *_QUANTITY_COLUMNS.values()
    )


def _sum_quantities_by_type() -> list[Column]:
    movement_type = col("type_mouvement")
    quantity = col("quantite")
    return [
        F.sum(when(movement_type == value, quantity)).alias(name)
        for value, name in _QUANTITY_COLUMNS.items()
    ]
