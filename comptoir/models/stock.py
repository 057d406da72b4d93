"""Stock models: the article dimension and deduplicated warehouse movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from comptoir.functions.numbers import zero_if_null
from comptoir.operators.running import add_running_total

# Source-to-target mapping of a movement's natural key. Rows that match on all five columns are duplicate scans.
MOVEMENT_COLUMNS = {
    "artcod": "article_id",
    "type_mvt": "type_mouvement",
    "quantite": "quantite",
    "date_mvt": "date_mouvement",
    "source_mvt": "source_mouvement",
}


def build_article_dimension(raw_articles: DataFrame) -> DataFrame:
    """Build the article dimension with alert flags. Negative stock needs investigation, so it is never corrected."""
    stock = col("quantite_stock")
    return raw_articles.select(
        col("artcod").alias("article_id"),
        "libelle",
        "emplacement",
        "seuil_reappro",
        stock,
        (stock < 0).alias("stock_negatif"),
        (stock < col("seuil_reappro")).alias("sous_seuil_reappro"),
    )


def build_movement_fact(raw_movements: DataFrame) -> DataFrame:
    """Deduplicate scans into one row per movement, keeping the lowest id."""
    key_cols = list(MOVEMENT_COLUMNS.values())
    scans = raw_movements.withColumnsRenamed(MOVEMENT_COLUMNS)
    return (
        scans.groupBy(*key_cols)
        .agg(F.min("mvtid").alias("mouvement_id"))
        .select("mouvement_id", *key_cols)
    )


def stock_delta() -> Column:
    """Return a movement's signed stock change. Inventory adjustments are already signed."""
    movement_type = col("type_mouvement")
    qty = col("quantite").cast("bigint")
    return zero_if_null(
        when(movement_type.isin("ENTREE", "INVENTAIRE"), qty).when(
            movement_type == "SORTIE", -qty
        )
    )


def compute_running_balance(movements: DataFrame) -> DataFrame:
    """Compute each article's balance after every dated movement, flagging movements that turn it negative."""
    valid_movements = movements.where(
        "article_id is not null and date_mouvement is not null"
    )
    deltas = valid_movements.select(
        "mouvement_id", "article_id", "date_mouvement", stock_delta().alias("variation")
    )
    totals = add_running_total(
        deltas,
        ["article_id"],
        ["date_mouvement", "mouvement_id"],
        col("variation"),
        "solde",
    )
    return totals.withColumn(
        "passe_en_negatif", expr("solde < 0 and solde - variation >= 0")
    )


def compute_level_deltas(movements: DataFrame) -> DataFrame:
    """Convert each movement into a partial stock level for its article."""
    return movements.select(
        "article_id",
        lit(1).alias("nb_mouvements"),
        stock_delta().alias("solde"),
        (stock_delta() < 0).alias("solde_negatif"),
        col("date_mouvement").alias("dernier_mouvement"),
    )


def merge_partial_levels(partial_levels: DataFrame) -> DataFrame:
    """Aggregate partial stock levels into one row per article. The inputs must cover disjoint sets of movements."""
    return partial_levels.groupBy("article_id").agg(
        F.sum("nb_mouvements").alias("nb_mouvements"),
        F.sum("solde").alias("solde"),
        (F.sum("solde") < 0).alias("solde_negatif"),
        F.max("dernier_mouvement").alias("dernier_mouvement"),
    )
