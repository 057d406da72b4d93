"""Cross-domain models: the date dimension, the sales budget and activity by period.

Each fact table is aggregated before joining, so result sizes are bounded by the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_format,
    isnull,
    lit,
    quarter,
    rpad,
    try_divide,
    when,
    year,
)

from comptoir.functions.numbers import AMOUNT_TYPE, TOTAL_TYPE, total
from comptoir.functions.times import format_month, month_start
from comptoir.models.marketing import is_click
from comptoir.models.sales import is_active
from comptoir.operators.frames import create_literal_df, join_aggregates

DEFAULT_CALENDAR_RANGE = date(2025, 12, 1), date(2026, 9, 30)

# The period that the sales export and the budget cover.
SALES_PERIOD = date(2026, 1, 1), date(2026, 8, 31)

# The sales budget: units per month, all at the same mean price.
BUDGET_QUANTITIES = {
    "2026-01": 3500,
    "2026-02": 3780,
    "2026-03": 4082,
    "2026-04": 4409,
    "2026-05": 4762,
    "2026-06": 5143,
    "2026-07": 5554,
    "2026-08": 5999,
}
BUDGET_MEAN_PRICE = Decimal("255.00")
BUDGET_SCHEMA = f"mois string, budget_qte bigint, budget_prix_moyen {AMOUNT_TYPE}"


def calendar(
    spark: SparkSession, date_range: tuple[date, date] = DEFAULT_CALENDAR_RANGE
) -> DataFrame:
    """Build the date dimension, with one row per day in the inclusive range. The date itself is the join key."""
    start_date, end_date = date_range
    day = date_add(lit(start_date), col("id").cast("int"))
    weekday = F.weekday(day) + 1
    return spark.range(0, (end_date - start_date).days + 1, numPartitions=1).select(
        day.alias("date_jour"),
        year(day).alias("annee"),
        F.month(day).alias("mois"),
        rpad(date_format(day, "MMMM"), 9, " ").alias("nom_mois"),
        quarter(day).alias("trimestre"),
        weekday.alias("jour_semaine"),
        (weekday >= 6).alias("est_weekend"),
    )


def sales_budget(spark: SparkSession) -> DataFrame:
    """Return the budgeted quantity and mean price for each month."""
    rows = (
        (month, quantity, BUDGET_MEAN_PRICE)
        for month, quantity in BUDGET_QUANTITIES.items()
    )
    return create_literal_df(spark, rows, BUDGET_SCHEMA)


def aggregate_by_month(
    df: DataFrame, date_col: str, *measures: Column, also: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by month (``mois``) and the columns in ``also``. Null dates are grouped under a null month."""
    return (
        df.groupBy(month_start(date_col).alias("mois"), *also)
        .agg(*measures)
        .withColumn("mois", format_month("mois"))
    )


def budget_variance(orders: DataFrame, budget: DataFrame) -> DataFrame:
    """Split each month's budget variance into a volume effect and a price effect.

    The price effect, (mean price - budget price) x quantity, is computed without division, so
    the two effects add up exactly to the total variance.
    """
    measures = F.sum("qte_commandee").alias("qte_reelle"), total(
        "montant_ht_eur"
    ).alias("ca_reel")
    actuals = aggregate_by_month(orders.where(is_active()), "date_commande", *measures)
    quantity = col("qte_reelle")
    revenue = col("ca_reel")
    budget_price = col("budget_prix_moyen")
    volume_effect = ((quantity - col("budget_qte")) * budget_price).cast(TOTAL_TYPE)
    price_effect = when(quantity != 0, revenue - quantity * budget_price).cast(
        TOTAL_TYPE
    )
    return actuals.join(budget, "mois").select(
        "mois",
        quantity,
        "budget_qte",
        F.round(try_divide(revenue, quantity), 2)
        .cast(AMOUNT_TYPE)
        .alias("prix_reel_moyen"),
        budget_price,
        revenue,
        (col("budget_qte") * budget_price).cast(TOTAL_TYPE).alias("ca_budget"),
        volume_effect.alias("ecart_volume"),
        price_effect.alias("ecart_prix"),
        (volume_effect + price_effect).cast(TOTAL_TYPE).alias("ecart_total"),
    )


def monthly_synthesis(
    sends: DataFrame, orders: DataFrame, entries: DataFrame
) -> DataFrame:
    """Summarise marketing, sales, spending and approximate margin (sales excl. tax - spending incl. tax) by month.

    Undated rows from different domains are unrelated, so each domain keeps its own null-month row.
    """
    monthly_dfs = [
        aggregate_by_month(
            sends,
            "date_envoi",
            count_if(is_click()).alias("clics"),
            count("*").alias("envois"),
        ),
        aggregate_by_month(
            orders.where(is_active()),
            "date_commande",
            total("montant_ht_eur").alias("ca_ht"),
            count("*").alias("nb_commandes"),
        ),
        aggregate_by_month(
            entries, "date_ecriture", total("montant_ttc_eur").alias("depenses_ttc")
        ),
    ]
    tagged_dfs = (
        df.withColumn("undated", when(isnull("mois"), index))
        for index, df in enumerate(monthly_dfs)
    )
    summary = join_aggregates(tagged_dfs, ["mois", "undated"]).drop("undated")
    return summary.withColumn(
        "marge_brute_approx", (col("ca_ht") - col("depenses_ttc")).cast(TOTAL_TYPE)
    )
