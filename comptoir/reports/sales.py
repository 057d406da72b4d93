"""Sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    min_by,
)

from comptoir.functions.numbers import TOTAL_TYPE, zero_if_null, safe_divide, total
from comptoir.functions.text import UNKNOWN_STATUS
from comptoir.models.cross_domain import aggregate_by_month
from comptoir.models.sales import is_active, is_current_sheet, deduplicate_discounts
from comptoir.operators.frames import explode_rows, join_aggregates, get_top_n
from comptoir.operators.lookup import lookup


def scorecard(order_fact: DataFrame) -> DataFrame:
    """Compute revenue, active orders, average order value and the unknown-status rate per month.

    Undated orders are grouped under 'sans_date', and a 'total' row covers all orders.
    """
    monthly = aggregate_by_month(
        order_fact,
        "date_commande",
        F.count("*").alias("nb_commandes"),
        count_if(is_active()).alias("commandes_actives"),
        count_if(col("statut") == UNKNOWN_STATUS).alias("nb_inconnus"),
        total("montant_ht_eur").alias("ca_ht"),
        total("montant_net_eur").alias("ca_net"),
    )
    grand_total = monthly.select(
        lit("total").alias("mois"),
        *(
            zero_if_null(F.sum(name)).alias(name)
            for name in ("nb_commandes", "commandes_actives", "nb_inconnus")
        ),
        *(total(name).alias(name) for name in ("ca_ht", "ca_net")),
    )
    return monthly.unionByName(grand_total).select(
        coalesce("mois", lit("sans_date")).alias("periode"),
        "nb_commandes",
        "commandes_actives",
        "ca_ht",
        "ca_net",
        safe_divide("ca_net", "commandes_actives").alias("panier_moyen"),
        safe_divide("nb_inconnus", "nb_commandes").alias("part_statut_inconnu"),
    )


def aggregate_orders_by_status(orders: DataFrame) -> DataFrame:
    """Compute the order count and revenue per month and status."""
    return aggregate_by_month(
        orders,
        "date_commande",
        F.count("*").alias("nb_commandes"),
        total("montant_ht_eur").alias("ca_ht"),
        also=["statut"],
    )


def get_top_clients(
    orders: DataFrame, clients: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top client names by revenue. Orders are pre-aggregated by client code before the join."""
    totals_by_code = orders.groupBy("clicod").agg(
        total("montant_ht_eur").alias("ca_ht"),
        count_if(is_active()).alias("commandes_actives"),
    )
    client_names = clients.groupBy("clicod").agg(
        min_by("clinom", "row_id").alias("clinom")
    )
    totals_by_name = (
        lookup(totals_by_code, client_names, ["clicod"])
        .groupBy("clinom")
        .agg(
            total("ca_ht").alias("ca_ht"),
            F.sum("commandes_actives").alias("commandes_actives"),
        )
    )
    return get_top_n(
        totals_by_name.dropna(subset="ca_ht"),
        [desc("ca_ht"), asc_nulls_last("clinom")],
        count,
        "rang",
    )


def summarise_client_quality(
    client_dimension: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Compute the duplicate client rate and the match rates of clients to discounts and discounts to clients."""
    client_counts = client_dimension.agg(
        F.count("*").alias("nb_clients"),
        count_if("est_doublon_probable").alias("nb_doublons"),
        F.count("remise_pct").alias("nb_clients_remises"),
        count_distinct("remise_source_nom").alias("nb_remises_rapprochees"),
    )
    return join_aggregates(
        [client_counts, discounts.agg(count_if("remise_valide").alias("nb_remises"))]
    ).select(
        "nb_clients",
        "nb_doublons",
        "nb_clients_remises",
        "nb_remises",
        "nb_remises_rapprochees",
        safe_divide("nb_doublons", "nb_clients").alias("part_doublons"),
        safe_divide("nb_clients_remises", "nb_clients").alias("part_clients_remises"),
        safe_divide("nb_remises_rapprochees", "nb_remises").alias(
            "part_remises_rapprochees"
        ),
    )


def find_discount_conflicts(sheet_rows: DataFrame) -> DataFrame:
    """Find client names whose rate in the current sheets silently overrides a different rate in older sheets."""

    def get_rates(df: DataFrame, suffix: str) -> DataFrame:
        deduplicated = deduplicate_discounts(df).select(
            "client_nom_saisi", "remise_pct", "source_retenue"
        )
        return deduplicated.toDF(
            "client_nom_saisi", f"remise_{suffix}_pct", f"source_{suffix}"
        )

    current_rates = get_rates(sheet_rows.where(is_current_sheet()), "retenue")
    older_rates = get_rates(sheet_rows.where(~is_current_sheet()), "ecartee")
    applied_rate = col("remise_retenue_pct")
    overridden_rate = col("remise_ecartee_pct")
    conflicts = current_rates.join(older_rates, "client_nom_saisi").where(
        ~applied_rate.eqNullSafe(overridden_rate)
    )
    return conflicts.withColumn("ecart_points", applied_rate - overridden_rate)


def build_variance_bridge(variance: DataFrame) -> DataFrame:
    """Build the four bars of each month's waterfall chart, each with its amount and running total."""
    budget, volume, price, actual = map(
        col, ("ca_budget", "ecart_volume", "ecart_prix", "ca_reel")
    )
    bars = [
        ("budget", budget, budget),
        ("volume", volume, budget + volume),
        ("prix", price, budget + volume + price),
        ("reel", actual, actual),
    ]
    steps = (
        {
            "etape_no": step_number,
            "etape": name,
            "montant_eur": amount,
            "niveau_eur": running_total.cast(TOTAL_TYPE),
        }
        for step_number, (name, amount, running_total) in enumerate(bars, start=1)
    )
    return variance.select("mois", explode_rows(*steps))


def build_budget_overview(
    budget: DataFrame, calendar: DataFrame, variance: DataFrame
) -> DataFrame:
    """Return every budgeted month with its calendar day count and, for months with sales, its variances."""
    day_counts = aggregate_by_month(calendar, "date_jour", F.count("*").alias("days"))
    variance_columns = ["ecart_volume", "ecart_prix", "ecart_total"]
    monthly = budget.join(day_counts, "mois", "left").join(
        variance.select("mois", *variance_columns), "mois", "left"
    )
    budget_revenue = (
        (col("budget_qte") * col("budget_prix_moyen"))
        .cast(TOTAL_TYPE)
        .alias("ca_budget")
    )
    return monthly.select(
        *budget.columns,
        budget_revenue,
        zero_if_null("days").cast("int").alias("nb_jours"),
        *variance_columns,
    )
