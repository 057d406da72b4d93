"""Cross-domain reports. Window functions run over monthly aggregates, never over fact rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    datediff,
    lit,
    min_by,
    regr_count,
    struct,
    substring_index,
    when,
)

from comptoir.functions.numbers import TOTAL_TYPE, zero_if_null, safe_divide, total
from comptoir.models.cross_domain import SALES_PERIOD, aggregate_by_month, calendar
from comptoir.models.marketing import is_click
from comptoir.models.sales import is_active
from comptoir.operators.frames import explode_rows, join_aggregates, union_all
from comptoir.operators.regression import safe_corr, fit_least_squares

# Supplier accounts reported separately in the profit and loss statement.
EXPENSE_ACCOUNTS = ("401100", "401200", "401300")


def build_daily_facts(
    dim_date: DataFrame, orders: DataFrame, entries: DataFrame, sends: DataFrame
) -> DataFrame:
    """Aggregate sales, expenses and sends for each calendar day."""
    daily_expenses = entries.groupBy(col("date_ecriture").alias("date_jour")).agg(
        count("*").alias("nb_ecritures"), total("montant_ht_eur").alias("depenses_ht")
    )
    return _join_to_calendar(
        dim_date,
        _aggregate_daily_sales(orders),
        daily_expenses,
        _aggregate_daily_sends(sends),
    )


def compute_profit_and_loss(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute monthly revenue, expenses and pre-tax profit, along with year-to-date profit."""
    amount = col("montant_ht_eur")
    account_totals = (
        total(when(col("compte_comptable") == code, amount)).alias(f"charges_{code}")
        for code in EXPENSE_ACCOUNTS
    )
    monthly_totals = _join_monthly_series(
        aggregate_by_month(
            orders.where(is_active()), "date_commande", total(amount).alias("produits")
        ),
        aggregate_by_month(
            entries, "date_ecriture", total(amount).alias("charges"), *account_totals
        ),
    )
    profit = (col("produits") - col("charges")).cast(TOTAL_TYPE)
    ytd_window = Window.partitionBy(substring_index("mois", "-", 1)).orderBy("mois")
    return monthly_totals.withColumns(
        {
            "resultat": profit,
            "marge": safe_divide(profit, "produits"),
            "resultat_ytd": F.sum(profit).over(ytd_window).cast(TOTAL_TYPE),
        }
    )


def build_indexed_series(
    sends: DataFrame, orders: DataFrame, entries: DataFrame
) -> DataFrame:
    """Index monthly revenue, expenses and clicks to 100 in the first month where all three are non-zero."""
    series_names = ("ca_ht", "depenses_ht", "clics")
    monthly_totals = _join_monthly_series(
        aggregate_by_month(
            orders.where(is_active()),
            "date_commande",
            total("montant_ht_eur").alias("ca_ht"),
        ),
        aggregate_by_month(
            entries, "date_ecriture", total("montant_ht_eur").alias("depenses_ht")
        ),
        aggregate_by_month(
            sends, "date_envoi", count_if(is_click()).cast(TOTAL_TYPE).alias("clics")
        ),
    )
    global_window = Window.partitionBy()
    complete_month = when(~array_contains(array(*series_names), 0), col("mois"))
    monthly_totals = monthly_totals.withColumns(
        {
            "base": min_by(struct(*series_names), complete_month).over(global_window),
            "dernier_mois": col("mois") == F.max("mois").over(global_window),
        }
    )
    data_points = (
        {
            "serie": name,
            "valeur": col(name),
            "indice": 100 * safe_divide(name, f"base.{name}"),
        }
        for name in series_names
    )
    return monthly_totals.select("mois", explode_rows(*data_points), "dernier_mois")


def compute_series_correlations(monthly_summary: DataFrame) -> DataFrame:
    """Compute pairwise correlations of monthly clicks, revenue and expenses, using months with both values."""
    pairs = (
        {
            "serie_a": series_a,
            "serie_b": series_b,
            "nb_mois": regr_count(series_a, series_b),
            "correlation": safe_corr(col(series_a), col(series_b)),
        }
        for series_a, series_b in combinations(("clics", "ca_ht", "depenses_ttc"), 2)
    )
    return monthly_summary.dropna(subset="mois").select(explode_rows(*pairs))


def fit_revenue_model(orders: DataFrame, sends: DataFrame) -> DataFrame:
    """Regress daily revenue on a trend, a weekend flag and same-day clicks by least squares over the sales period."""
    daily_totals = _join_to_calendar(
        calendar(orders.sparkSession, SALES_PERIOD),
        _aggregate_daily_sales(orders),
        _aggregate_daily_sends(sends),
    )
    features = {
        "tendance": datediff("date_jour", lit(SALES_PERIOD[0])),
        "weekend": col("est_weekend").cast("int"),
        "clics": col("nb_clics"),
    }
    fit = fit_least_squares(
        daily_totals.withColumns(features), "ca_ht", list(features)
    ).withColumnRenamed("intercept", "constante")
    return fit.select(
        explode_rows(
            *(
                {"terme": name, "coefficient": col(name)}
                for name in ("constante", *features)
            )
        ),
        "r2",
    )


def build_digest(
    order_fact: DataFrame, reconciliation: DataFrame, performance: DataFrame
) -> DataFrame:
    """Report one KPI per domain: validated net revenue, invoice match rate per channel and campaign consistency."""

    def build_labels(domain: str, indicator: Column | str) -> tuple[Column, ...]:
        return lit(domain).alias("domaine"), lit(indicator).alias("indicateur")

    def build_success_metrics(flag: str) -> tuple[Column, ...]:
        row_count = count("*")
        success_count = count_if(flag)
        return (
            row_count.alias("nb_total"),
            success_count.alias("nb_ok"),
            zero_if_null(safe_divide(100 * success_count, row_count)).alias("pct"),
        )

    validated_orders = order_fact.where(col("statut") == "VALIDEE")
    return union_all(
        [
            validated_orders.select(
                *build_labels("Ventes", "ca_net"),
                total("montant_net_eur").alias("montant_eur"),
            ),
            reconciliation.groupBy(*build_labels("Finance", col("canal"))).agg(
                *build_success_metrics("rapprochee")
            ),
            performance.select(
                *build_labels("Marketing", "campagnes_coherentes"),
                *build_success_metrics("coherent_avec_mysql"),
            ),
        ]
    )


def _aggregate_daily_sales(orders: DataFrame) -> DataFrame:
    orders_by_day = orders.where(is_active()).groupBy(
        col("date_commande").alias("date_jour")
    )
    return orders_by_day.agg(
        count("*").alias("nb_commandes"), total("montant_ht_eur").alias("ca_ht")
    )


def _aggregate_daily_sends(sends: DataFrame) -> DataFrame:
    sends_by_day = sends.groupBy(col("date_envoi").alias("date_jour"))
    return sends_by_day.agg(
        count("*").alias("nb_envois"), count_if(is_click()).alias("nb_clics")
    )


def _join_to_calendar(dim_date: DataFrame, *series: DataFrame) -> DataFrame:
    daily_totals = join_aggregates(series, ["date_jour"])
    return dim_date.join(daily_totals, "date_jour", "left").fillna(
        0, daily_totals.columns[1:]
    )


def _join_monthly_series(*series: DataFrame) -> DataFrame:
    return join_aggregates(series, ["mois"]).dropna(subset="mois").fillna(0)
