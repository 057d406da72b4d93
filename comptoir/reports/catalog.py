"""Registry of the reports available on a built warehouse and their input marts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from comptoir.models.stock import compute_running_balance
from comptoir.quality.flags import compute_conformity_rates
from comptoir.reports import cross_domain, finance, marketing, sales, stock, support
from comptoir.storage.warehouse import Warehouse

REPORTS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "sales_kpis": (sales.scorecard, ["fact_orders"]),
    "top_clients": (sales.get_top_clients, ["fact_orders", "dim_client"]),
    "budget_variance_bridge": (sales.build_variance_bridge, ["budget_variance"]),
    "invoice_match_kpis": (finance.compute_match_rates, ["reconcile_invoices"]),
    "supplier_invoice_channels": (
        finance.summarise_invoices_by_supplier,
        ["reconcile_invoices", "dim_supplier"],
    ),
    "supplier_quality_kpis": (
        finance.summarise_supplier_quality,
        ["dim_supplier", "fact_ledger_entries"],
    ),
    "ledger_by_account_status": (finance.summarise_payables, ["fact_ledger_entries"]),
    "marketing_kpis": (
        marketing.build_scorecard,
        ["campaign_performance", "fact_sends", "dim_contact"],
    ),
    "campaign_funnel": (marketing.build_funnel, ["campaign_performance"]),
    "approx_web_reach": (marketing.estimate_web_reach, ["fact_web_events"]),
    "support_kpis": (support.scorecard, ["fact_tickets"]),
    "tickets_created_vs_resolved": (support.compute_daily_backlog, ["fact_tickets"]),
    "ticket_order_match": (
        support.count_order_references,
        ["fact_tickets", "fact_orders"],
    ),
    "stock_kpis": (stock.scorecard, ["dim_stock_articles", "fact_stock_movements"]),
    "lowest_stock_articles": (stock.get_lowest_stock_articles, ["dim_stock_articles"]),
    "stock_movements_pivot": (stock.pivot_monthly_movements, ["fact_stock_movements"]),
    "stock_running_balance": (compute_running_balance, ["fact_stock_movements"]),
    "monthly_pnl": (
        cross_domain.compute_profit_and_loss,
        ["fact_orders", "fact_ledger_entries"],
    ),
    "marketing_sales_correlation": (
        cross_domain.compute_series_correlations,
        ["monthly_synthesis"],
    ),
    "conformity_by_domain": (compute_conformity_rates, ["quality_synthesis"]),
}


def run_report(warehouse: Warehouse, name: str, role: str) -> DataFrame:
    """Run a report on the data visible to ``role``. Raise ``AccessDenied`` if the role cannot read an input mart."""
    build_report, marts = REPORTS[name]
    return build_report(*(warehouse.read_as(role, mart) for mart in marts))
