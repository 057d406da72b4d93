"""Expected access, as signed off for each role.

This is deliberately defined separately from the grants in ``policies``: an audit that derived its
expectations from the grants could never detect an incorrect grant.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class ExpectedAccess(NamedTuple):
    """A role's expected access to a table: a SQL predicate for visible rows, and the columns that must be hidden."""

    rows: str = "true"
    hidden: tuple[str, ...] = ()


# Keyed by role, then by table. A role should be denied access to any table not listed for it.
Expectations = Mapping[str, Mapping[str, ExpectedAccess]]


def _tables(
    table_names: str, expected_access: ExpectedAccess = ExpectedAccess()
) -> dict[str, ExpectedAccess]:
    return dict.fromkeys(table_names.split(), expected_access)


_SALES_TABLES = "dim_client fact_orders"
_FINANCE_TABLES = "dim_supplier fact_ledger_entries reconcile_invoices"
_MARKETING_TABLES = "dim_contact fact_sends fact_web_events campaign_performance"
_STOCK_TABLES = "dim_stock_articles fact_stock_movements"
_SHARED_TABLES = "monthly_synthesis quality_synthesis dim_date"

_MANAGEMENT_EXPECTATIONS = {
    **_tables(
        f"{_SALES_TABLES} {_FINANCE_TABLES} campaign_performance fact_tickets {_STOCK_TABLES} budget_variance {_SHARED_TABLES}"
    ),
    "dim_supplier": ExpectedAccess(hidden=("iban",)),
}

EXPECTATIONS: Expectations = {
    "rh": {
        **_tables(
            f"{_SALES_TABLES} {_FINANCE_TABLES} {_MARKETING_TABLES}",
            ExpectedAccess(rows="false"),
        ),
        "dim_date": ExpectedAccess(),
    },
    "finance": _tables(
        f"{_SALES_TABLES} {_FINANCE_TABLES} budget_variance {_SHARED_TABLES}"
    ),
    "direction": _MANAGEMENT_EXPECTATIONS,
    "commercial": {
        **_tables(f"dim_client budget_variance {_SHARED_TABLES}"),
        "fact_orders": ExpectedAccess(rows="statut is distinct from 'ANNULEE'"),
    },
    "marketing": _tables(f"{_MARKETING_TABLES} {_SHARED_TABLES}"),
    "support": _tables("fact_tickets"),
    "stock": _tables(_STOCK_TABLES),
    "agent_ia": _MANAGEMENT_EXPECTATIONS,
}
