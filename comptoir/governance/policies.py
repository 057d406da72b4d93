"""Row-level and column-level access policies per mart and role.

Policies are bound to a table's name rather than its files, so rebuilding the table cannot drop them.
Access is denied by default.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame


class AccessDenied(PermissionError):
    """Raised when a role has no grant, as opposed to a grant that filters out every row."""


class Grant(NamedTuple):
    """``rows`` is a SQL predicate. ``columns`` is an allowlist, so new columns are hidden by default; None allows all."""

    rows: str = "true"
    columns: tuple[str, ...] | None = None


# Keyed by table, then by role.
Policies = Mapping[str, Mapping[str, Grant]]

ROLES = (
    "rh",
    "finance",
    "direction",
    "commercial",
    "marketing",
    "support",
    "stock",
    "agent_ia",
)

# Maps a role to the role whose grants it inherits.
PARENT_ROLES = {"agent_ia": "direction"}

NO_ROWS = Grant(rows="false")


def _grant_full_access(*roles: str) -> dict[str, Grant]:
    return dict.fromkeys(roles, Grant())


POLICIES: dict[str, dict[str, Grant]] = {
    "dim_client": {
        "rh": NO_ROWS,
        **_grant_full_access("finance", "direction", "commercial"),
    },
    "fact_orders": {
        "rh": NO_ROWS,
        "commercial": Grant(rows="statut <> 'ANNULEE'"),
        **_grant_full_access("finance", "direction"),
    },
    "dim_supplier": {
        "rh": NO_ROWS,
        "direction": Grant(
            columns=(
                "fournisseur_id",
                "raison_sociale",
                "siren_normalise",
                "siren_valide",
            )
        ),
        **_grant_full_access("finance"),
    },
    "fact_ledger_entries": {
        "rh": NO_ROWS,
        **_grant_full_access("finance", "direction"),
    },
    "reconcile_invoices": {"rh": NO_ROWS, **_grant_full_access("finance", "direction")},
    "dim_contact": {"rh": NO_ROWS, **_grant_full_access("marketing")},
    "fact_sends": {"rh": NO_ROWS, **_grant_full_access("marketing")},
    "fact_web_events": {"rh": NO_ROWS, **_grant_full_access("marketing")},
    "campaign_performance": {
        "rh": NO_ROWS,
        **_grant_full_access("marketing", "direction"),
    },
    "fact_tickets": _grant_full_access("support", "direction"),
    "dim_stock_articles": _grant_full_access("stock", "direction"),
    "fact_stock_movements": _grant_full_access("stock", "direction"),
    "budget_variance": _grant_full_access("finance", "direction", "commercial"),
    "monthly_synthesis": _grant_full_access(
        "finance", "direction", "commercial", "marketing"
    ),
    "quality_synthesis": _grant_full_access(
        "finance", "direction", "commercial", "marketing"
    ),
    "dim_date": _grant_full_access(
        "finance", "direction", "commercial", "marketing", "rh"
    ),
}


def load_policies(path: str) -> Policies:
    """Load grants from a JSON file such as ``{"fact_orders": {"finance": {}, "rh": {"rows": "false"}}}``."""
    config = json.loads(Path(path).read_text("utf-8"))
    return {
        table: {role: Grant(**grant) for role, grant in grants.items()}
        for table, grants in config.items()
    }


def resolve_grant(role: str, table: str, policies: Policies = POLICIES) -> Grant | None:
    """Return the role's direct or inherited grant on a table, or None if it has neither."""
    grants = policies.get(table, {})
    return grants.get(role, grants.get(PARENT_ROLES.get(role)))


def read_as(
    role: str,
    table: str,
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    policies: Policies = POLICIES,
) -> DataFrame:
    """Apply the role's row filter and select the requested columns, or all granted columns by default.

    The policy is part of the returned plan, ahead of any caller transformations, and is pushed down to the scan.
    """
    grant = resolve_grant(role, table, policies)
    if grant is None:
        raise AccessDenied(f"role {role} may not read {table}")
    allowed_columns = [
        name for name in rows.columns if grant.columns is None or name in grant.columns
    ]
    if denied_columns := [
        name for name in columns or () if name not in allowed_columns
    ]:
        raise AccessDenied(
            f"role {role} may not read {', '.join(denied_columns)} of {table}"
        )
    # Without the alias, Spark would let a downstream filter or sort resolve the excluded columns.
    return rows.where(grant.rows).select(*(columns or allowed_columns)).alias(table)


def views_by_role(table: str, rows: DataFrame) -> list[tuple[list[str], DataFrame]]:
    """Read a table as every role, grouping roles with the same view and skipping those denied access."""
    views: list[tuple[list[str], DataFrame]] = []
    for role in ROLES:
        try:
            view = read_as(role, table, rows)
        except AccessDenied:
            continue
        matching_roles = next(
            (roles for roles, other in views if view.sameSemantics(other)), None
        )
        if matching_roles is None:
            views.append(([role], view))
        else:
            matching_roles.append(role)
    return views
