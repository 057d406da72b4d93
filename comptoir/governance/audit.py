"""Audit grants against expected access by reading every stored mart as every role."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from comptoir.governance.expectations import Expectations, ExpectedAccess
from comptoir.governance.policies import AccessDenied, Policies, read_as
from comptoir.operators.frames import create_literal_df, union_all
from comptoir.session import run_concurrently
from comptoir.storage.warehouse import Warehouse

BANK_ACCOUNT_COLUMN = "iban"

_NO_ACCESS = ExpectedAccess(rows="false", hidden=(BANK_ACCOUNT_COLUMN,))
_AUDIT_SCHEMA = (
    "role_name string, table_name string, expected_granted boolean, granted boolean, visible_rows bigint,"
    " rows_exposed bigint, rows_withheld bigint, columns_exposed array<string>"
)


class PolicyViolation(RuntimeError):
    """Raised when a role has more or less access than expected."""


def audit_access(
    warehouse: Warehouse, grants: Policies, expectations: Expectations
) -> DataFrame:
    """Compare actual with expected access, returning one row per role and mart in the grants or expectations.

    ``visible_rows`` is null when access is denied. ``conforms`` is false on any mismatch.
    """
    roles = list(dict.fromkeys(chain(expectations, *grants.values())))
    tables = dict.fromkeys(chain(grants, *expectations.values()))
    audit = partial(_audit_table, warehouse, grants, expectations, roles)
    results = run_concurrently(
        warehouse.spark, {table: partial(audit, table) for table in tables}
    )
    conforms_expr = "granted = expected_granted and rows_exposed + rows_withheld + size(columns_exposed) = 0"
    return create_literal_df(
        warehouse.spark, chain(*results.values()), _AUDIT_SCHEMA
    ).withColumn("conforms", expr(conforms_expr))


def _audit_table(
    warehouse: Warehouse,
    grants: Policies,
    expectations: Expectations,
    roles: list[str],
    table: str,
) -> list[tuple]:
    df = warehouse.read(table)
    expected_access = {
        role: expectations.get(role, {}).get(table, _NO_ACCESS) for role in roles
    }
    views = {}
    for role in roles:
        expected_df = views[role, "due"] = df.where(expected_access[role].rows)
        try:
            views[role, "seen"] = warehouse.read_as(role, table, policies=grants)
        except AccessDenied:
            continue
        views[role, "rightly seen"] = read_as(role, table, expected_df, policies=grants)

    counts, results = _count_view_rows(views), []
    for role in roles:
        view = views.get((role, "seen"))
        visible_count = counts.get((role, "seen"))
        matched_count = counts.get((role, "rightly seen"), 0)
        exposed_columns = [
            name
            for name in expected_access[role].hidden
            if view is not None and name in view.columns
        ]
        grant_flags = expected_access[role] is not _NO_ACCESS, view is not None
        results.append(
            (
                role,
                table,
                *grant_flags,
                visible_count,
                (visible_count or 0) - matched_count,
                counts[role, "due"] - matched_count,
                exposed_columns,
            )
        )
    return results


def _count_view_rows[Name](views: dict[Name, DataFrame]) -> dict[Name, int]:
    """Count the rows of every view in one job, evaluating semantically equal plans only once."""
    distinct_views, view_ids = [], {}
    for name, view in views.items():
        view_ids[name] = next(
            (i for i, other in enumerate(distinct_views) if view.sameSemantics(other)),
            len(distinct_views),
        )
        if view_ids[name] == len(distinct_views):
            distinct_views.append(view)
    tagged_df = union_all(
        view.select(lit(view_id).alias("view"))
        for view_id, view in enumerate(distinct_views)
    )
    counts = dict(tagged_df.groupBy("view").count().collect())
    return {name: counts.get(view_id, 0) for name, view_id in view_ids.items()}
