"""Scheduled monitoring jobs that read the marts and append their results to warehouse log tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if

from comptoir.governance.audit import PolicyViolation, audit_access
from comptoir.governance.expectations import EXPECTATIONS, Expectations
from comptoir.governance.policies import POLICIES, Policies
from comptoir.quality.flags import detect_drift
from comptoir.reports.cross_domain import build_digest
from comptoir.storage.warehouse import Warehouse


def make_mart_reader(warehouse: Warehouse) -> Callable[[str], DataFrame]:
    """Return a reader of published models by name. ``stage_clients`` maps to ``dim_client``, which has its flag."""
    return lambda name: warehouse.read(
        "dim_client" if name == "stage_clients" else name
    )


def log_digest(
    mart: Callable[[str], DataFrame], warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Append the cross-domain digest to its log and return it."""
    digest = build_digest(
        mart("fact_orders"), mart("reconcile_invoices"), mart("campaign_performance")
    )
    return warehouse.log("digest", digest, now)


def log_drift(
    mart: Callable[[str], DataFrame], warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Log and return the drift detection results, with the total drift count in ``nb_derives`` on each row."""
    drift_count = count_if(col("statut") == "DERIVE").over(Window.partitionBy())
    return warehouse.log(
        "drift", detect_drift(mart).withColumn("nb_derives", drift_count), now
    )


def log_access_audit(
    warehouse: Warehouse,
    now: datetime,
    grants: Policies = POLICIES,
    expectations: Expectations = EXPECTATIONS,
) -> DataFrame:
    """Read every stored mart as every role under ``grants``, without persisting them; log and return the results."""
    return warehouse.log(
        "access_audit", audit_access(warehouse, grants, expectations), now
    )


def verify_access(
    warehouse: Warehouse,
    now: datetime,
    grants: Policies = POLICIES,
    expectations: Expectations = EXPECTATIONS,
) -> DataFrame:
    """Run :func:`log_access_audit` and raise :class:`PolicyViolation` if access differs from ``expectations``."""
    audit_df = log_access_audit(warehouse, now, grants, expectations)
    violations = [
        f"{row.role_name} on {row.table_name}"
        for row in audit_df.where("not conforms").collect()
    ]
    if violations:
        raise PolicyViolation(
            f"access differs from what is expected for {', '.join(sorted(violations))}"
        )
    return audit_df
