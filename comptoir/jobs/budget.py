"""Load sales budget revisions and provide the stored budget to later builds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    trim,
    when,
)

from comptoir.functions.numbers import cast_if_matches, parse_plain_amount
from comptoir.functions.text import full_match
from comptoir.models import cross_domain
from comptoir.storage.warehouse import Warehouse

TABLE = "sales_budget"

_COLUMNS = ("mois", "budget_qte", "budget_prix_moyen")
_MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"

DateRange = tuple[date, date]


class InvalidBudget(ValueError):
    """Raised when a budget fails validation; the stored budget is left unchanged."""


def load_budget(
    warehouse: Warehouse,
    path: str | None,
    date_range: DateRange | None,
    orders_df: DataFrame | None = None,
) -> None:
    """Overwrite the budget from a file and the calendar from a date range; republish the variance if orders exist.

    The budget and date range are committed together, and passing None for either keeps its current value.
    ``orders_df`` defaults to the stored ``fact_orders`` table.
    """
    start_date, end_date = date_range or get_calendar_range(warehouse)
    if start_date > end_date:
        raise InvalidBudget(
            f"the calendar cannot end on {end_date}, before {start_date}"
        )
    budget_df = (
        read_budget(warehouse.spark, path) if path else get_current_budget(warehouse)
    )
    table = warehouse.table(TABLE)
    table.replace(
        budget_df, bookmark={"span": [start_date.isoformat(), end_date.isoformat()]}
    )
    warehouse.publish(
        "dim_date", cross_domain.calendar(warehouse.spark, (start_date, end_date))
    )
    if orders_df is None and warehouse.table("fact_orders").exists:
        orders_df = warehouse.read("fact_orders")
    if orders_df is not None:
        warehouse.publish(
            "budget_variance", cross_domain.budget_variance(orders_df, table.read())
        )


def read_budget(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a CSV file of ``mois,budget_qte,budget_prix_moyen``; the header is optional.

    Raises :class:`InvalidBudget` if the file is empty or contains a duplicate month or a malformed line.
    """
    schema = ", ".join(f"{name} string" for name in (*_COLUMNS, "broken"))
    raw_df = spark.read.csv(path, schema, columnNameOfCorruptRecord="broken")
    parsed_df = raw_df.where(concat_ws(",", *_COLUMNS) != ",".join(_COLUMNS)).select(
        when(
            full_match(trim("mois"), _MONTH_PATTERN) & isnull("broken"), trim("mois")
        ).alias("mois"),
        cast_if_matches(trim("budget_qte"), "-?[0-9]+", "bigint").alias("budget_qte"),
        parse_plain_amount(trim("budget_prix_moyen")).alias("budget_prix_moyen"),
        concat_ws(",", *_COLUMNS).alias("line"),
    )
    malformed_line = F.min(
        when(expr(" or ".join(f"{name} is null" for name in _COLUMNS)), col("line"))
    )
    duplicate_error = when(count("*") > 1, concat("mois", lit(" is repeated")))
    validation_df = parsed_df.groupBy("mois").agg(
        coalesce(concat(lit("cannot read "), malformed_line), duplicate_error).alias(
            "fault"
        )
    )
    month_count, error = validation_df.agg(count("*"), F.min("fault")).first()
    if error or not month_count:
        raise InvalidBudget(f"{path}: {error or 'no month is budgeted'}")
    return parsed_df.drop("line")


def get_current_budget(warehouse: Warehouse) -> DataFrame:
    """Return the stored budget, seeding a new warehouse with the default budget."""
    table = warehouse.table(TABLE)
    return (
        table.read()
        if table.exists
        else warehouse.publish(TABLE, cross_domain.sales_budget(warehouse.spark))
    )


def get_calendar_range(warehouse: Warehouse) -> DateRange:
    """Return the calendar's start and end dates as stored with the budget, or the default range."""
    stored_range = warehouse.table(TABLE).bookmark.get("span")
    return (
        tuple(map(date.fromisoformat, stored_range))
        if stored_range
        else cross_domain.DEFAULT_CALENDAR_RANGE
    )
