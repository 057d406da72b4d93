"""Parsers for numeric strings, and the ratios used by every report.

Each parser validates the exact format first and returns null for anything else, so a malformed
amount is never coerced and never fails a load.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    lit,
    replace,
    try_divide,
    when,
)

from comptoir.functions.text import as_column, full_match

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
RATE_TYPE = "decimal(9,4)"

ONE_CENT = Decimal("0.01")


def cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast a string that fully matches ``pattern``; return null on a mismatch or a failed cast."""
    return when(full_match(text, pattern), as_column(text).try_cast(data_type))


def cents_to_euros(cents: Column | str) -> Column:
    """Convert zero-padded cents of up to twelve digits to euros."""
    return (
        cast_if_matches(cents, "-?[0-9]{1,12}", "bigint").cast("decimal(12,0)")
        * ONE_CENT
    ).cast(AMOUNT_TYPE)


def parse_plain_amount(text: Column | str) -> Column:
    """Parse an amount with an optional decimal point and no other separators, such as ``-1234.56``."""
    return cast_if_matches(text, r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?", AMOUNT_TYPE)


def parse_french_amount(text: Column | str) -> Column:
    """Parse an amount formatted as either ``1 234,56`` or ``1234.56``."""
    return parse_plain_amount(replace(replace(text, lit(" ")), lit(","), lit(".")))


def net_of_discount(amount: Column | str, discount_pct: Column | str) -> Column:
    """Apply a percentage discount in exact arithmetic and round to cents; a null discount counts as 0."""
    net_pct = 100 - coalesce(discount_pct, lit(Decimal(0)))
    return F.round(as_column(amount) * net_pct * ONE_CENT, 2).cast(AMOUNT_TYPE)


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are no values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null when the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def fraction_where(condition: Column | str) -> Column:
    """Aggregate to the fraction of rows where the condition is true, or null if there are no rows."""
    return safe_divide(count_if(condition), count("*"))


def percentage(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Return a percentage rounded half up in decimal arithmetic, or null when the denominator is 0."""
    unrounded_pct = try_divide(
        as_column(numerator).cast("decimal(20,0)") * 100, as_column(denominator)
    )
    return F.round(unrounded_pct, decimals).cast(f"decimal(5,{decimals})")
