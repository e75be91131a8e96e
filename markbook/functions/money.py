"""Exact decimal arithmetic on monetary amounts. Ties are rounded away from zero."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, concat, expr, lit, try_divide, when

PRICE = "decimal(12,2)"
AMOUNT = "decimal(18,2)"
TOTAL = "decimal(38,2)"
NAV_MEASURE = "decimal(10,2)"


def percent_of(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage with two decimal places; null unless `denominator` is positive."""
    return when(denominator > 0, numerator * 100 / denominator).try_cast(AMOUNT)


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from `base` to `value`; null unless `base` is positive."""
    return percent_of(value - base, base)


def daily_changes(value: Column, previous: Column) -> dict[str, Column]:
    """Return the `daily_change` and `daily_change_pct` columns, both 0 if `previous` is zero or negative.

    Pass 0 when there is no previous value. A null represents an overflowed amount and yields null changes.
    """
    is_non_positive_base = previous <= 0
    return {
        "daily_change": when(is_non_positive_base, 0)
        .otherwise(value - previous)
        .try_cast(AMOUNT),
        "daily_change_pct": when(is_non_positive_base, 0)
        .otherwise(percent_change(value, previous))
        .cast(AMOUNT),
    }


def per_share(amount: Column, share_count: Column) -> Column:
    """Return `amount` per share to two decimal places; null if there are no shares or it overflows the NAV type."""
    return try_divide(amount, share_count).try_cast(NAV_MEASURE)


def to_cents(amount: str) -> Column:
    """Convert a price or NAV to cents. Sliding windows and sorts are several times faster on longs than decimals."""
    return expr(f"cast({amount} * 100 as bigint)")


def from_cents(cents: Column, decimal_type: str) -> Column:
    return (cents * expr("0.01")).cast(decimal_type)


def format_money(amount: Column, unit: str = "") -> Column:
    """Format an amount for reports: two decimals, half-even rounding, no thousands separator, `n/a` for null."""
    formatted = bround(amount, 2).cast(AMOUNT).cast("string")
    return coalesce(concat(formatted, lit(unit)), lit("n/a"))
