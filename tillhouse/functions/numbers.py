"""Exact decimal arithmetic for money and ratios. Results are rounded once, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column


def to_decimal(value: ColumnOrName, places: int) -> Column:
    """Cast a value to ``decimal(18, places)``."""
    return as_column(value).cast(f"decimal(18,{places})")


def to_money(value: ColumnOrName) -> Column:
    """Cast a value to the warehouse's money type, ``decimal(18,2)``."""
    return to_decimal(value, 2)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def cents_to_dollars(cents: ColumnOrName, places: int = 2) -> Column:
    """Convert integer cents to dollars."""
    return to_decimal(as_column(cents) * F.lit(Decimal("0.01")), places)


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate function: sum amounts with at most two decimal places, returning null if there are none.

    Amounts are summed as integer cents. A decimal sum would exceed 64 bits, making it slower to add and shuffle.
    """
    return cents_to_dollars(F.sum((as_column(amount) * 100).cast("bigint")))


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Return the quotient rounded to ``places`` decimal places, or null if the denominator is 0.

    Decimal ``/`` and ``avg`` round their result before the caller does, and this double rounding can turn
    0.0049996 into 0.01. Truncating to one guard digit ensures the result is rounded only once.
    """
    scaled_numerator = as_column(numerator).cast("decimal(28,6)") * F.lit(
        10 ** (places + 1)
    )
    scaled_quotient = F.call_function(
        "div", scaled_numerator, F.nullif(denominator, F.lit(0))
    )
    return to_decimal(scaled_quotient * F.lit(Decimal(1).scaleb(-places - 1)), places)


def percentage(part: ColumnOrName, total: ColumnOrName, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return ratio(as_column(part) * 100, total, places)


def mean(value: ColumnOrName, places: int = 2) -> Column:
    """Aggregate function: return the exactly rounded mean of the non-null values, or null if there are none."""
    return ratio(F.sum(value), F.count(value), places)


def mean_money(amount: ColumnOrName, places: int = 2) -> Column:
    """Aggregate function: like ``mean``, but sum the amounts with ``sum_money``."""
    return ratio(sum_money(amount), F.count(amount), places)
