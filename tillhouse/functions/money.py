"""Sums, growth rates and display formatting for monetary amounts.

Amounts are summed as decimals, so a total does not depend on how rows were partitioned. They are cast
to double only in final results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_euros(amount: Column) -> Column:
    """Cast a decimal total to double for output, replacing null with 0."""
    return F.coalesce(amount.cast("double"), F.lit(0.0))


def sum_revenue(amount: Column | str = "montant") -> Column:
    """Sum the amounts in euros, ignoring nulls. Return 0 if all are null."""
    return to_euros(F.sum(amount))


def growth_rate(current: Column | str, previous: Column | str) -> Column:
    """Return ``current / previous - 1``; null if ``previous`` is null or 0, since JSON cannot represent infinity."""
    return F.try_divide(current, previous) - 1


def format_count(count: Column) -> Column:
    """Format a count as ``12,345``."""
    return F.format_number(count, 0)


def format_euros(amount: Column, *, thousands: bool) -> Column:
    """Format an amount as ``€1,234.50`` or ``€1234.50``, using half-even rounding."""
    formatted = F.format_number(amount, 2)
    return F.concat(
        F.lit("€"), formatted if thousands else F.translate(formatted, ",", "")
    )
