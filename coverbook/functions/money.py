"""Monetary expressions. Decimal sums keep totals exact and independent of partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverbook.functions.numbers import ColumnOrName, as_column, or_zero, integer_divide

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def amount(value: Decimal | int) -> Column:
    """Return a decimal literal for an amount in rupees."""
    return F.lit(value).cast(AMOUNT_TYPE)


def total(amounts: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amounts).cast(TOTAL_TYPE)


def total_or_zero(amounts: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return or_zero(F.sum(amounts)).cast(TOTAL_TYPE)


def to_cents(rupees: ColumnOrName) -> Column:
    """Convert an amount to integer cents. Any single amount fits in a bigint; a total may not."""
    return (as_column(rupees) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal total in rupees."""
    return (as_column(cents).cast("decimal(28,0)") * F.lit(Decimal("0.01"))).cast(
        TOTAL_TYPE
    )


def sum_cents_as_rupees(cents: ColumnOrName) -> Column:
    """Sum bigint cents to a total in rupees, returning 0 if there are none.

    Summing high and low digits separately is much faster than a decimal sum and avoids overflow.
    """
    split_base = 100_000
    high_sum = F.sum(integer_divide(as_column(cents), split_base)).cast("decimal(20,0)")
    return from_cents(
        or_zero(high_sum * split_base + F.sum(as_column(cents) % split_base))
    )


def total_to_cents(rupees: ColumnOrName) -> Column:
    """Convert a total to whole cents, as a decimal that leaves precision for a growth factor."""
    return (as_column(rupees) * 100).cast("decimal(22,0)")


def projected_cents(rupees: ColumnOrName) -> Column:
    """Multiply a total by ``growth_factor`` from ``growth_steps``, returning fractional cents."""
    return total_to_cents(rupees) * F.col("growth_factor")


def growth_steps(growth_rate: Decimal, years: int) -> Column:
    """Generate a row per ``year_index`` from 0 to ``years`` with its compound ``growth_factor``."""
    annual_factor = 1 + Decimal(str(growth_rate))
    rows = [
        F.struct(
            F.lit(year).alias("year_index"),
            F.lit(annual_factor**year).alias("growth_factor"),
        )
        for year in range(years + 1)
    ]
    return F.inline(F.array(*rows))
