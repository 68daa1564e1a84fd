"""Column expressions for policy cover dates, pricing, exposure and earned premium.

The expressions reference the policy columns by name.
"""

from __future__ import annotations

from datetime import MAXYEAR, date, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverbook.assumptions import DAYS_PER_YEAR, Cohort
from coverbook.functions.dates import in_year
from coverbook.functions.money import AMOUNT_TYPE, amount
from coverbook.functions.numbers import integer_divide


def cover_start(waiting_days: int) -> Column:
    """Return the cover start date, ``waiting_days`` after the purchase date."""
    return F.date_add("purchase_date", waiting_days)


def cover_end() -> Column:
    """Return the exclusive cover end date; cover starting on 29 February may end on the 28th.

    An out-of-range placeholder tenure returns null instead of overflowing.
    """
    tenure = F.col("tenure_years")
    return F.when(
        tenure.between(-MAXYEAR, MAXYEAR), F.add_months("start_date", tenure * 12)
    )


def list_premium(annual_rate: Decimal) -> Column:
    """Return the list premium for the full policy term."""
    return (F.col("tenure_years") * amount(annual_rate)).cast(AMOUNT_TYPE)


def tenure_days() -> Column:
    """Return the policy term in days, ignoring leap days."""
    return F.col("tenure_years").cast("bigint") * DAYS_PER_YEAR


def days_elapsed(as_of: date) -> Column:
    """Return the days from purchase to ``as_of``, negative if purchased after that date."""
    return F.datediff(F.lit(as_of), "purchase_date")


def in_cohort(cohort: Cohort) -> Column:
    """Check whether the policy matches the cohort; nulls only fail filters on their own column."""
    condition = F.lit(True)
    if cohort.purchase_days is not None:
        condition &= F.dayofmonth("purchase_date").isin(*cohort.purchase_days)
    if cohort.tenures is not None:
        condition &= F.col("tenure_years").isin(*cohort.tenures)
    if cohort.sale_year is not None:
        condition &= in_year("purchase_date", cohort.sale_year)
    return condition


def has_cover() -> Column:
    """Check whether the policy covers at least one day."""
    return F.col("end_date") > F.col("start_date")


def is_exposed(as_of: date) -> Column:
    """Check whether the policy has at least one day of exposure by ``as_of``."""
    return has_cover() & (F.col("start_date") <= as_of)


def exposed_days(as_of: date) -> Column:
    """Return an exposed policy's days of exposure, up to and including ``as_of``."""
    return F.datediff(
        F.least("end_date", F.lit(as_of + timedelta(days=1))), "start_date"
    )


def is_earning() -> Column:
    """Check whether the policy has the start date and tenure required to earn premium."""
    return F.col("start_date").isNotNull() & (F.col("tenure_years") >= 1)


def earned_cents(premium_cents: Column, as_of: Column) -> Column:
    """Return the cents earned by ``as_of``, pro rata from cover start and truncated toward zero."""
    term_days = tenure_days()
    earned_days = F.least(
        F.greatest(F.datediff(as_of, "start_date"), F.lit(0)), term_days
    )
    # Divide before multiplying so that even the largest premium can't overflow a bigint.
    quotient_cents = integer_divide(premium_cents, term_days) * earned_days
    remainder_cents = integer_divide(premium_cents % term_days * earned_days, term_days)
    return F.when(is_earning(), quotient_cents + remainder_cents).otherwise(0)
