"""Transformations that derive policy dates and premiums, and filter or sample policies."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.assumptions import PRODUCT, SALES_PLAN, Cohort, Product, SalesPlan
from coverbook.distributed.ordering import with_row_number
from coverbook.functions.cover import cover_end, cover_start, in_cohort, list_premium
from coverbook.functions.draws import is_sampled
from coverbook.functions.numbers import integer_divide
from coverbook.sources.schemas import POLICY_COLUMNS, POLICY_KEY


def assign_bands(
    df: DataFrame,
    row_count: int,
    shares: Sequence[float] = SALES_PLAN.tenure_shares,
    values: Sequence[int] = PRODUCT.tenures,
    output_column: str = "tenure_years",
) -> DataFrame:
    """Assign rows to consecutive bands sized in proportion to ``shares``.

    ``seq`` must run from 1 to ``row_count``. Boundaries are computed with exact fractions because
    floating-point error can shift a boundary by one row.
    """
    cumulative = list(accumulate(Fraction(str(share)) for share in shares))
    if (
        len(shares) != len(values)
        or min(shares) < 0
        or not math.isclose(cumulative[-1], 1)
    ):
        raise ValueError(
            f"need one share per value in {values}, adding up to 1; got {shares}"
        )
    bands = [
        F.when(F.col("seq") <= math.floor(row_count * share), value)
        for share, value in zip(cumulative[:-1], values[:-1], strict=True)
    ]
    return df.withColumn(output_column, F.coalesce(*bands, F.lit(values[-1])))


def spread_over_days(
    df: DataFrame,
    row_count: int,
    first_day: date = SALES_PLAN.first_day,
    days: int = SALES_PLAN.selling_days,
    output_column: str = "purchase_date",
) -> DataFrame:
    """Assign dates in ``seq`` order at a fixed daily quota; any remainder extends past ``days``."""
    rows_per_day = max(row_count // days, 1)
    offset = integer_divide(F.col("seq") - 1, rows_per_day).cast("int")
    return df.withColumn(output_column, F.date_add(F.lit(first_day), offset))


def with_term(sales: DataFrame, waiting_days: int = PRODUCT.waiting_days) -> DataFrame:
    """Derive ``start_date`` and ``end_date`` from the purchase date and tenure."""
    with_start_date = sales.withColumn("start_date", cover_start(waiting_days))
    return with_start_date.withColumn("end_date", cover_end())


def with_premium(
    sales: DataFrame, annual_rate: Decimal = PRODUCT.annual_rate
) -> DataFrame:
    """Set ``premium`` to the list price for the full term."""
    return sales.withColumn("premium", list_premium(annual_rate))


def issue_policies(sales: DataFrame, product: Product = PRODUCT) -> DataFrame:
    """Add cover dates and premium based on ``purchase_date`` and ``tenure_years``."""
    return with_premium(with_term(sales, product.waiting_days), product.annual_rate)


def plan_book(
    vehicles: DataFrame, plan: SalesPlan = SALES_PLAN, product: Product = PRODUCT
) -> DataFrame:
    """Generate one policy per vehicle according to ``plan``, in customer and vehicle order."""
    row_count = vehicles.count()
    numbered = with_row_number(
        vehicles.select(*POLICY_KEY), POLICY_KEY, row_count=row_count
    )
    banded = assign_bands(numbered, row_count, plan.tenure_shares, product.tenures)
    sales = spread_over_days(banded, row_count, plan.first_day, plan.selling_days)
    return issue_policies(sales, product).select(*POLICY_COLUMNS, "seq")


def with_calendar(df: DataFrame, date_column: str, prefix: str) -> DataFrame:
    """Extract ``<prefix>_year``, ``<prefix>_month`` and ``<prefix>_day`` from ``date_column``."""
    return df.withColumns(
        {
            f"{prefix}_year": F.year(date_column),
            f"{prefix}_month": F.month(date_column),
            f"{prefix}_day": F.dayofmonth(date_column),
        }
    )


def select_cohort(policies: DataFrame, cohort: Cohort) -> DataFrame:
    """Filter policies to the given cohort."""
    return policies.filter(in_cohort(cohort))


def sold_in(policies: DataFrame, sale_year: int | None) -> DataFrame:
    """Filter policies to ``sale_year`` (all years if None) and add purchase date parts."""
    sold_policies = select_cohort(policies, Cohort(sale_year=sale_year))
    return with_calendar(sold_policies, "purchase_date", "purchase")


def label_cohorts(policies: DataFrame, cohorts: Mapping[str, Cohort]) -> DataFrame:
    """Return one row per policy and matching ``cohort``, using a single scan."""
    labels = F.array(
        *(F.when(in_cohort(cohort), label) for label, cohort in cohorts.items())
    )
    return policies.select(F.explode(labels).alias("cohort"), "*").dropna(
        subset="cohort"
    )


def sample_by_key(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int, salt: str
) -> DataFrame:
    """Sample about ``fraction`` of the keys, deterministically across tables and runs."""
    return df.filter(is_sampled(keys, fraction, seed, salt))
