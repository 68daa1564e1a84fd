"""Monthly experience per policy, using the terms in effect on each day.

Changes and claims are first reduced to one row per policy and day, so the number of dates bounds
the size of even a hot key. They are collected into one row per policy, which is then exploded by
month. The output, many times larger than the input, is thus never shuffled, sorted or aggregated.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.distributed.ordering import latest_per_key
from coverbook.functions.cover import has_cover, tenure_days
from coverbook.functions.dates import first_day_of, month_number
from coverbook.functions.numbers import or_zero, ratio, span
from coverbook.operators.amendments import CHANGE_PRECEDENCE, policies_as_changes
from coverbook.operators.experience import (
    CLAIM_DAYS_COLUMN,
    claim_day_totals,
    claim_days_between,
    with_claim_days,
)
from coverbook.sources.schemas import POLICY_KEY


def policy_months(
    policies: DataFrame, changes: DataFrame, claims: DataFrame, as_of: date
) -> DataFrame:
    """Compute exposed days, earned premium and claims for each policy and month with exposure.

    A change takes effect at the start of its day and is never retroactive. ``tenure_years`` is the
    value on the month's last exposed day.
    """
    period = F.struct("first_day", "end_day", "tenure_years", "daily_premium")
    policy_periods = (
        _exposed_periods(policies, changes, as_of)
        .groupBy(*POLICY_KEY)
        .agg(F.sort_array(F.collect_list(period)).alias("periods"))
    )
    first = F.col("first_month")
    last = F.col("end_month") - 1
    days_in_month = F.dayofmonth(F.last_day("month_start"))

    def monthly_total(total_col: str, daily_col: str) -> Column:
        return (
            F.when(first == last, F.col(total_col))
            .otherwise(days_in_month * F.col(daily_col))
            .alias(total_col)
        )

    return (
        _split_into_month_ranges(with_claim_days(policy_periods, claims))
        .withColumn(
            "month", F.explode(F.when(F.col("period_count") > 0, span(first, last)))
        )
        .withColumn("month_start", first_day_of("month"))
        .select(
            *POLICY_KEY,
            "month_start",
            "tenure_years",
            monthly_total("exposed_days", "period_count"),
            monthly_total("earned_premium", "daily_premium"),
            "claim_count",
            "claim_cost",
        )
    )


def _split_into_month_ranges(policy_periods: DataFrame) -> DataFrame:
    """Split each policy into ``[first_month, end_month)`` ranges and compute their totals.

    A month with a period boundary or a claim gets its own range. Daily values are therefore
    constant within a multi-month range, so its months need no period or claim lookups.
    """
    range_start = F.col("first_day")
    range_end = F.col("end_day")
    claim_dates = F.coalesce(f"{CLAIM_DAYS_COLUMN}.claim_date", F.array())
    event_dates = F.concat("periods.first_day", "periods.end_day", claim_dates)
    boundaries = F.array_union("months", F.transform("months", lambda month: month + 1))

    def clip_to_range(period: Column) -> tuple[Column, Column]:
        return F.greatest(period.first_day, range_start), F.least(
            period.end_day, range_end
        )

    def overlap_days(period: Column) -> Column:
        return F.datediff(*reversed(clip_to_range(period)))

    def sum_over_periods(zero: float, measure: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "periods", F.lit(zero), lambda acc, period: acc + measure(period)
        )

    claim_days = F.flatten(
        F.transform("periods", lambda p: claim_days_between(*clip_to_range(p)))
    )
    totals = {
        "period_count": F.size("periods"),
        "tenure_years": F.try_element_at("periods", F.lit(-1)).tenure_years,
        "exposed_days": sum_over_periods(0, overlap_days),
        "earned_premium": sum_over_periods(
            0.0, lambda p: overlap_days(p) * p.daily_premium
        ),
        "daily_premium": sum_over_periods(0.0, lambda p: p.daily_premium),
    }
    return (
        policy_periods.withColumn(
            "months", F.transform(event_dates, lambda day: month_number(day))
        )
        .withColumn("edges", F.sort_array(boundaries))
        .select(
            "*",
            F.posexplode(F.slice("edges", 2, F.size("edges"))).alias(
                "run", "end_month"
            ),
        )
        .withColumn("first_month", F.get("edges", "run"))
        .withColumn("first_day", first_day_of("first_month"))
        .withColumn("end_day", first_day_of("end_month"))
        .withColumn("periods", F.filter("periods", lambda p: overlap_days(p) > 0))
        .withColumn(
            CLAIM_DAYS_COLUMN, F.when(F.col(CLAIM_DAYS_COLUMN).isNotNull(), claim_days)
        )
        .withColumns(totals | claim_day_totals())
    )


def _exposed_periods(policies: DataFrame, changes: DataFrame, as_of: date) -> DataFrame:
    """Return the ``[first_day, end_day)`` exposure period of each policy version."""
    changes_to_date = changes.withColumn("day", F.to_date("changed_at")).filter(
        F.col("day") <= as_of
    )
    daily_changes = latest_per_key(
        changes_to_date, [*POLICY_KEY, "day"], CHANGE_PRECEDENCE
    )
    next_change = F.lead("day").over(Window.partitionBy(*POLICY_KEY).orderBy("day"))
    daily_premium = F.when(F.col("tenure_years") >= 1, ratio("premium", tenure_days()))
    period_cols = {
        "first_day": F.greatest("day", "start_date"),
        "end_day": F.least(next_change, "end_date", F.lit(as_of + timedelta(days=1))),
        "daily_premium": or_zero(daily_premium),
    }
    return (
        daily_changes.unionByName(
            policies_as_changes(policies), allowMissingColumns=True
        )
        .withColumns(period_cols)
        .filter(
            ~F.col("cancelled") & has_cover() & (F.col("first_day") < F.col("end_day"))
        )
        .select(*POLICY_KEY, "tenure_years", *period_cols)
    )
