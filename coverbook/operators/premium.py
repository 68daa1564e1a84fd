"""Written, earned and unearned premium.

Two earning methods are supported. *Pooled* applies a single portfolio-wide daily rate to the days
since each sale, with no floor or cap; it is a quick estimate that can exceed the written premium.
*Pro rata* earns each policy's premium from its cover start date and reconciles to the cent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.assumptions import DAYS_PER_MONTH, RUNOFF_MONTHS
from coverbook.functions.cover import (
    days_elapsed,
    earned_cents,
    is_earning,
    tenure_days,
)
from coverbook.functions.dates import (
    first_day_of,
    in_year,
    last_complete_month,
    last_day_of,
    month_number,
)
from coverbook.functions.money import (
    TOTAL_TYPE,
    sum_cents_as_rupees,
    from_cents,
    to_cents,
    total,
    total_or_zero,
)
from coverbook.functions.numbers import or_zero, ratio, span
from coverbook.operators.series import fill_gaps, cumulative_window
from coverbook.sources.schemas import POLICY_KEY


def written_premium(policies: DataFrame, sale_years: Sequence[int] = ()) -> DataFrame:
    """Return one row with ``total_premium`` and a ``total_premium_<year>`` per given sale year."""
    premium = F.col("premium")
    return policies.agg(
        total(premium).alias("total_premium"),
        *(
            total(F.when(in_year("purchase_date", year), premium)).alias(
                f"total_premium_{year}"
            )
            for year in sale_years
        ),
    )


def pooled_earnings(
    policies: DataFrame, as_of: date, days_per_month: int = DAYS_PER_MONTH
) -> DataFrame:
    """Return one row with premium per policy-day, per policy-month and earned by ``as_of``."""
    totals = policies.agg(
        total("premium").alias("total_premium"),
        F.sum(tenure_days()).alias("total_tenure_days"),
        F.sum(days_elapsed(as_of)).alias("total_days_elapsed"),
    )
    daily_rate = ratio("total_premium", "total_tenure_days")
    return totals.withColumns(
        {
            "daily_premium": daily_rate,
            "earned_premium": daily_rate * F.col("total_days_elapsed"),
            "monthly_premium": daily_rate * days_per_month,
        }
    )


def pro_rata_earnings(policies: DataFrame, as_of: date) -> DataFrame:
    """Return one row splitting written premium into ``earned_premium`` and ``unearned_premium``."""
    with_cents = policies.withColumn("cents", to_cents("premium"))
    earnings = with_cents.withColumn(
        "earned", earned_cents(F.col("cents"), F.lit(as_of))
    )
    earned = sum_cents_as_rupees("earned")
    return earnings.agg(
        earned.alias("earned_premium"),
        (total_or_zero("premium") - earned).cast(TOTAL_TYPE).alias("unearned_premium"),
    )


def runoff(policies: DataFrame, as_of: date, months: int = RUNOFF_MONTHS) -> DataFrame:
    """Allocate unearned premium evenly across future months, adding the remainder to the last."""
    if months < 1:
        raise ValueError(f"months must be at least 1, got {months}")
    unearned_cents = (F.col("unearned_premium") * 100).cast("decimal(28,0)")
    remainder = unearned_cents % months
    index = F.col("month_index")
    cents = (unearned_cents - remainder) / months + F.when(
        index == months, remainder
    ).otherwise(0)
    return (
        pro_rata_earnings(policies, as_of)
        .withColumn("month_index", F.explode(span(1, months)))
        .select(
            index,
            first_day_of(month_number(as_of) + index).alias("month_start"),
            from_cents(cents).alias("expected_premium"),
        )
    )


def unearned_rollforward(policies: DataFrame, as_of: date) -> DataFrame:
    """Roll unearned premium forward monthly from the first sale: opening + written - earned."""
    last_month = last_complete_month(as_of)
    monthly = _monthly_movements(policies, as_of).filter(F.col("month") <= last_month)
    active_premium = F.sum(F.col("written") - F.col("fully_earned")).over(
        cumulative_window("month")
    )
    earned = F.col("opening") + F.col("written") - F.col("closing")
    return (
        fill_gaps(monthly, "month", last=last_month)
        .withColumn(
            "closing", (active_premium - F.col("partly_earned")).cast(TOTAL_TYPE)
        )
        .withColumn("opening", or_zero(F.lag("closing").over(Window.orderBy("month"))))
        .select(
            last_day_of("month").alias("month_end"),
            "opening",
            "written",
            earned.cast(TOTAL_TYPE).alias("earned"),
            "closing",
        )
    )


def monthly_earned_loss_ratio(
    policies: DataFrame, claims: DataFrame, as_of: date
) -> DataFrame:
    """Compute the ratio of claim cost to earned premium per calendar month and tenure.

    Earned premium is not rounded here, so policies are pre-aggregated by start date and tenure
    before being exploded into months.
    """
    earning_policies = policies.filter(is_earning())
    month = F.col("month")
    last_day = F.date_sub(_earning_end(as_of), 1)
    days = F.datediff(
        F.least(last_day, last_day_of(month)),
        F.greatest("start_date", first_day_of(month)),
    )
    earnings = (
        earning_policies.filter(F.col("start_date") <= as_of)
        .groupBy("tenure_years", "start_date")
        .agg(total("premium").alias("premium"))
        .withColumn(
            "month", F.explode(span(month_number("start_date"), month_number(last_day)))
        )
        .select(
            "tenure_years", month, (F.col("premium") * (days + 1)).alias("premium_days")
        )
    )
    costs = (
        claims.filter(F.col("claim_date") <= as_of)
        .groupBy(*POLICY_KEY, month_number("claim_date").alias("month"))
        .agg(total("claim_amount").alias("cost"))
        .join(earning_policies, POLICY_KEY)
        .select("tenure_years", month, "cost")
    )
    earned = ratio(or_zero(F.sum("premium_days")), tenure_days())
    return (
        earnings.unionByName(costs, allowMissingColumns=True)
        .groupBy("tenure_years", first_day_of(month).alias("month_start"))
        .agg(earned.alias("earned_premium"), total_or_zero("cost").alias("claim_cost"))
        .withColumn("loss_ratio", ratio("claim_cost", "earned_premium"))
    )


def _monthly_movements(policies: DataFrame, as_of: date) -> DataFrame:
    """Sum the premium of the policies ``written`` and newly ``fully_earned`` in each month.

    ``partly_earned`` is the cumulative earned premium of the policies still earning at month end.
    """
    sale_month = month_number("purchase_date")
    # First month in which the policy is both sold and fully earned at month end.
    final_month = F.when(
        is_earning(), F.greatest(sale_month, month_number(_earning_end(as_of)))
    )
    sold_policies = policies.filter(F.col("purchase_date") <= as_of).withColumns(
        {"sale_month": sale_month, "done_month": final_month}
    )
    is_sale = F.col("event") == "sale_month"
    premium = F.col("premium")
    return (
        sold_policies.groupBy("sale_month", "done_month")
        .agg(total(premium).alias("premium"))
        .unpivot("premium", ["sale_month", "done_month"], "event", "month")
        .unionByName(_partly_earned_by_month(sold_policies), allowMissingColumns=True)
        .groupBy("month")
        .agg(
            total_or_zero(F.when(is_sale, premium)).alias("written"),
            total_or_zero(F.when(~is_sale, premium)).alias("fully_earned"),
            total_or_zero("partly_earned").alias("partly_earned"),
        )
    )


def _partly_earned_by_month(sold_policies: DataFrame) -> DataFrame:
    """Sum the cumulative earned premium of the policies still earning at each month end.

    Earned premium is truncated to the cent per policy, so policies can't be pre-aggregated. The
    exploded rows are aggregated map-side and never shuffled.
    """
    months = span(
        F.greatest("sale_month", month_number("start_date")), F.col("done_month") - 1
    )
    return (
        sold_policies.withColumn("cents", to_cents("premium"))
        .withColumn("month", F.explode(months))
        .withColumn("month_end", last_day_of("month"))
        .withColumn("earned", earned_cents(F.col("cents"), F.col("month_end")))
        .groupBy("month")
        .agg(sum_cents_as_rupees("earned").alias("partly_earned"))
    )


def _earning_end(as_of: date) -> Column:
    """Return the exclusive end of a policy's earning period, counting days through ``as_of``."""
    days = F.least(tenure_days(), F.datediff(F.lit(as_of), "start_date") + 1)
    return F.date_add("start_date", days.cast("int"))
