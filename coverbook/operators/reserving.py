"""Loss development and reserves for incurred but not reported (IBNR) claims.

Claims are first aggregated into a monthly development triangle; all windows run over that triangle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.functions.dates import month_number, month_start
from coverbook.functions.money import TOTAL_TYPE, total, total_or_zero
from coverbook.functions.numbers import ratio
from coverbook.operators.series import fill_gaps, cumulative_window
from coverbook.sources.schemas import POLICY_KEY


def cohort_development(
    policies: DataFrame, claims: DataFrame, as_of: date
) -> DataFrame:
    """Compute cumulative claim cost and loss ratio by sale month and development age."""
    sold_policies = policies.filter(F.col("purchase_date") <= as_of).select(
        *POLICY_KEY, month_start("purchase_date").alias("sale_month"), "premium"
    )
    costs = (
        claims.filter(F.col("claim_date") <= as_of)
        .groupBy(*POLICY_KEY, month_start("claim_date").alias("claim_month"))
        .agg(total("claim_amount").alias("cost"))
        .join(sold_policies, POLICY_KEY)
        .select(
            "sale_month",
            _month_lag("sale_month", "claim_month").alias("age_months"),
            "cost",
        )
    )
    cells = (
        sold_policies.select("sale_month", F.lit(0).alias("age_months"), "premium")
        .unionByName(costs, allowMissingColumns=True)
        .groupBy("sale_month", "age_months")
        .agg(
            total_or_zero("premium").alias("premium"),
            total_or_zero("cost").alias("cost"),
        )
    )
    cohort_window = cumulative_window("age_months", ["sale_month"])
    return (
        fill_gaps(
            cells, "age_months", ["sale_month"], last=_month_lag("sale_month", as_of)
        )
        .select(
            "sale_month",
            "age_months",
            F.sum("premium")
            .over(cohort_window)
            .cast(TOTAL_TYPE)
            .alias("cohort_premium"),
            F.sum("cost").over(cohort_window).cast(TOTAL_TYPE).alias("cumulative_cost"),
        )
        .withColumn("loss_ratio", ratio("cumulative_cost", "cohort_premium"))
    )


def reporting_triangle(claims: DataFrame, as_of: date) -> DataFrame:
    """Aggregate claim count and cost by claim month and reporting lag, as known on ``as_of``."""
    cells = (
        claims.filter(
            (F.col("claim_date") <= as_of) & (F.to_date("reported_at") <= as_of)
        )
        .groupBy(
            month_start("claim_date").alias("claim_month"),
            _month_lag("claim_date", "reported_at").alias("lag_months"),
        )
        .agg(
            F.count("*").alias("claim_count"),
            total_or_zero("claim_amount").alias("claim_cost"),
        )
    )
    triangle = fill_gaps(
        cells, "lag_months", ["claim_month"], 0, _month_lag("claim_month", as_of)
    )
    cumulative_cost = F.sum("claim_cost").over(
        cumulative_window("lag_months", ["claim_month"])
    )
    return triangle.withColumn("cumulative_cost", cumulative_cost.cast(TOTAL_TYPE))


def chain_ladder(claims: DataFrame, as_of: date) -> DataFrame:
    """Estimate ultimate cost and ``reserve`` per claim month using the chain-ladder method.

    Each lag is the current age of at most one claim month, so a single aggregation by lag yields
    both the link ratio into that lag and the claim month on the latest diagonal.
    """
    cumulative_cost = F.col("cumulative_cost")
    is_latest = F.col("lag_months") == _month_lag("claim_month", as_of)
    link_ratio = ratio(
        F.sum(cumulative_cost), F.sum(cumulative_cost - F.col("claim_cost"))
    )
    lags = (
        reporting_triangle(claims, as_of)
        .groupBy("lag_months")
        .agg(
            F.coalesce(link_ratio, F.lit(1.0)).alias("growth"),
            F.max(F.when(is_latest, F.col("claim_month"))).alias("claim_month"),
            F.max(F.when(is_latest, cumulative_cost)).alias("reported_cost"),
        )
    )
    later_lags = Window.orderBy(F.desc("lag_months")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    development_factor = F.coalesce(F.product("growth").over(later_lags), F.lit(1.0))
    ultimate = F.col("reported_cost") * F.col("development_factor")
    return (
        lags.select(
            "claim_month",
            "reported_cost",
            development_factor.alias("development_factor"),
        )
        .filter(F.col("claim_month").isNotNull())
        .withColumns(
            {"ultimate_cost": ultimate, "reserve": ultimate - F.col("reported_cost")}
        )
    )


def _month_lag(start: str, end: str | date) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, floored at 0."""
    return F.greatest(month_number(end) - month_number(start), F.lit(0))
