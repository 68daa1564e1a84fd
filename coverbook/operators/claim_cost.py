"""Claim cost aggregations by time and amount, including claims with no matching policy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.distributed.joins import lookup_join
from coverbook.distributed.scratch import materialize
from coverbook.distributed.selection import SizeHistogram
from coverbook.functions.dates import first_day_of, month_number, month_start
from coverbook.functions.money import TOTAL_TYPE, total, total_or_zero
from coverbook.functions.numbers import ratio, integer_divide
from coverbook.operators.preparation import with_calendar
from coverbook.operators.series import fill_gaps, cumulative_window
from coverbook.sources.schemas import POLICY_KEY

CLAIM_MONTH_KEY = ["claim_year", "claim_month"]


def monthly_claim_cost(claims: DataFrame) -> DataFrame:
    """Sum cost by claim year and month, in order; undated claims form one row with null keys."""
    by_month = with_calendar(claims, "claim_date", "claim").groupBy(*CLAIM_MONTH_KEY)
    return by_month.agg(total("claim_amount").alias("total_claim_cost")).orderBy(
        *CLAIM_MONTH_KEY
    )


def summarise_loads(claims: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Aggregate claim count, cost and earliest report time by claim month and ``group_by``."""
    measures = {
        "claim_count": F.lit(1),
        "total_claim_cost": F.col("claim_amount"),
        "first_report": F.col("reported_at"),
    }
    return roll_up_summaries(
        with_calendar(claims, "claim_date", "claim").withColumns(measures), group_by
    )


def roll_up_summaries(summaries: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Roll up finer-grained summaries by claim month and ``group_by``."""
    return summaries.groupBy(*group_by, *CLAIM_MONTH_KEY).agg(
        F.sum("claim_count").alias("claim_count"),
        total_or_zero("total_claim_cost").alias("total_claim_cost"),
        F.min("first_report").alias("first_report"),
    )


def upsert_load(existing: DataFrame, summaries: DataFrame, load_id: int) -> DataFrame:
    """Upsert one load into a monthly table, replacing any existing figures for that load.

    Each month stores its per-load totals in ``loads``, so loads can be applied in any order.
    ``restated_cost`` is the part of a month's cost that was added after its first load.
    """
    cost = F.col("total_claim_cost")
    load_columns = ["load", "claim_count", "total_claim_cost"]
    other_loads = existing.select(*CLAIM_MONTH_KEY, F.inline("loads")).filter(
        F.col("load") != load_id
    )
    return (
        other_loads.unionByName(
            summaries.filter(F.col("load") == load_id).select(
                *CLAIM_MONTH_KEY, *load_columns
            )
        )
        .groupBy(*CLAIM_MONTH_KEY)
        .agg(
            F.sum("claim_count").alias("claim_count"),
            total(cost).alias("total_claim_cost"),
            F.min("load").alias("first_load"),
            F.max("load").alias("last_load"),
            (total(cost) - F.min_by(cost, "load"))
            .cast(TOTAL_TYPE)
            .alias("restated_cost"),
            F.sort_array(F.collect_list(F.struct(*load_columns))).alias("loads"),
        )
    )


def cost_trend(claims: DataFrame) -> DataFrame:
    """Return gap-filled monthly cost with YTD and trailing 12-month sums, and yearly growth."""
    monthly = (
        claims.filter(F.col("claim_date").isNotNull())
        .groupBy(month_number("claim_date").alias("month"))
        .agg(
            F.count("*").alias("claim_count"),
            total_or_zero("claim_amount").alias("claim_cost"),
        )
    )
    window = Window.orderBy("month")
    cost = F.col("claim_cost")
    series = fill_gaps(monthly, "month").withColumn(
        "year", F.year(first_day_of("month"))
    )
    return series.select(
        first_day_of("month").alias("month_start"),
        "claim_count",
        cost,
        F.sum(cost)
        .over(cumulative_window("month", ["year"]))
        .cast(TOTAL_TYPE)
        .alias("year_to_date_cost"),
        F.sum(cost)
        .over(window.rowsBetween(-11, 0))
        .cast(TOTAL_TYPE)
        .alias("trailing_12_cost"),
        ratio(cost, F.lag(cost, 12).over(window)).alias("yearly_factor"),
    )


def top_claims_per_month(
    policies: DataFrame, claims: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` largest claims with policy terms and share of monthly cost.

    Spark applies the rank limit in each task before the shuffle, so a high-volume month does not
    cause skew.
    """
    claim_columns = [*POLICY_KEY, "claim_date", "claim_amount"]
    valid_claims = claims.filter(
        F.col("claim_date").isNotNull() & F.col("claim_amount").isNotNull()
    )
    valid_claims = valid_claims.select(
        month_start("claim_date").alias("month_start"), *claim_columns
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("claim_amount"), "claim_date", *map(F.asc_nulls_last, POLICY_KEY)
    )
    ranked = valid_claims.withColumn("place", F.row_number().over(rank_window))
    top_claims = materialize(ranked.filter(F.col("place") <= top_n))
    policy_terms = policies.select(*POLICY_KEY, "tenure_years", "premium")
    # A left join can't broadcast its left side, so filter to the few matching policies first.
    matched_terms = lookup_join(
        policy_terms, top_claims.select(*POLICY_KEY), POLICY_KEY
    ).distinct()
    month_costs = valid_claims.groupBy("month_start").agg(
        total("claim_amount").alias("month_cost")
    )
    return (
        month_costs.join(top_claims, "month_start")
        .join(matched_terms, POLICY_KEY, "left")
        .withColumn("month_share", ratio("claim_amount", "month_cost"))
        .select(
            "month_start",
            "place",
            *claim_columns,
            "tenure_years",
            "premium",
            "month_share",
        )
    )


def amount_percentiles(
    claims: DataFrame, group_by: Sequence[str], percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank amount percentiles per group, and the cost above the highest."""
    if not all(0 < percent <= 100 for percent in percents):
        raise ValueError(f"percents must lie between 1 and 100, got {percents}")
    amount = F.col("claim_amount")
    columns = {
        "group": F.struct(*group_by),
        "amount": amount,
        "claims": F.lit(1),
        "cost": amount,
    }
    histogram = SizeHistogram(
        claims.filter(amount.isNotNull()).withColumns(columns).select(*columns)
    )
    targets = (
        histogram.bands.groupBy("group")
        .agg(F.sum("claims").alias("claim_count"), F.max("largest").alias("max_amount"))
        .withColumn("percent", F.explode(F.lit(list(percents))))
    )
    rank = integer_divide(F.col("claim_count") * F.col("percent") + 99, 100)
    claims_below = F.col("claim_count") - F.col("claims_above") - F.col("claims")

    def value_at_percentile(percent: int, column: str) -> Column:
        return F.max(F.when(F.col("percent") == percent, F.col(column)))

    return (
        histogram.descend_until(targets, claims_below < rank)
        .select("group.*", "*")
        .groupBy(*group_by, "claim_count")
        .agg(
            *(
                value_at_percentile(percent, "amount").alias(f"p{percent}")
                for percent in percents
            ),
            F.max("max_amount").alias("max_amount"),
            value_at_percentile(max(percents), "cost_above")
            .cast(TOTAL_TYPE)
            .alias("tail_cost"),
        )
    )
