"""Forecast monthly claim cost a year ahead using a linear trend with seasonal adjustment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coverbook.functions.dates import first_day_of, last_complete_month, month_number
from coverbook.functions.money import total, total_or_zero
from coverbook.functions.numbers import or_zero, ratio, span

HORIZON_MONTHS = 12
# All past months are used, with exponentially decaying weights that halve over this period.
HALF_LIFE_MONTHS = 12
# Only a few years carry significant weight, so seasonal deviations are damped by this factor.
SEASON_CREDIBILITY = 0.5


def forecast_monthly_cost(claims: DataFrame, origins: Sequence[date]) -> DataFrame:
    """Forecast twelve months of claim cost for each origin from the preceding complete months.

    ``actual_cost`` is populated for months that are complete by the latest origin, so any earlier
    origin serves as a backtest.
    """
    months_ahead, cost = F.col("ahead"), F.col("cost")
    origin_window = Window.partitionBy("origin").orderBy(months_ahead)
    full_window = origin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    season_window = full_window.partitionBy("origin", F.pmod(months_ahead, F.lit(12)))

    # Exclude months before the first claim, which would distort the trend of a new book.
    history = F.when(
        (months_ahead <= 0) & (F.sum("claims").over(origin_window) > 0),
        cost.cast("double"),
    )
    weight = F.when(
        F.col("history").isNotNull(), F.pow(F.lit(2.0), months_ahead / HALF_LIFE_MONTHS)
    )

    def weighted_mean(value: Column, window: WindowSpec = full_window) -> Column:
        return ratio(F.sum(weight * value).over(window), F.sum(weight).over(window))

    past_cost = F.col("history")
    centred = F.col("centred")
    slope = or_zero(
        ratio(weighted_mean(centred * past_cost), weighted_mean(centred * centred))
    )
    seasonality = ratio(
        weighted_mean(past_cost, season_window),
        weighted_mean(F.col("trend"), season_window),
    )
    forecast = F.col("trend") * (1 + SEASON_CREDIBILITY * or_zero(seasonality - 1))
    return (
        _build_monthly_series(claims, origins)
        .withColumn("history", history)
        .withColumn("centred", months_ahead - weighted_mean(months_ahead))
        .withColumn(
            "trend", F.greatest(weighted_mean(past_cost) + slope * centred, F.lit(0.0))
        )
        .withColumn("forecast_cost", F.greatest(forecast, F.lit(0.0)))
        .filter(months_ahead > 0)
        .select(
            "origin",
            first_day_of("month").alias("month_start"),
            F.when(F.col("month") <= last_complete_month(max(origins)), cost).alias(
                "actual_cost"
            ),
            "forecast_cost",
        )
    )


def _build_monthly_series(claims: DataFrame, origins: Sequence[date]) -> DataFrame:
    """List each origin's history and horizon months; ``ahead`` is 0 for the last complete one."""
    origin_structs = [
        F.struct(
            F.lit(origin).alias("origin"), last_complete_month(origin).alias("base")
        )
        for origin in origins
    ]
    exploded_origins = F.inline(F.array(*origin_structs))
    month = F.col("month")
    horizon_end = F.col("base") + HORIZON_MONTHS
    monthly = (
        claims.groupBy(month_number("claim_date").alias("month"))
        .agg(F.count("*").alias("claims"), total("claim_amount").alias("cost"))
        .select("*", exploded_origins)
        .filter(month <= horizon_end)
    )
    origins_df = claims.sparkSession.range(1, numPartitions=1).select(exploded_origins)
    next_month = F.lead(month).over(Window.partitionBy("origin").orderBy(month))
    masked_measures = {
        name: F.when(F.col("later") == 0, F.col(name)) for name in ("claims", "cost")
    }
    return (
        origins_df.withColumn("month", F.explode(F.array("base", horizon_end)))
        .unionByName(monthly, allowMissingColumns=True)
        # Fill gaps by generating rows for the missing months after each existing month.
        .withColumn("gap", or_zero(next_month - month))
        .withColumn("later", F.explode(span(0, F.col("gap"))))
        .withColumns({**masked_measures, "month": month + F.col("later")})
        .groupBy("origin", "month", (F.col("month") - F.col("base")).alias("ahead"))
        .agg(F.sum("claims").alias("claims"), total_or_zero("cost").alias("cost"))
    )
