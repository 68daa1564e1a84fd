"""Exposure, claim frequency and severity, and time to first claim."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook.assumptions import DAYS_PER_YEAR
from coverbook.distributed.joins import salted_join
from coverbook.functions.cover import has_cover, is_exposed
from coverbook.functions.money import TOTAL_TYPE, total, total_or_zero
from coverbook.functions.numbers import ratio
from coverbook.operators.experience import exposed_experience
from coverbook.operators.series import fill_gaps, cumulative_window
from coverbook.sources.register import VEHICLE_KEY


def in_force_daily(policies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute in-force policy count, in-force premium and policy starts per group and day.

    Uses a cumulative sum of daily start and end deltas to avoid exploding policies by day.
    """
    periods = (
        policies.filter(has_cover())
        .groupBy(*by, "start_date", "end_date")
        .agg(F.count("*").alias("policies"), total("premium").alias("premium"))
    )
    boundaries = F.posexplode(F.array("start_date", "end_date")).alias(
        "is_end", "moved_on"
    )
    sign = 1 - 2 * F.col("is_end")
    deltas = (
        periods.select("*", boundaries)
        .groupBy(*by, F.unix_date("moved_on").alias("day"))
        .agg(
            F.sum(sign * F.col("policies")).alias("policies"),
            total_or_zero(sign * F.col("premium")).alias("premium"),
            F.sum((1 - F.col("is_end")) * F.col("policies")).alias("policies_starting"),
        )
    )
    daily = fill_gaps(deltas, "day", by).select(
        F.date_from_unix_date("day").alias("cover_date"),
        *by,
        F.sum("policies").over(cumulative_window("day", by)).alias("policies_in_force"),
        F.sum("premium")
        .over(cumulative_window("day", by))
        .cast(TOTAL_TYPE)
        .alias("premium_in_force"),
        "policies_starting",
    )
    return daily.filter(F.col("policies_in_force") > 0)


def exposure_totals(
    policies: DataFrame, claims: DataFrame, by: Sequence[str], as_of: date
) -> DataFrame:
    """Aggregate exposed policies, exposure years to date and claims during exposure per group."""
    return (
        exposed_experience(policies, claims, as_of)
        .groupBy(*by)
        .agg(
            F.count("*").alias("policy_count"),
            (F.sum("exposed_days") / DAYS_PER_YEAR).alias("exposure_years"),
            F.sum("claim_count").alias("claim_count"),
            total("claim_cost").alias("claim_cost"),
        )
    )


def frequency_and_severity(
    policies: DataFrame, claims: DataFrame, register: DataFrame, as_of: date
) -> DataFrame:
    """Compute claims per exposure year and cost per claim, by vehicle segment and territory."""
    by = ["segment", "territory"]
    enriched = salted_join(
        policies.filter(is_exposed(as_of)), register, VEHICLE_KEY, "left"
    )
    labels = {
        name: F.when(F.col(name) != "", F.col(name)).otherwise("unknown") for name in by
    }
    return exposure_totals(enriched.withColumns(labels), claims, by, as_of).withColumns(
        {
            "frequency": ratio("claim_count", "exposure_years"),
            "severity": ratio("claim_cost", "claim_count"),
        }
    )


def claim_free_curve(
    policies: DataFrame, claims: DataFrame, by: Sequence[str], as_of: date
) -> DataFrame:
    """Compute the Kaplan-Meier share of claim-free policies after each day with a first claim.

    A policy without a claim is at risk through its last exposed day and is then right-censored, so
    recent policies don't bias the curve upward.
    """
    claim_day = F.datediff("first_claim_date", "start_date")
    event_table = (
        exposed_experience(policies, claims, as_of)
        .groupBy(
            *by, F.coalesce(claim_day, F.col("exposed_days") - 1).alias("cover_day")
        )
        .agg(
            F.count("*").alias("leaving"),
            F.count("first_claim_date").alias("first_claims"),
        )
    )
    at_risk_window = Window.partitionBy(*by).orderBy(F.desc("cover_day"))
    survival = F.product(1 - ratio("first_claims", "at_risk")).over(
        cumulative_window("cover_day", by)
    )
    return (
        event_table.withColumn("at_risk", F.sum("leaving").over(at_risk_window))
        .filter(F.col("first_claims") > 0)
        .select(
            *by,
            "cover_day",
            "at_risk",
            "first_claims",
            survival.alias("claim_free_share"),
        )
    )
