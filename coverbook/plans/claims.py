"""Queries that analyse claims over time, by size and by policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.assumptions import SALE_YEAR
from coverbook.distributed.scratch import make_scratch_path
from coverbook.jobs import upkeep
from coverbook.operators import claim_cost, ledgers, sketches
from coverbook.sources.tables import read_book, read_table


def monthly_claim_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim cost by calendar year and month."""
    return claim_cost.monthly_claim_cost(read_table(spark, data_dir, "claims"))


def monthly_claim_cost_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly cost table incrementally, showing restatements from late reports."""
    return upkeep.refresh_monthly_claim_cost(
        spark, data_dir, make_scratch_path(spark, "monthly-cost")
    )


def claim_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly claim cost with YTD, trailing 12-month totals and YoY growth."""
    return claim_cost.cost_trend(read_table(spark, data_dir, "claims"))


def claim_policy_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims on policies sold in the sale year, with tenure, sale month and premium."""
    return ledgers.claim_detail(*read_book(spark, data_dir), SALE_YEAR)


def repeat_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's claims in order, with time gaps and cumulative cost versus premium."""
    return ledgers.claim_history(*read_book(spark, data_dir))


def top_claims_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest claims per month, with policy terms and share of monthly cost."""
    return claim_cost.top_claims_per_month(*read_book(spark, data_dir))


def claim_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact claim amount percentiles and tail cost per claim type."""
    return claim_cost.amount_percentiles(
        read_table(spark, data_dir, "claims"), ["claim_type"]
    )


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of claim amount per tenure and claim year."""
    return sketches.claim_size_quantiles(*read_book(spark, data_dir))


def approx_claimant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of customers and vehicles with claims by month, year and overall."""
    return upkeep.summarise_claimants(
        spark, data_dir, make_scratch_path(spark, "claimants")
    )


def approx_frequent_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who file more than 0.2% of all claims."""
    return sketches.frequent_claimants(read_table(spark, data_dir, "claims"))
