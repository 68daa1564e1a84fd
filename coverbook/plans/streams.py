"""Streaming jobs, each starting from empty state and processing all available input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.distributed.scratch import make_scratch_path
from coverbook.streaming.amendments import ClaimThenCancel, LatestTerms
from coverbook.streaming.book_position import LossRatioByTenure, PotentialLiability
from coverbook.streaming.claim_totals import MonthlyClaimCost, WeeklyClaimLoad
from coverbook.streaming.daily_close import DailyClaimClose
from coverbook.streaming.orders import WrittenPremium


def stream_monthly_claim_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly claim cost incrementally from both claim feeds."""
    return MonthlyClaimCost(
        spark, data_dir, make_scratch_path(spark, "monthly-cost")
    ).catch_up()


def stream_weekly_claim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim volume and cost over sliding seven-day windows."""
    return WeeklyClaimLoad(
        spark, data_dir, make_scratch_path(spark, "weekly-load")
    ).catch_up()


def stream_loss_ratio_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the book and claimant loss ratios per tenure as claims arrive."""
    return LossRatioByTenure(
        spark, data_dir, make_scratch_path(spark, "loss-ratio")
    ).catch_up()


def stream_potential_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track potential liability per tenure, reducing it on each policy's first claim."""
    return PotentialLiability(
        spark, data_dir, make_scratch_path(spark, "liability")
    ).catch_up()


def stream_written_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate premium by sale month from the order stream, net of duplicates and corrections."""
    return WrittenPremium(
        spark, data_dir, make_scratch_path(spark, "written-premium")
    ).catch_up()


def stream_policy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest terms of each amended policy, handling late and out-of-order changes."""
    return LatestTerms(
        spark, data_dir, make_scratch_path(spark, "latest-terms")
    ).catch_up()


def stream_claim_then_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cancellations within thirty days after a claim is reported."""
    return ClaimThenCancel(
        spark, data_dir, make_scratch_path(spark, "claim-then-cancel")
    ).catch_up()


def stream_daily_claim_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalise claim totals per reporting day, recording late arrivals as adjustments."""
    return DailyClaimClose(
        spark, data_dir, make_scratch_path(spark, "daily-close")
    ).run_to_end()
