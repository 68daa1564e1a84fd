"""Queries for written, earned and unearned premium."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.assumptions import SALE_YEAR, VALUATION_DATE
from coverbook.operators import premium
from coverbook.sources.tables import read_book, read_table


def written_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute written premium for the whole book and for the sale year."""
    return premium.written_premium(read_table(spark, data_dir, "policies"), [SALE_YEAR])


def earned_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled daily and monthly rates and the premium earned by the valuation date."""
    return premium.pooled_earnings(
        read_table(spark, data_dir, "policies"), VALUATION_DATE
    )


def daily_premium_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the book's premium per day of policy term."""
    rates = earned_premium(spark, data_dir)
    return rates.select("total_premium", "total_tenure_days", "daily_premium")


def monthly_premium_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly premium earned by one policy at the pooled daily rate."""
    return earned_premium(spark, data_dir).select("monthly_premium")


def earned_premium_pro_rata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split premium into earned and unearned, pro rata from each policy's cover start date."""
    return premium.pro_rata_earnings(
        read_table(spark, data_dir, "policies"), VALUATION_DATE
    )


def premium_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate unearned premium evenly over the 46 months after the valuation date."""
    return premium.runoff(read_table(spark, data_dir, "policies"), VALUATION_DATE)


def unearned_premium_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the unearned premium balance forward by month: opening, written, earned and closing."""
    return premium.unearned_rollforward(
        read_table(spark, data_dir, "policies"), VALUATION_DATE
    )


def monthly_earned_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss ratio on earned premium per calendar month and tenure."""
    return premium.monthly_earned_loss_ratio(
        *read_book(spark, data_dir), VALUATION_DATE
    )
