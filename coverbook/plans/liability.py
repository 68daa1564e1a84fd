"""Queries for potential liability and claim reserves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.assumptions import VALUATION_DATE
from coverbook.operators import liability, reserving
from coverbook.sources.tables import read_book, read_table


def unclaimed_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policies with no claims."""
    return liability.filter_unclaimed_policies(*read_book(spark, data_dir))


def potential_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liability assuming exactly one claim per claim-free policy."""
    return liability.liability(*read_book(spark, data_dir))


def unexpired_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liability assuming exactly one claim per unexpired claim-free policy."""
    return liability.liability(*read_book(spark, data_dir), as_of=VALUATION_DATE)


def liability_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute potential liability as of each past month end, using the claims known by then."""
    return liability.liability_by_month_end(*read_book(spark, data_dir), VALUATION_DATE)


def cohort_loss_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss ratio development by age for each sale-month cohort."""
    return reserving.cohort_development(*read_book(spark, data_dir), VALUATION_DATE)


def claim_reporting_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the development triangle of reported cost by claim month and reporting lag."""
    return reserving.reporting_triangle(
        read_table(spark, data_dir, "claims"), VALUATION_DATE
    )


def chain_ladder_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incurred but not reported (IBNR) reserve per claim month."""
    return reserving.chain_ladder(read_table(spark, data_dir, "claims"), VALUATION_DATE)
