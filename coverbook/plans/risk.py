"""Queries for exposure and claim concentration by vehicle, purchase day and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.assumptions import VALUATION_DATE
from coverbook.operators import customers, defects, exposure, renewals
from coverbook.sources.tables import (
    read_book,
    read_book_and_register,
    read_table,
    read_tables,
)


def policies_in_force_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily in-force policy count and premium per tenure."""
    return exposure.in_force_daily(
        read_table(spark, data_dir, "policies"), ["tenure_years"]
    )


def frequency_severity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claims per year of cover and cost per claim, by vehicle segment and territory."""
    return exposure.frequency_and_severity(
        *read_book_and_register(spark, data_dir), VALUATION_DATE
    )


def time_to_first_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim-free survival curve per tenure, by day of cover."""
    return exposure.claim_free_curve(
        *read_book(spark, data_dir), ["tenure_years"], VALUATION_DATE
    )


def purchase_day_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether policies sold on certain days of the month have more defect claims."""
    return defects.purchase_day_risk(*read_book(spark, data_dir), VALUATION_DATE)


def defect_batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag manufacturing batches with far more defect claims than others of the same model."""
    tables = read_tables(spark, data_dir, "vehicles", "policies", "claims")
    return defects.batch_alerts(*tables, VALUATION_DATE)


def customer_claim_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by claim cost, with their profit and cumulative share of cost."""
    return customers.claim_concentration(*read_book(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers who successively insured the same vehicles, with totals per group."""
    return customers.linked_groups(*read_book(spark, data_dir))


def renewal_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote a break-even premium per expiring policy, weighted by the customer's claim history."""
    return renewals.renewal_quotes(
        *read_book_and_register(spark, data_dir), VALUATION_DATE
    )
