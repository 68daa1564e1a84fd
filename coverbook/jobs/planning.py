"""Generate planned policies and rule-based claims from the vehicle register, and report on both."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.assumptions import (
    CLAIM_RULES,
    PRODUCT,
    SALES_PLAN,
    VALUATION_DATE,
    ClaimRule,
    Product,
    SalesPlan,
)
from coverbook.jobs.reports import publish_reports
from coverbook.operators.claim_rules import rule_claims
from coverbook.operators.preparation import plan_book
from coverbook.sources.outputs import publish_table
from coverbook.sources.tables import read_table


def build_policy_book(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    plan: SalesPlan = SALES_PLAN,
    product: Product = PRODUCT,
) -> DataFrame:
    """Publish one planned policy per registered vehicle, with cover dates and premium."""
    vehicles = read_table(spark, input_dir, "vehicles")
    return publish_table(plan_book(vehicles, plan, product), output_dir)


def build_rule_claims(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: Sequence[ClaimRule] = CLAIM_RULES,
) -> DataFrame:
    """Generate rule-based claims for the booked policies and publish them as a single table."""
    return publish_table(
        rule_claims(read_table(spark, input_dir, "policies"), rules), output_dir
    )


def run_planned_book_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date = VALUATION_DATE,
    plan: SalesPlan = SALES_PLAN,
    product: Product = PRODUCT,
    rules: Sequence[ClaimRule] = CLAIM_RULES,
) -> DataFrame:
    """Estimate the premium and claim cost of covering every registered vehicle.

    Publishes the planned ``policies``, their rule-based ``claims`` and the portfolio ``reports``.
    """
    policies = build_policy_book(
        spark, input_dir, f"{output_dir}/policies", plan, product
    )
    claims = publish_table(rule_claims(policies, rules), f"{output_dir}/claims")
    return publish_reports(
        policies, claims, f"{output_dir}/reports", plan.first_day.year, as_of
    )
