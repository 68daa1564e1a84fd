"""Queries for loss ratios and profit.

Queries named ``book_...`` use book premium, which counts every policy once. The unprefixed ratio
and profit queries use claimant premium, which counts a policy once per claim and excludes
claim-free policies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.assumptions import SALE_YEAR
from coverbook.distributed.scratch import make_scratch_path
from coverbook.jobs.reports import run_portfolio_reports
from coverbook.operators import pricing, profitability
from coverbook.sources.tables import read_book

_TENURE = ["tenure_years"]
_SALE_MONTH = ["purchase_month"]


def portfolio_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis and write twelve reports on premium, claims, ratios and liability."""
    return run_portfolio_reports(spark, data_dir, make_scratch_path(spark, "reports"))


def loss_ratio_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss ratio on claimant premium per tenure."""
    ratios = profitability.loss_ratio(*read_book(spark, data_dir), _TENURE, "claimant")
    return ratios.orderBy(_TENURE)


def loss_ratio_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss ratio on claimant premium per month of the sale year."""
    policies, claims = read_book(spark, data_dir)
    ratios = profitability.loss_ratio(
        policies, claims, _SALE_MONTH, "claimant", SALE_YEAR
    )
    return ratios.orderBy(_SALE_MONTH)


def loss_ratio_by_month_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claimant loss ratio per sale month across all years to show seasonality."""
    ratios = profitability.loss_ratio(
        *read_book(spark, data_dir), _SALE_MONTH, "claimant"
    )
    return ratios.orderBy(_SALE_MONTH)


def portfolio_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss ratio on claimant premium for the whole portfolio."""
    return profitability.loss_ratio(*read_book(spark, data_dir), [], "claimant")


def profit_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claimant premium, claim cost and profit per tenure."""
    return profitability.profit(
        *read_book(spark, data_dir), _TENURE, "claimant"
    ).orderBy(_TENURE)


def claim_growth_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress test the claimant loss ratio with a one-off 5% claim cost rise at fixed premium."""
    return profitability.stress_test_portfolio(*read_book(spark, data_dir), "claimant")


def book_loss_ratio_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss ratio on book premium per tenure."""
    policies, claims = read_book(spark, data_dir)
    return profitability.segment_results(policies, claims, _TENURE, "book").drop(
        "profit"
    )


def book_loss_ratio_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss ratio on book premium per month of the sale year."""
    policies, claims = read_book(spark, data_dir)
    monthly_results = profitability.segment_results(
        policies, claims, _SALE_MONTH, "book", SALE_YEAR
    )
    return monthly_results.drop("profit")


def book_portfolio_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss ratio on book premium for the whole portfolio."""
    return profitability.segment_results(*read_book(spark, data_dir), [], "book").drop(
        "profit"
    )


def book_profit_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit per tenure, including premium from claim-free policies."""
    return profitability.profit(*read_book(spark, data_dir), _TENURE, "book")


def most_profitable_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenure with the highest profit on book premium."""
    return profitability.best_segment(*read_book(spark, data_dir), _TENURE, "book")


def claim_growth_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the book's cost, loss ratio and profit over five years of 5% claim growth."""
    return profitability.project_claim_growth(*read_book(spark, data_dir), "book")


def loss_ratio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute book premium, cost and loss ratio by tenure, sale year and month, with subtotals."""
    dimensions = ["tenure_years", "purchase_year", "purchase_month"]
    return profitability.loss_ratio_cube(*read_book(spark, data_dir), dimensions)


def basis_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile book premium with claimant premium, and all claims with matched claims."""
    return profitability.reconcile_bases(*read_book(spark, data_dir))


def break_even_rate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the break-even annual rate per tenure, at current cost and under claim growth."""
    return pricing.break_even_rates(*read_book(spark, data_dir))


def target_ratio_deductible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum deductible per tenure for target loss ratios of 50%, 75% and 100%."""
    return pricing.target_deductibles(*read_book(spark, data_dir), _TENURE)
