"""Run the full portfolio analysis and publish one table per report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.assumptions import SALE_YEAR, VALUATION_DATE
from coverbook.distributed.concurrency import run_concurrently
from coverbook.distributed.scratch import materialize
from coverbook.functions.numbers import ColumnOrName, as_column
from coverbook.operators.claim_cost import monthly_claim_cost
from coverbook.operators.experience import policy_experience, roll_up
from coverbook.operators.liability import flat_liability
from coverbook.operators.premium import pooled_earnings
from coverbook.operators.preparation import sold_in
from coverbook.operators.profitability import results_on_basis, with_stressed_cost
from coverbook.sources.outputs import VersionedOutput, publish_tables
from coverbook.sources.tables import check_files, read_book

REPORT_SCHEMA = "segment string, value double"


def run_portfolio_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    sale_year: int = SALE_YEAR,
    as_of: date = VALUATION_DATE,
) -> DataFrame:
    """Publish premium, claim, loss ratio and liability reports for booked policies and claims."""
    check_files(spark, input_dir, "policies", "claims")
    return publish_reports(*read_book(spark, input_dir), output_dir, sale_year, as_of)


def publish_reports(
    policies: DataFrame, claims: DataFrame, output_dir: str, sale_year: int, as_of: date
) -> DataFrame:
    """Write each report to its own ``report=<name>`` partition and publish them atomically."""
    reports = build_portfolio_reports(policies, claims, sale_year, as_of)
    metadata = {"sale_year": sale_year, "as_of": as_of.isoformat()}
    publish_tables(
        {f"report={name}": df for name, df in reports.items()}, output_dir, metadata
    )
    return read_reports(policies.sparkSession, output_dir)


def read_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest complete set of reports as rows of ``report``, ``segment`` and ``value``."""
    reports = spark.read.schema(REPORT_SCHEMA).parquet(
        VersionedOutput(spark, output_dir).folder()
    )
    return reports.select("report", "segment", "value")


def build_portfolio_reports(
    policies: DataFrame, claims: DataFrame, sale_year: int, as_of: date
) -> dict[str, DataFrame]:
    """Build the portfolio reports on the claimant basis, keyed by report name.

    Claims are joined to policies once and aggregated by tenure and purchase month. Every report
    that needs both tables is a roll-up of that small aggregate.
    """
    experience = policy_experience(sold_in(policies, None), claims)
    summaries = [
        roll_up(experience, ["tenure_years", "purchase_year", "purchase_month"]),
        monthly_claim_cost(claims),
        pooled_earnings(policies, as_of),
    ]
    totals, monthly_cost, earnings = run_concurrently(
        policies.sparkSession, materialize, summaries
    )
    sale_year_totals = totals.filter(F.col("purchase_year") == sale_year)
    portfolio = with_stressed_cost(results_on_basis(totals, [], "claimant"))
    by_tenure = results_on_basis(totals, ["tenure_years"], "claimant")
    by_sale_month = results_on_basis(sale_year_totals, ["purchase_month"], "claimant")
    by_month_all_years = results_on_basis(totals, ["purchase_month"], "claimant")
    return {
        "written_premium": _format_report(roll_up(sale_year_totals, []), "premium"),
        "monthly_claim_cost": _format_report(
            monthly_cost, "total_claim_cost", _claim_month_label()
        ),
        "ratio_by_tenure": _format_report(by_tenure, "loss_ratio", "tenure_years"),
        "ratio_by_sale_month": _format_report(
            by_sale_month, "loss_ratio", "purchase_month"
        ),
        "ratio_by_month_all_years": _format_report(
            by_month_all_years, "loss_ratio", "purchase_month"
        ),
        "portfolio_ratio": _format_report(portfolio, "loss_ratio"),
        "stressed_ratio": _format_report(portfolio, "future_loss_ratio"),
        "profit_by_tenure": _format_report(by_tenure, "profit", "tenure_years"),
        "liability": _format_report(roll_up(totals, []), flat_liability()),
        "daily_premium": _format_report(earnings, "daily_premium"),
        "monthly_premium": _format_report(earnings, "monthly_premium"),
        "earned_premium": _format_report(earnings, "earned_premium"),
    }


def _format_report(
    df: DataFrame, value: ColumnOrName, segment: ColumnOrName | None = None
) -> DataFrame:
    label = F.lit("all") if segment is None else as_column(segment).cast("string")
    return df.select(
        F.coalesce(label, F.lit("unknown")).alias("segment"),
        as_column(value).cast("double").alias("value"),
    )


def _claim_month_label() -> Column:
    label = F.format_string("%04d-%02d", "claim_year", "claim_month")
    return F.when(F.col("claim_year").isNotNull(), label)
