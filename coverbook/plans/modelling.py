"""Models fitted to the book's historical policy and claim data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.assumptions import BACK_TEST_DATE, VALUATION_DATE
from coverbook.distributed.scratch import make_scratch_path
from coverbook.jobs import scoring
from coverbook.models import cost_at_risk, relativities
from coverbook.models.anomalies import score_anomalies
from coverbook.models.bootstrap import bootstrap_loss_ratio
from coverbook.models.expected_liability import expected_liability
from coverbook.models.forecast import forecast_monthly_cost
from coverbook.models.segments import segment_customers
from coverbook.sources.tables import read_book, read_book_and_register, read_table

_ORIGINS = (BACK_TEST_DATE, VALUATION_DATE)


def rating_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit tenure, segment and territory relativities that reproduce each level's claim cost."""
    tables = read_book_and_register(spark, data_dir)
    return relativities.rating_relativities(*tables, VALUATION_DATE)


def loss_ratio_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the loss ratio per tenure, with a standard error and 95% confidence interval."""
    return bootstrap_loss_ratio(*read_book(spark, data_dir), ["tenure_years"])


def claim_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each policy's probability of a claim in its first year of cover."""
    return scoring.fit_claim_propensity(
        spark, data_dir, make_scratch_path(spark, "propensity")
    )


def claim_frequency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the number of claims per year of cover for each policy with exposure."""
    return scoring.fit_claim_frequency(
        spark, data_dir, make_scratch_path(spark, "frequency")
    )


def claim_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cost per claim for each policy."""
    return scoring.fit_claim_severity(
        spark, data_dir, make_scratch_path(spark, "severity")
    )


def expected_liability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each open policy's future claim cost, with a backtest one year earlier."""
    return expected_liability(*read_book_and_register(spark, data_dir), _ORIGINS)


def monthly_claim_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly claim cost one year ahead, with a backtest one year earlier."""
    return forecast_monthly_cost(read_table(spark, data_dir, "claims"), _ORIGINS)


def claim_cost_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean and upper quantiles of next year's claim cost, per tenure and overall."""
    return cost_at_risk.claim_cost_at_risk(*read_book(spark, data_dir), VALUATION_DATE)


def customer_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by size, premium and claims."""
    return segment_customers(*read_book(spark, data_dir))


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all claims by an anomaly score based on amount, timing and recurrence."""
    return score_anomalies(*read_book_and_register(spark, data_dir))
