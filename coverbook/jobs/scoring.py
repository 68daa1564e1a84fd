"""Fit and save a risk model, then score the policies with the saved model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.assumptions import VALUATION_DATE
from coverbook.distributed.scratch import materialize
from coverbook.models.glm import RatingModel
from coverbook.models.risk import Frequency, Propensity, RiskTarget, Severity
from coverbook.sources.tables import read_book_and_register


def fit_and_score(
    spark: SparkSession, input_dir: str, output_dir: str, target: RiskTarget
) -> DataFrame:
    """Fit a model for ``target``, save it to ``output_dir`` and return every policy's score."""
    observations = materialize(
        target.observe(*read_book_and_register(spark, input_dir))
    )
    target.fit(observations).save(spark, output_dir)
    return target.score(observations, RatingModel.load(spark, output_dir))


def fit_claim_propensity(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Fit and save a model of the probability of a claim in the first year of cover."""
    return fit_and_score(spark, input_dir, output_dir, Propensity(as_of))


def fit_claim_frequency(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Fit and save a model of the number of claims per year of cover."""
    return fit_and_score(spark, input_dir, output_dir, Frequency(as_of))


def fit_claim_severity(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Fit and save a model of the cost per claim."""
    return fit_and_score(spark, input_dir, output_dir, Severity())
