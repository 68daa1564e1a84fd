"""Policy-level risk models for claim propensity, frequency and severity."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.assumptions import DAYS_PER_YEAR, FLAT_CLAIM_AMOUNT
from coverbook.functions.numbers import ratio
from coverbook.models.factors import (
    POLICY_FACTORS,
    VEHICLE_FACTORS,
    is_held_out,
    with_rating_factors,
)
from coverbook.models.glm import Link, RatingModel, fit_rating_model
from coverbook.operators.experience import (
    exposed_experience,
    policy_experience,
    with_claims_between,
)
from coverbook.sources.schemas import POLICY_KEY


class RiskTarget(ABC):
    """Base class for a per-policy prediction target, covering preparation, fitting and scoring."""

    observed: ClassVar[tuple[str, ...]]
    prediction: ClassVar[str]
    link: ClassVar[Link]
    fallback_mean: ClassVar[float]
    factors: ClassVar[tuple[str, ...]] = (*VEHICLE_FACTORS, *POLICY_FACTORS)

    def observe(
        self, policies: DataFrame, claims: DataFrame, register: DataFrame
    ) -> DataFrame:
        """Return one row per policy with its factors, observed outcomes and ``held_out`` flag."""
        # The factors are the widest columns, so they are added after the join with the claims.
        observations = with_rating_factors(
            self._with_outcome(policies, claims), register, policies
        )
        held_out = is_held_out().alias("held_out")
        return observations.select(*POLICY_KEY, *self.factors, *self.observed, held_out)

    def fit(self, observations: DataFrame) -> RatingModel:
        """Fit a model to the observations, excluding the holdout set."""
        training_df = observations.filter(~F.col("held_out")).withColumns(
            self._evidence()
        )
        return fit_rating_model(
            training_df, self.factors, self.link, self.fallback_mean
        )

    def score(self, observations: DataFrame, model: RatingModel) -> DataFrame:
        """Return each policy's prediction alongside its observed outcomes."""
        predicted = model.predict().alias(self.prediction)
        return observations.select(*POLICY_KEY, *self.observed, "held_out", predicted)

    @abstractmethod
    def _with_outcome(self, policies: DataFrame, claims: DataFrame) -> DataFrame:
        """Add the ``observed`` columns."""

    @abstractmethod
    def _evidence(self) -> dict[str, Column]:
        """Return expressions for the ``weight``, ``outcome`` and ``claims`` training columns."""


@dataclass(frozen=True)
class Propensity(RiskTarget):
    """The probability of a claim in the first year of cover.

    ``claimed`` is null unless that year is complete by ``as_of``.
    """

    as_of: date

    observed = ("claimed",)
    prediction = "probability"
    link = "logit"
    fallback_mean = 0.5

    def _with_outcome(self, policies: DataFrame, claims: DataFrame) -> DataFrame:
        start = F.col("start_date")
        is_year_complete = start <= self.as_of - timedelta(days=DAYS_PER_YEAR - 1)
        first_year = with_claims_between(
            policies, claims, start, F.date_add(start, DAYS_PER_YEAR)
        )
        return first_year.withColumn(
            "claimed", F.when(is_year_complete, F.col("claim_count") > 0)
        )

    def _evidence(self) -> dict[str, Column]:
        claimed = F.col("claimed").cast("int")
        return {
            "weight": claimed.isNotNull().cast("int"),
            "outcome": claimed,
            "claims": claimed,
        }


@dataclass(frozen=True)
class Frequency(RiskTarget):
    """Claims per year of cover, fitted on all exposure and claims up to ``as_of``."""

    as_of: date

    observed = ("exposure_years", "claim_count")
    prediction = "yearly_rate"
    link = "log"
    fallback_mean = 1e-6

    def _with_outcome(self, policies: DataFrame, claims: DataFrame) -> DataFrame:
        experience = exposed_experience(policies, claims, self.as_of)
        return experience.withColumn(
            "exposure_years", F.col("exposed_days") / DAYS_PER_YEAR
        )

    def _evidence(self) -> dict[str, Column]:
        claim_count = F.col("claim_count")
        return {
            "weight": F.col("exposure_years"),
            "outcome": claim_count,
            "claims": claim_count,
        }


@dataclass(frozen=True)
class Severity(RiskTarget):
    """The mean paid claim amount. Claiming policies have equal weight regardless of claim count."""

    observed = ("claim_count", "mean_amount")
    prediction = "predicted_amount"
    link = "log"
    fallback_mean = float(FLAT_CLAIM_AMOUNT)
    factors = ("segment", "territory", "price_band", "defect_day")

    def _with_outcome(self, policies: DataFrame, claims: DataFrame) -> DataFrame:
        paid_experience = policy_experience(
            policies, claims.filter(F.col("claim_amount") > 0)
        )
        return paid_experience.withColumn(
            "mean_amount", ratio("claim_cost", "claim_count")
        )

    def _evidence(self) -> dict[str, Column]:
        claimed = (F.col("claim_count") > 0).cast("int")
        return {"weight": claimed, "outcome": F.col("mean_amount"), "claims": claimed}
