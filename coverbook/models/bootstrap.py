"""Estimate the sampling uncertainty of a loss ratio with a policy-level Poisson bootstrap.

Each policy gets a Poisson weight per resample, seeded by its key. The weighted sums are aggregated
map-side, so each task shuffles only one row per group and resample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.functions.draws import poisson_count, uniform
from coverbook.functions.numbers import or_zero, ratio, span
from coverbook.operators.experience import policy_experience
from coverbook.sources.schemas import POLICY_KEY

RESAMPLES = 200

# This resample gives every policy a weight of 1, reproducing the observed portfolio.
_OBSERVED_SAMPLE_ID = 0


def bootstrap_loss_ratio(
    policies: DataFrame,
    claims: DataFrame,
    by: Sequence[str],
    num_resamples: int = RESAMPLES,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return the book-basis loss ratio with its standard error and percentile interval.

    Groups without a positive premium are excluded. Results are deterministic for a given seed.
    """
    experience = policy_experience(policies, claims)
    is_observed = F.col("resample") == _OBSERVED_SAMPLE_ID
    loss_ratio = F.col("ratio")
    resampled_ratio = F.when(~is_observed, loss_ratio)
    tail_prob = (1 - confidence) / 2
    group_cols = [*by, "policy_count"]
    # Sort so that the floating-point standard deviation is exactly reproducible across runs.
    return (
        _resampled_ratios(experience, by, num_resamples, seed)
        .repartition(*group_cols)
        .sortWithinPartitions(*group_cols, "resample")
        .groupBy(*group_cols)
        .agg(
            F.max(F.when(is_observed, loss_ratio)).alias("loss_ratio"),
            F.stddev(resampled_ratio).alias("std_error"),
            F.percentile(resampled_ratio, tail_prob).alias("ratio_low"),
            F.percentile(resampled_ratio, 1 - tail_prob).alias("ratio_high"),
        )
        .filter(F.col("loss_ratio").isNotNull())
    )


def _resampled_ratios(
    experience: DataFrame, by: Sequence[str], num_resamples: int, seed: int
) -> DataFrame:
    """Return the loss ``ratio`` per group and resample, or null if the premium isn't positive."""
    # Whole cents sum exactly as doubles, regardless of order, up to 90 trillion rupees.
    cents = {
        name: (or_zero(name) * 100).cast("double") for name in ("premium", "claim_cost")
    }
    weight = F.when(F.col("resample") == _OBSERVED_SAMPLE_ID, 1).otherwise(
        poisson_count(F.col("chance"))
    )
    premium, cost = (F.sum(F.col("weight") * F.col(name)) for name in cents)
    return (
        experience.withColumns({**cents, "draw": F.xxhash64(F.lit(seed), *POLICY_KEY)})
        .withColumn("resample", F.explode(span(_OBSERVED_SAMPLE_ID, num_resamples)))
        .withColumn("chance", uniform("draw", "resample"))
        .withColumn("weight", weight)
        .groupBy(*by, "resample")
        .agg(
            F.sum("policy_count").alias("policy_count"),
            F.when(premium > 0, ratio(cost, premium)).alias("ratio"),
        )
    )
