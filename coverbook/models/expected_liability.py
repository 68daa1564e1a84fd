"""Estimate each open policy's future claim cost from the portfolio's claims experience.

The cost per covered day is modelled from the vehicle's rating factors and the coverage stage.
Stages matter because defect claims are concentrated in the first weeks: a policy that has not
started is still exposed to them, while one in its second year is not.

Many recent claims are incurred but not reported (IBNR), so each covered day is weighted by the
fraction of its claims expected to be reported by the origin (the valuation date).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.assumptions import DAYS_PER_YEAR
from coverbook.distributed.concurrency import run_concurrently
from coverbook.distributed.scratch import materialize
from coverbook.functions.cover import has_cover
from coverbook.functions.money import total
from coverbook.models.factors import VEHICLE_FACTORS, with_rating_factors
from coverbook.models.glm import RatingModel, fit_rating_model
from coverbook.sources.schemas import POLICY_KEY

# The start of each stage, in days since coverage started. The last stage is open-ended.
STAGE_STARTS = (0, 1, 30, 90, 180, 365, 730)

# Fallback daily cost for a portfolio with no claims, since a log link can't represent zero.
_NEGLIGIBLE_COST = 1e-12


def expected_liability(
    policies: DataFrame, claims: DataFrame, register: DataFrame, origins: Sequence[date]
) -> DataFrame:
    """Return the expected cost per origin and open policy, for the next 365 days and to expiry.

    A separate model is fitted per origin, using only the sales and claims reported by that date.
    """
    covered = policies.filter(has_cover()).drop("tenure_years", "premium")
    rated = materialize(with_rating_factors(covered, register))
    experience = materialize(_stage_experience(rated, claims, origins))

    def fit_and_score(origin: date) -> DataFrame:
        train_df = experience.filter(F.col("origin") == origin)
        model = fit_rating_model(
            train_df, [*VEHICLE_FACTORS, "stage"], "log", _NEGLIGIBLE_COST
        )
        return _score(rated.filter(F.col("purchase_date") <= origin), model, origin)

    return reduce(
        DataFrame.unionByName,
        run_concurrently(policies.sparkSession, fit_and_score, origins),
    )


def _stage_level(start: Column, defect_day: Column) -> Column:
    """Return a stage's factor level. Policies sold on defect-prone days get separate levels."""
    suffix = F.when(defect_day, ", defect day").otherwise("")
    return F.concat(F.lit("from day "), start.cast("string"), suffix)


def _days_covered_by(as_of: Column | date) -> Column:
    """Count the policy's covered days up to and including ``as_of``."""
    elapsed = F.datediff(F.least("end_date", F.date_add(F.lit(as_of), 1)), "start_date")
    return F.greatest(elapsed, F.lit(0))


def _days_per_stage(
    start_day: Column,
    end_day: Column,
    exposure_at: Callable[[Column], Column] = lambda day: day,
) -> dict[int, Column]:
    """Count the covered days in ``[start_day, end_day)`` that fall in each stage.

    ``exposure_at`` maps a coverage day to cumulative exposure, allowing days to be weighted.
    """
    edges = [
        exposure_at(F.least(F.greatest(start_day, F.lit(start)), end_day))
        for start in STAGE_STARTS
    ]
    return {
        start: upper - lower
        for start, lower, upper in zip(
            STAGE_STARTS, edges, [*edges[1:], exposure_at(end_day)], strict=True
        )
    }


def _estimate_unreported_days(
    reported: DataFrame, origins: Sequence[date]
) -> dict[date, list[float]]:
    """Estimate the unreported exposure, in days, in each origin's last n days, indexed by n.

    Reporting delays are right-truncated: long delays are only observed on old claims. Each delay is
    therefore compared with its risk set, the claims old enough to show it whose delay was no longer
    (Lagakos, Barraj and De Gruttola, 1988). The date range bounds the rows collected to the driver.
    """
    delay = F.greatest(F.datediff("reported_at", "claim_date"), F.lit(0))
    delay_and_age = F.posexplode(F.array(delay, F.datediff("origin", "claim_date") + 1))
    durations = reported.select("origin", delay_and_age.alias("is_age", "days"))
    rows = durations.groupBy(*durations.columns).count().collect()
    unreported = {}
    for origin in origins:
        origin_rows = [row for row in rows if row.origin == origin]
        counts = np.zeros(
            (2, 1 + max((row.days for row in origin_rows if not row.is_age), default=0))
        )
        for _, is_age, days, count in origin_rows:
            if days < counts.shape[1]:
                counts[is_age, days] = count
        delay_counts, truncation_counts = counts
        prob_shorter_delay = 1 - delay_counts / (
            np.cumsum(delay_counts - truncation_counts) + 1
        )
        reported_share = np.cumprod(prob_shorter_delay[:0:-1])[::-1]
        unreported[origin] = [0.0, *np.cumsum(1 - reported_share).tolist()]
    return unreported


def _stage_experience(
    rated: DataFrame, claims: DataFrame, origins: Sequence[date]
) -> DataFrame:
    """Aggregate exposure days (``weight``) and paid cost (``outcome``) by factors and stage.

    Each ``origin`` gets the experience known as of that date. A single join serves all origins.
    """
    exploded_origins = F.explode(F.lit(list(origins)))
    origin = F.col("origin")
    was_sold = F.col("purchase_date") <= origin
    was_reported = (F.col("claim_date") <= origin) & (
        F.to_date("reported_at") <= origin
    )
    reported = claims.withColumn("origin", exploded_origins).filter(
        (F.col("claim_amount") > 0) & was_reported
    )
    group_cols = ["origin", *VEHICLE_FACTORS, "defect_day"]
    unreported = F.coalesce(
        *(
            F.when(
                origin == origin_date,
                F.from_json(F.lit(json.dumps(days)), "array<double>"),
            )
            for origin_date, days in _estimate_unreported_days(
                reported, origins
            ).items()
        )
    )

    def reported_exposure_at(cover_day: Column) -> Column:
        age_days = F.datediff(origin, "start_date") + 1 - cover_day
        return unreported[F.least(age_days, F.size(unreported) - 1)] - age_days

    stage_days = _days_per_stage(F.lit(0), F.col("covered_days"), reported_exposure_at)
    exposure = (
        rated.withColumn("origin", exploded_origins)
        .filter(was_sold & (F.col("start_date") <= origin))
        .withColumn("covered_days", _days_covered_by(origin))
        .groupBy(*group_cols)
        .agg(*(F.sum(days).alias(str(start)) for start, days in stage_days.items()))
        .unpivot(group_cols, None, "stage_start", "weight")
        .filter(F.col("weight") > 0)
    )

    claim_date = F.col("claim_date")
    cover_day = F.datediff("claim_date", "start_date")
    stage_start = F.greatest(
        *(F.when(cover_day >= start, start) for start in STAGE_STARTS)
    )
    cost = (
        reported.groupBy(*POLICY_KEY, claim_date, origin)
        .agg(total("claim_amount").alias("outcome"), F.count("*").alias("claims"))
        .join(rated, POLICY_KEY)
        .filter(was_sold & (cover_day >= 0) & (claim_date < F.col("end_date")))
        .groupBy(*group_cols, stage_start.cast("string").alias("stage_start"))
        .agg(total("outcome").alias("outcome"), F.sum("claims").alias("claims"))
    )
    observations = exposure.unionByName(cost, allowMissingColumns=True)
    return observations.withColumn(
        "stage", _stage_level(F.col("stage_start"), F.col("defect_day"))
    )


def _score(policies: DataFrame, model: RatingModel, origin: date) -> DataFrame:
    def relativity(start: int) -> Column:
        # Both branches are constants, which avoids a per-row lookup.
        levels = (
            _stage_level(F.lit(start), F.lit(defect_day))
            for defect_day in (True, False)
        )
        defect_factor, regular_factor = (
            F.exp(model.effect("stage", level)) for level in levels
        )
        return F.when(F.col("defect_day"), defect_factor).otherwise(regular_factor)

    def estimate_cost(start_col: str, end_col: str) -> Column:
        stage_days = _days_per_stage(F.col(start_col), F.col(end_col)).items()
        return F.col("daily_cost") * sum(
            days * relativity(start) for start, days in stage_days
        )

    forecast_cols = {
        "daily_cost": model.predict(VEHICLE_FACTORS),
        "now": _days_covered_by(origin),
        "in_a_year": _days_covered_by(origin + timedelta(days=DAYS_PER_YEAR)),
        "in_the_end": F.datediff("end_date", "start_date"),
    }
    return (
        policies.filter(F.col("end_date") > origin + timedelta(days=1))
        .withColumns(forecast_cols)
        .select(
            F.lit(origin).alias("origin"),
            *POLICY_KEY,
            estimate_cost("now", "in_a_year").alias("expected_next_year"),
            estimate_cost("now", "in_the_end").alias("expected_remaining"),
        )
    )
