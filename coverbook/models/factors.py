"""Rating factors: policy and vehicle features that are known before any claim."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.assumptions import DAYS_PER_YEAR, DEFECT_RULE
from coverbook.distributed.joins import salted_join
from coverbook.functions.cover import in_cohort
from coverbook.functions.draws import uniform
from coverbook.sources.register import VEHICLE_KEY
from coverbook.sources.schemas import POLICY_KEY

VEHICLE_FACTORS = ("segment", "territory", "price_band", "distance_band", "vehicle_age")
POLICY_FACTORS = ("tenure_years", "defect_day")

HELD_OUT_SHARE = 0.2
# Declared distances outside this range are placeholders.
PLAUSIBLE_ANNUAL_KM = (100, 500_000)
MAX_VEHICLE_AGE = 7


def with_rating_factors(
    policies: DataFrame, register: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add rating factors to policies with a registered vehicle; unknown values stay null.

    If ``policies`` is expensive to compute, pass the source table as ``sample_from``.
    """
    distance = F.col("annual_km")
    price = F.col("list_price")
    age = F.floor(F.datediff("start_date", "build_date") / DAYS_PER_YEAR)
    factors = {
        "price_band": _band_lower_bound(F.when(price > 0, price)),
        "distance_band": _band_lower_bound(
            F.when(distance.between(*PLAUSIBLE_ANNUAL_KM), distance)
        ),
        "vehicle_age": F.when(age >= 0, F.least(age, F.lit(MAX_VEHICLE_AGE))),
        "defect_day": F.coalesce(in_cohort(DEFECT_RULE.cohort), F.lit(False)),
    }
    joined = salted_join(policies, register, VEHICLE_KEY, sample_from=sample_from)
    return joined.withColumns(factors).select(
        *policies.columns, *VEHICLE_FACTORS, "defect_day"
    )


def is_held_out() -> Column:
    """Flag policies in the holdout set. The split depends only on the policy key."""
    return uniform(F.lit("held_out"), *POLICY_KEY) < HELD_OUT_SHARE


def _band_lower_bound(value: Column) -> Column:
    """Return the lower bound of the value's log-scale band, with two bands per doubling."""
    return F.pow(F.lit(2.0), F.floor(F.log2(value) * 2) / 2).cast("bigint")
