"""A multiplicative tariff whose fitted cost equals the actual cost at every factor level."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.distributed.joins import salted_join
from coverbook.distributed.scratch import materialize
from coverbook.functions.cover import is_exposed
from coverbook.functions.numbers import or_zero, ratio
from coverbook.models.glm import fit_rating_model
from coverbook.operators.exposure import exposure_totals
from coverbook.sources.register import VEHICLE_KEY

FACTOR_COLUMNS = {
    "tenure_years": "tenure_factor",
    "segment": "segment_factor",
    "territory": "territory_factor",
}
BALANCE_TOLERANCE = 1e-6
MAX_BALANCE_ITERATIONS = 200


def rating_relativities(
    policies: DataFrame, claims: DataFrame, register: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per tariff cell with its exposure, paid cost, fitted cost and three factors.

    The tenure factor is in rupees per year of cover; the other two are relative to their
    highest-exposure level.
    """
    factors = list(FACTOR_COLUMNS)
    joined = salted_join(policies.filter(is_exposed(as_of)), register, VEHICLE_KEY)
    paid_claims = claims.filter(F.col("claim_amount") > 0)
    return fit_tariff(
        exposure_totals(joined.dropna(subset=factors), paid_claims, factors, as_of)
    )


def fit_tariff(totals: DataFrame) -> DataFrame:
    """Fit the factors to cells that have ``exposure_years``, ``claim_count`` and ``claim_cost``."""
    factors = list(FACTOR_COLUMNS)
    cells = materialize(totals)
    glm_names = {
        "exposure_years": "weight",
        "claim_cost": "outcome",
        "claim_count": "claims",
    }
    model = fit_rating_model(
        cells.withColumnsRenamed(glm_names),
        factors,
        "log",
        fallback_mean=1,
        credibility_claims=0,
    )
    tariff = {
        column: F.exp(model.effect(factor)) for factor, column in FACTOR_COLUMNS.items()
    }
    tariff["tenure_factor"] = model.predict(["tenure_years"])
    return _balance_factors(cells.withColumns(tariff)).select(
        *factors,
        "exposure_years",
        "claim_cost",
        _fitted_cost().alias("fitted_cost"),
        *FACTOR_COLUMNS.values(),
    )


def _balance_factors(cells: DataFrame) -> DataFrame:
    """Apply iterative proportional fitting until fitted cost matches actual cost at every level.

    A Poisson fit is already balanced, so this is usually only a check. It also sets the factor of a
    level without claims to exactly zero, which the Poisson fit cannot do.
    """
    for _ in range(MAX_BALANCE_ITERATIONS):
        if _is_balanced(cells):
            return cells
        for factor, column in FACTOR_COLUMNS.items():
            window = Window.partitionBy(factor)
            correction = ratio(
                F.sum("claim_cost").over(window), F.sum(_fitted_cost()).over(window)
            )
            cells = cells.withColumn(column, F.col(column) * or_zero(correction))
        cells = materialize(cells)
    raise RuntimeError(
        f"the tariff is still out of balance after {MAX_BALANCE_ITERATIONS} sweeps"
    )


def _fitted_cost() -> Column:
    return math.prod(map(F.col, FACTOR_COLUMNS.values()), start=F.col("exposure_years"))


def _is_balanced(cells: DataFrame) -> bool:
    actual_cost = F.sum("claim_cost").cast("double")
    exceeds_tolerance = (
        F.abs(F.sum(_fitted_cost()) - actual_cost) > actual_cost * BALANCE_TOLERANCE
    )
    by_level = cells.groupingSets(
        [[factor] for factor in FACTOR_COLUMNS], *FACTOR_COLUMNS
    )
    return by_level.agg(exceeds_tolerance.alias("off")).filter("off").isEmpty()
