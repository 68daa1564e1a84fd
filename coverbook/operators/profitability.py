"""Loss ratios, profit and their projections under claim growth.

The two premium bases give very different results, so ``basis`` never has a default:

* ``"book"`` counts every policy's premium once. Null amounts are treated as 0.
* ``"claimant"`` counts a policy's premium once per claim and excludes claim-free policies. It
  compares the cost of a claim with the price of the policy. An all-null sum stays null.

``by`` accepts policy columns, or ``purchase_year``, ``purchase_month`` and ``purchase_day``.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.assumptions import CLAIM_GROWTH, PROJECTION_YEARS
from coverbook.functions.money import (
    TOTAL_TYPE,
    projected_cents,
    growth_steps,
    total,
    total_to_cents,
    total_or_zero,
)
from coverbook.functions.numbers import or_zero, ratio
from coverbook.operators.experience import (
    book_totals,
    claims_per_policy,
    policy_experience,
)
from coverbook.operators.preparation import sold_in
from coverbook.sources.schemas import POLICY_KEY

Basis = Literal["book", "claimant"]


def results_on_basis(
    experience: DataFrame, by: Sequence[str], basis: Basis
) -> DataFrame:
    """Compute ``total_premium``, ``total_claim_cost``, ``loss_ratio`` and ``profit`` per group.

    ``experience`` may be policy-level or pre-aggregated.
    """
    if basis == "book":
        premium = total_or_zero("premium")
        cost = total_or_zero("claim_cost")
    elif basis == "claimant":
        premium = total("claimant_premium")
        cost = total("claim_cost")
        experience = experience.filter(F.col("claim_count") > 0)
    else:
        raise ValueError(f"basis must be 'book' or 'claimant', got {basis!r}")
    return experience.groupBy(*by).agg(
        premium.alias("total_premium"),
        cost.alias("total_claim_cost"),
        ratio(cost, premium).alias("loss_ratio"),
        (premium - cost).cast(TOTAL_TYPE).alias("profit"),
    )


def segment_results(
    policies: DataFrame,
    claims: DataFrame,
    by: Sequence[str],
    basis: Basis,
    sale_year: int | None = None,
) -> DataFrame:
    """Compute premium, claim cost, loss ratio and profit per group (one row if ``by`` is empty)."""
    return results_on_basis(
        policy_experience(sold_in(policies, sale_year), claims), by, basis
    )


def loss_ratio(
    policies: DataFrame,
    claims: DataFrame,
    by: Sequence[str],
    basis: Basis,
    sale_year: int | None = None,
) -> DataFrame:
    """Return claim cost divided by premium per group, or null where the premium is zero."""
    return segment_results(policies, claims, by, basis, sale_year).select(
        *by, "loss_ratio"
    )


def profit(
    policies: DataFrame, claims: DataFrame, by: Sequence[str], basis: Basis
) -> DataFrame:
    """Return premium, claim cost and profit per group."""
    return segment_results(policies, claims, by, basis).drop("loss_ratio")


def best_segment(
    policies: DataFrame, claims: DataFrame, by: Sequence[str], basis: Basis
) -> DataFrame:
    """Return the most profitable group with non-null keys, breaking ties by ascending ``by``."""
    profits = profit(policies, claims, by, basis).dropna(subset=list(by))
    return profits.orderBy(F.desc("profit"), *by).limit(1)


def with_stressed_cost(results: DataFrame, growth: Decimal = CLAIM_GROWTH) -> DataFrame:
    """Add claim cost and loss ratio after a one-time cost rise of ``growth`` at fixed premium."""
    future_cost = (F.col("total_claim_cost") * F.lit(1 + Decimal(str(growth)))).cast(
        "double"
    )
    return results.withColumns(
        {
            "future_claim_cost": future_cost,
            "future_loss_ratio": ratio(future_cost, "total_premium"),
        }
    )


def stress_test_portfolio(
    policies: DataFrame, claims: DataFrame, basis: Basis, growth: Decimal = CLAIM_GROWTH
) -> DataFrame:
    """Compute the portfolio's claim cost and loss ratio after a one-time cost increase."""
    return with_stressed_cost(
        segment_results(policies, claims, [], basis), growth
    ).select(
        F.col("total_claim_cost").alias("current_claim_cost"),
        "total_premium",
        "future_claim_cost",
        "future_loss_ratio",
    )


def project_claim_growth(
    policies: DataFrame,
    claims: DataFrame,
    basis: Basis,
    growth: Decimal = CLAIM_GROWTH,
    years: int = PROJECTION_YEARS,
) -> DataFrame:
    """Project cost, loss ratio and profit from year 0, compounding claim cost at fixed premium."""
    totals = segment_results(policies, claims, [], basis)
    premium = total_to_cents("total_premium")
    cost = projected_cents("total_claim_cost")
    return totals.select(
        "total_premium", "total_claim_cost", growth_steps(growth, years)
    ).select(
        "year_index",
        ratio(cost, F.lit(100)).alias("claim_cost"),
        ratio(cost, premium).alias("loss_ratio"),
        ratio(premium - cost, F.lit(100)).alias("profit"),
    )


def loss_ratio_cube(
    policies: DataFrame, claims: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute book-basis totals for every subset of ``by``.

    ``total_level`` is the grouping ID: one bit per rolled-up dimension, with the first dimension
    most significant. It distinguishes subtotal nulls from nulls in the data. Rows are aggregated
    to the finest grain before the cube, so policies are not replicated per grouping set.
    """
    totals = (
        policy_experience(sold_in(policies, None), claims)
        .groupBy(*by)
        .agg(*book_totals())
    )
    cube = totals.cube(*by).agg(
        F.grouping_id().cast("int").alias("total_level"),
        *(F.sum(name).alias(name) for name in ("policy_count", "claim_count")),
        *(total(name).alias(name) for name in ("total_premium", "total_claim_cost")),
    )
    return cube.select(
        "total_level",
        *totals.columns,
        ratio("total_claim_cost", "total_premium").alias("loss_ratio"),
    )


def reconcile_bases(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return one row reconciling book to claimant premium, and all claims to matched claims."""
    policy_premiums = policies.select(
        *POLICY_KEY, "premium", F.lit(True).alias("booked")
    )
    premium = F.col("premium")
    claim_count = F.col("claim_count")
    cost = F.col("claim_cost")
    is_unmatched = F.col("booked").isNull()
    return policy_premiums.join(claims_per_policy(claims), POLICY_KEY, "full").agg(
        total_or_zero(premium).alias("book_premium"),
        total_or_zero(F.when(claim_count.isNull(), premium)).alias(
            "claim_free_premium"
        ),
        total_or_zero(premium * (claim_count - 1)).alias("repeat_premium"),
        total_or_zero(premium * claim_count).alias("claimant_premium"),
        total_or_zero(cost).alias("all_claim_cost"),
        or_zero(F.sum(F.when(is_unmatched, claim_count))).alias("unmatched_claims"),
        total_or_zero(F.when(is_unmatched, cost)).alias("unmatched_claim_cost"),
        total_or_zero(F.when(~is_unmatched, cost)).alias("matched_claim_cost"),
    )
