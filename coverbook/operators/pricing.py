"""Break-even rates and the deductibles required to meet target loss ratios."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.assumptions import CLAIM_GROWTH, PROJECTION_YEARS
from coverbook.distributed.concurrency import run_concurrently
from coverbook.distributed.joins import salted_join
from coverbook.distributed.scratch import materialize
from coverbook.distributed.selection import SizeHistogram
from coverbook.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    from_cents,
    projected_cents,
    growth_steps,
    total,
    total_to_cents,
    total_or_zero,
)
from coverbook.functions.numbers import or_zero, ratio, integer_divide
from coverbook.operators.experience import book_totals, policy_experience
from coverbook.sources.schemas import POLICY_KEY


def break_even_rates(
    policies: DataFrame,
    claims: DataFrame,
    growth: Decimal = CLAIM_GROWTH,
    years: int = PROJECTION_YEARS,
) -> DataFrame:
    """Compute the current and break-even annual rates per tenure and projection year."""
    experience = policy_experience(policies.filter(F.col("tenure_years") >= 1), claims)
    totals = experience.groupBy("tenure_years").agg(*book_totals())
    policy_years = F.col("policy_count") * F.col("tenure_years")
    premium = total_to_cents("total_premium")
    cost = projected_cents("total_claim_cost")
    return totals.select("*", growth_steps(growth, years)).select(
        "tenure_years",
        "year_index",
        ratio(premium, 100 * policy_years).alias("current_rate"),
        ratio(cost, 100 * policy_years).alias("break_even_rate"),
        ratio(cost, premium).alias("rate_factor"),
        (cost > premium).alias("loses_money"),
    )


def target_deductibles(
    policies: DataFrame,
    claims: DataFrame,
    by: Sequence[str],
    target_percents: Sequence[int] = (50, 75, 100),
) -> DataFrame:
    """Find the minimum deductible, to the cent, that meets each target loss ratio per group.

    Claim amounts are evaluated as candidate deductibles in descending order until one is too low.
    The deductible is then the over-budget cost of the claims above that amount, divided by their
    count. It is null for groups with negative premium.
    """
    grouped = policies.withColumn("group", F.struct(*by))
    premiums = grouped.groupBy("group").agg(
        total_or_zero("premium").alias("total_premium")
    )
    sizes = _aggregate_payable_claims(grouped, claims)
    premiums, sizes = run_concurrently(
        policies.sparkSession, materialize, [premiums, sizes]
    )
    targets = premiums.withColumn("target_pct", F.explode(F.lit(list(target_percents))))
    # A zero-amount sentinel ends the search for groups that meet the target at every claim amount.
    sentinels = premiums.select(
        "group", *(F.lit(0).alias(name) for name in sizes.columns[1:])
    )

    num_paid = F.col("claims_above")
    # Multiplying rupees by a percentage yields cents, since the factors of 100 cancel.
    budget_cents = F.floor(F.col("total_premium") * F.col("target_pct"))
    excess_cents = (F.col("cost_above") * 100).cast("decimal(28,0)") - budget_cents
    # Include the row's own claims: a histogram row covers a whole bin, and most exceed its amount.
    deducted_cents = F.col("amount") * 100 * (num_paid + F.col("claims"))
    is_too_low = deducted_cents < excess_cents + F.col("cost") * 100
    cents_per_claim = F.when(
        excess_cents > 0, integer_divide(excess_cents + num_paid - 1, num_paid)
    )
    deductible = F.when(
        budget_cents >= 0, from_cents(or_zero(cents_per_claim)).cast(AMOUNT_TYPE)
    )
    return (
        SizeHistogram(sizes.unionByName(sentinels))
        .descend_until(targets, is_too_low | (F.col("amount") == 0))
        .select(
            "group.*",
            "target_pct",
            "total_premium",
            deductible.alias("deductible"),
            (F.col("cost_above") - deductible * num_paid)
            .cast(TOTAL_TYPE)
            .alias("net_claim_cost"),
        )
    )


def _aggregate_payable_claims(
    grouped_policies: DataFrame, claims: DataFrame
) -> DataFrame:
    payable_claims = claims.filter(F.col("claim_amount") > 0).select(
        *POLICY_KEY, "claim_amount"
    )
    return (
        salted_join(payable_claims, grouped_policies, POLICY_KEY)
        .groupBy("group", F.col("claim_amount").alias("amount"))
        .agg(F.count("*").alias("claims"), total("claim_amount").alias("cost"))
    )
