"""Join claims to policies as the shared input for ratios, profit, liability and models.

The join key is ``customer_id`` and ``vehicle_id``. Duplicate claim rows are all counted, and
unmatched claims are dropped. Claims are always aggregated before the join, so even a hot key, such
as a fleet's blanket policy with a third of all claims, joins as a single row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.placement import JoinPartitioner
from coverbook.functions.cover import exposed_days, is_exposed
from coverbook.functions.money import TOTAL_TYPE, total, total_or_zero
from coverbook.functions.numbers import or_zero
from coverbook.sources.schemas import POLICY_KEY

COUNT_MEASURES = ("policy_count", "unclaimed_policies", "claim_count")
AMOUNT_MEASURES = ("premium", "claimant_premium", "claim_cost")
CLAIM_DAYS_COLUMN = "_claim_days"


def claims_per_policy(claims: DataFrame) -> DataFrame:
    """Aggregate ``claim_count`` and ``claim_cost`` per key; cost is null if all amounts are."""
    return claims.groupBy(*POLICY_KEY).agg(
        F.count("*").alias("claim_count"), total("claim_amount").alias("claim_cost")
    )


def claimed_keys(claims: DataFrame) -> DataFrame:
    """Return the distinct policy keys that have a claim."""
    return claims.select(*POLICY_KEY).distinct()


def policy_experience(
    policies: DataFrame, claims: DataFrame, partitioner: JoinPartitioner | None = None
) -> DataFrame:
    """Return one row per policy with the ``COUNT_MEASURES`` and ``AMOUNT_MEASURES`` columns.

    If given, ``partitioner`` determines the output partitioning.
    """
    join_key = POLICY_KEY
    totals = claims_per_policy(claims)
    if partitioner:
        join_key = partitioner.join_key
        policies = partitioner.deal(policies)
        totals = partitioner.deal(totals)
    return with_measures(policies.join(totals, join_key, "left"))


def with_measures(policies: DataFrame) -> DataFrame:
    """Add the remaining measures to policies that have ``claim_count`` and ``claim_cost`` columns.

    ``claimant_premium`` counts the premium once per claim, and is null without claims.
    """
    claim_count = or_zero("claim_count")
    return policies.withColumns(
        {
            "policy_count": F.lit(1),
            "unclaimed_policies": (claim_count == 0).cast("int"),
            "claim_count": claim_count,
            "claimant_premium": F.when(claim_count > 0, F.col("premium") * claim_count),
        }
    )


def roll_up(experience: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the measures per group, preserving column names so the result can be rolled up again."""
    return experience.groupBy(*by).agg(
        *(or_zero(F.sum(name)).alias(name) for name in COUNT_MEASURES),
        *(total(name).alias(name) for name in AMOUNT_MEASURES),
    )


def book_totals() -> list[Column]:
    """Return aggregate expressions that count each policy once and treat null amounts as 0."""
    return [
        F.sum("policy_count").alias("policy_count"),
        F.sum("claim_count").alias("claim_count"),
        total_or_zero("premium").alias("total_premium"),
        total_or_zero("claim_cost").alias("total_claim_cost"),
    ]


def with_claims_between(
    policies: DataFrame,
    claims: DataFrame,
    start_date: Column,
    end_date: Column,
    partitioner: JoinPartitioner | None = None,
) -> DataFrame:
    """Add ``claim_count``, ``claim_cost`` and ``first_claim_date`` for a per-policy date range.

    ``start_date`` is inclusive and ``end_date`` is exclusive. If given, ``partitioner`` determines
    the output partitioning.
    """
    return (
        with_claim_days(policies, claims, partitioner)
        .withColumn(CLAIM_DAYS_COLUMN, claim_days_between(start_date, end_date))
        .withColumns(claim_day_totals())
        .drop(CLAIM_DAYS_COLUMN)
    )


def with_claim_days(
    policies: DataFrame, claims: DataFrame, partitioner: JoinPartitioner | None = None
) -> DataFrame:
    """Add ``CLAIM_DAYS_COLUMN``, an array of the policy's daily claim totals.

    The array size is bounded by the number of distinct dates, regardless of claim volume.
    """
    daily_totals = (
        claims.dropna(subset=[*POLICY_KEY, "claim_date"])
        .groupBy(*POLICY_KEY, "claim_date")
        .agg(F.count("*").alias("claims"), total_or_zero("claim_amount").alias("cost"))
    )
    join_key = POLICY_KEY
    if partitioner:
        join_key = partitioner.join_key
        policies = partitioner.deal(policies)
        daily_totals = partitioner.deal(daily_totals)
    claim_days = F.collect_list(F.struct("claim_date", "claims", "cost")).alias(
        CLAIM_DAYS_COLUMN
    )
    return policies.join(
        daily_totals.groupBy(*join_key).agg(claim_days), join_key, "left"
    )


def claim_days_between(start_date: Column, end_date: Column) -> Column:
    """Filter the ``CLAIM_DAYS_COLUMN`` array to dates in ``[start_date, end_date)``."""
    return F.filter(
        CLAIM_DAYS_COLUMN,
        lambda d: (d.claim_date >= start_date) & (d.claim_date < end_date),
    )


def claim_day_totals() -> dict[str, Column]:
    """Reduce ``CLAIM_DAYS_COLUMN`` to ``claim_count``, ``claim_cost`` and ``first_claim_date``."""
    return {
        "claim_count": _array_sum(f"{CLAIM_DAYS_COLUMN}.claims", "bigint"),
        "claim_cost": _array_sum(f"{CLAIM_DAYS_COLUMN}.cost", TOTAL_TYPE),
        "first_claim_date": F.array_min(f"{CLAIM_DAYS_COLUMN}.claim_date"),
    }


def exposed_experience(
    policies: DataFrame, claims: DataFrame, as_of: date
) -> DataFrame:
    """Return policies exposed by ``as_of``, with ``exposed_days`` and those days' claim totals."""
    exposed = policies.filter(is_exposed(as_of)).withColumn(
        "exposed_days", exposed_days(as_of)
    )
    claims_to_date = claims.filter(F.col("claim_date") <= as_of)
    return with_claims_between(
        exposed, claims_to_date, F.col("start_date"), F.col("end_date")
    )


def _array_sum(array_col: str, dtype: str) -> Column:
    summed = F.aggregate(
        array_col, F.lit(0).cast(dtype), lambda acc, x: (acc + x).cast(dtype)
    )
    return or_zero(summed).cast(dtype)
