"""Break-even renewal quotes using limited-fluctuation credibility."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook.assumptions import DAYS_PER_YEAR
from coverbook.distributed.joins import lookup_join, salted_join
from coverbook.distributed.placement import PARTITION, JoinPartitioner
from coverbook.distributed.scratch import materialize
from coverbook.functions.cover import exposed_days, is_exposed
from coverbook.functions.numbers import or_zero, ratio
from coverbook.operators.experience import with_claims_between
from coverbook.sources.register import VEHICLE_KEY
from coverbook.sources.schemas import POLICY_KEY

# Expected claim count at which the observed count is within 5% of its mean with 90% probability.
FULL_CREDIBILITY_CLAIMS = 1_082


def renewal_quotes(
    policies: DataFrame, claims: DataFrame, register: DataFrame, as_of: date
) -> DataFrame:
    """Quote a one-year renewal premium for each policy expiring in the 12 months after ``as_of``.

    ``base_premium`` is the annual claim cost per policy in the vehicle's segment. It is scaled by
    the customer's actual-to-expected cost across all their policies, weighted by ``credibility``.
    """
    end = F.col("end_date")
    is_expiring = (end > as_of) & (end <= F.add_months(F.lit(as_of), 12))
    # Other policies are not quoted and add no exposure or claims to segment or customer experience.
    relevant_policies = policies.filter(is_exposed(as_of) | is_expiring)
    partitioner = JoinPartitioner(
        relevant_policies, claims, POLICY_KEY, ["customer_id"]
    )
    has_expiring_policy = F.bool_or(is_expiring).over(
        Window.partitionBy(*partitioner.group_key)
    )
    experience = materialize(
        _segment_experience(relevant_policies, claims, register, as_of, partitioner)
        # If a customer is split across partitions, their expiring policies may all be elsewhere.
        .withColumn("may_renew", has_expiring_policy | partitioner.is_spread).drop(
            PARTITION
        )
    )
    days = F.col("exposed_days")
    segment_rates = experience.groupBy("segment").agg(
        or_zero(ratio(F.sum("claim_count"), F.sum(days))).alias("daily_claims"),
        or_zero(ratio(F.sum("claim_cost"), F.sum(days))).alias("daily_cost"),
    )
    rated_policies = lookup_join(experience, materialize(segment_rates), ["segment"])

    expected_claims = F.sum(days * F.col("daily_claims"))
    credibility = F.least(F.sqrt(expected_claims / FULL_CREDIBILITY_CLAIMS), F.lit(1.0))
    actual_to_expected = ratio(F.sum("claim_cost"), F.sum(days * F.col("daily_cost")))
    renewal_experience = rated_policies.filter("may_renew")
    customer_factors = renewal_experience.groupBy("customer_id").agg(
        credibility.alias("credibility"),
        (1 + credibility * or_zero(actual_to_expected - 1)).alias("experience_factor"),
    )
    base_premium = F.col("daily_cost") * DAYS_PER_YEAR
    expiring = rated_policies.filter(is_expiring)
    return salted_join(
        expiring, customer_factors, ["customer_id"], hot=partitioner.hot
    ).select(
        *POLICY_KEY,
        end,
        "segment",
        base_premium.alias("base_premium"),
        "credibility",
        "experience_factor",
        (base_premium * F.col("experience_factor")).alias("renewal_premium"),
    )


def _segment_experience(
    policies: DataFrame,
    claims: DataFrame,
    register: DataFrame,
    as_of: date,
    partitioner: JoinPartitioner,
) -> DataFrame:
    """Return each policy with its segment, exposure days and paid claims in the exposure period."""
    segments = register.select(*VEHICLE_KEY, "segment")
    periods = policies.select(*POLICY_KEY, "start_date", "end_date")
    enriched = salted_join(periods, segments, VEHICLE_KEY, "left").fillna(
        {"segment": "unknown"}
    )
    paid_claims = claims.filter(
        (F.col("claim_amount") > 0) & (F.col("claim_date") <= as_of)
    )
    start = F.col("start_date")
    end = F.col("end_date")
    return with_claims_between(enriched, paid_claims, start, end, partitioner).select(
        *partitioner.join_key,
        end,
        "segment",
        "claim_count",
        "claim_cost",
        F.when(is_exposed(as_of), exposed_days(as_of))
        .otherwise(0)
        .alias("exposed_days"),
    )
