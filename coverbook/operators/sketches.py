"""Approximate aggregations that use mergeable sketches to avoid shuffling every claim."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.joins import lookup_join, salted_join
from coverbook.distributed.scratch import materialize
from coverbook.functions.dates import month_start
from coverbook.sources.schemas import POLICY_KEY

# 2**14 registers: about 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 4_000

# Number of counters in the frequent-items sketch per top-k result.
_TRACKED_ITEMS_FACTOR = 10
_MERGE_GROUPS = 64
_DOUBLE_PRECISION_LIMIT = 10**13


def monthly_claimant_sketches(claims: DataFrame) -> DataFrame:
    """Compute the claim count and customer and vehicle HyperLogLog sketches per claim month."""
    return (
        claims.filter(F.col("claim_date").isNotNull())
        .groupBy(month_start("claim_date").alias("month_start"), _merge_group())
        .agg(
            F.count("*").alias("claim_count"),
            F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
            F.hll_sketch_agg("vehicle_id", HLL_PRECISION).alias("vehicles"),
        )
        .groupBy("month_start")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            *(F.hll_union_agg(name).alias(name) for name in ("customers", "vehicles")),
        )
    )


def claimant_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct claimants per month, per year and for ``all`` from the monthly sketches."""
    year = F.year("month_start")
    month = F.month("month_start")
    periods = F.array(
        F.format_string("%04d-%02d", year, month),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            _estimate_distinct_count(F.hll_union_agg("customers")).alias(
                "customer_estimate"
            ),
            _estimate_distinct_count(F.hll_union_agg("vehicles")).alias(
                "vehicle_estimate"
            ),
        )
    )


def claim_size_quantiles(
    policies: DataFrame, claims: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate claim size quantiles per tenure and claim year; each is an actual claim amount."""
    valid = claims.filter(
        F.col("claim_date").isNotNull() & F.col("claim_amount").isNotNull()
    )
    valid = valid.select(
        *POLICY_KEY, F.year("claim_date").alias("claim_year"), "claim_amount"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    sizes = salted_join(valid, policies, POLICY_KEY).select(
        F.struct("tenure_years", "claim_year").alias("group"), "claim_amount"
    )
    groups = sizes.groupBy("group").agg(
        F.lit(list(percentiles)).alias("pct"),
        F.count("*").alias("claim_count"),
        F.percentile_approx("claim_amount", fractions, QUANTILE_ACCURACY).alias(
            "amount"
        ),
    )
    quantiles = groups.select(
        "group", "claim_count", F.inline(F.arrays_zip("pct", "amount"))
    )
    return _snap_to_claim_amounts(materialize(quantiles), sizes).select(
        "group.*", *groups.columns[1:]
    )


def _snap_to_claim_amounts(quantiles: DataFrame, sizes: DataFrame) -> DataFrame:
    """Replace estimates that exceed the sketch's double precision with the nearest claim amount."""
    exceeds_precision = F.abs("amount") >= _DOUBLE_PRECISION_LIMIT
    imprecise = quantiles.filter(exceeds_precision)
    if imprecise.isEmpty():
        return quantiles
    nearest = F.min(
        F.struct(F.abs(F.col("claim_amount") - F.col("amount")), "claim_amount")
    )
    candidates = lookup_join(sizes, imprecise, ["group"]).groupBy(
        "group", "claim_count", "pct"
    )
    precise = quantiles.filter(~exceeds_precision)
    return precise.unionByName(candidates.agg(nearest["claim_amount"].alias("amount")))


def frequent_claimants(claims: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find customers with more than ``min_share`` of all claims using a frequent-items sketch.

    A customer's share is never underestimated, so there are no false negatives, and it is
    overestimated by less than ``min_share / 5``. No per-customer rows are shuffled.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = F.lit(_TRACKED_ITEMS_FACTOR * top_k)
    partial_sketches = claims.groupBy(_merge_group()).agg(
        F.call_function("approx_top_k_accumulate", "customer_id", max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("claims"),
    )
    # Spark can't combine zero sketches. Group by a constant so that empty input skips the combine.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("claims").alias("total_claims"),
    )
    top_items = F.inline(
        F.call_function("approx_top_k_estimate", "sketch", F.lit(top_k))
    )
    estimates = merged.select(
        top_items.alias("customer_id", "estimated_claims"), "total_claims"
    )
    return estimates.filter(
        F.col("estimated_claims") > F.col("total_claims") * min_share
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count; the self-union makes it reproducible for any input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _merge_group() -> Column:
    """Return a bucket ID for a two-stage merge, so no task receives every partition's sketch."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
