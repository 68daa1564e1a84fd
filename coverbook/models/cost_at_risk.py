"""Estimate next year's claim cost at risk by Monte Carlo simulation of a compound Poisson total.

Future claims follow each tenure's historical severity and frequency. Each distinct amount thus has
an independent Poisson claim count, and one draw per amount simulates a year.

Large groups of frequent, similar amounts are pooled under a single Poisson count. The total cost of
that many claims is approximately normal, parameterized by the mean and variance of the pooled
amounts. Rare, large claims drive the tail and are still sampled individually. As a result, the
number of draws doesn't grow with the portfolio, and only years x tenures rows are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.assumptions import DAYS_PER_YEAR
from coverbook.distributed.cluster import get_shuffle_partitions
from coverbook.distributed.joins import lookup_join, salted_join
from coverbook.distributed.scratch import materialize
from coverbook.functions.cover import exposed_days, is_exposed
from coverbook.functions.draws import uniform
from coverbook.functions.money import total
from coverbook.functions.numbers import or_zero, ratio, span
from coverbook.sources.schemas import POLICY_KEY

# With this many years, the estimated p99 falls outside the true p98 to p99.8 once in a million.
SIMULATED_YEARS = 4_000
PORTFOLIO_SCOPE = "all"

# Counts are sampled from a Poisson CDF table up to this mean, and a normal expansion above it.
_TABLED_MEAN, _TABLED_COUNTS = 4, 16
# A log2 bucket is pooled if it has at least this many distinct amounts and expected annual claims.
_POOL_SIZE = 1_000


def claim_cost_at_risk(
    policies: DataFrame,
    claims: DataFrame,
    as_of: date,
    percentiles: Sequence[int] = (50, 90, 99),
    years: int = SIMULATED_YEARS,
    seed: int = 42,
) -> DataFrame:
    """Return the mean and percentiles of the claim cost for the 365 days after ``as_of``.

    There is one ``scope`` per tenure and one for the whole portfolio. Results are deterministic
    for a given seed.
    """
    scope = F.coalesce(F.col("tenure_years").cast("string"), F.lit("unknown"))
    scoped_policies = policies.withColumn("scope", scope)
    amounts = materialize(_count_claims_by_amount(scoped_policies, claims, as_of))
    forecast = materialize(_estimate_claim_recurrence(scoped_policies, amounts, as_of))
    amount_rates = lookup_join(
        amounts, forecast.select("scope", "recurrence"), ["scope"]
    )
    annual_costs = _simulated_cents(
        _build_severity_distribution(amount_rates, seed), years
    )
    simulated = _aggregate_with_portfolio_total(annual_costs, ["year"], "cents")
    mean_cols = ["expected_claims", "expected_cost"]
    sorted_costs = F.sort_array(F.collect_list(F.col("cents") / 100))
    ranks = {
        f"cost_p{percent}": math.ceil(years * percent / 100) for percent in percentiles
    }
    return (
        _aggregate_with_portfolio_total(forecast, [], *mean_cols)
        .unionByName(simulated, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            *(or_zero(F.max(name)).alias(name) for name in mean_cols),
            *(
                or_zero(F.get(sorted_costs, rank - 1)).alias(name)
                for name, rank in ranks.items()
            ),
        )
    )


def _count_claims_by_amount(
    policies: DataFrame, claims: DataFrame, as_of: date
) -> DataFrame:
    """Count paid ``claims`` by scope and amount, for covered claim dates up to ``as_of``."""
    claim_date = F.col("claim_date")
    paid = claims.filter((F.col("claim_amount") > 0) & (claim_date <= as_of))
    return (
        salted_join(
            paid.select(*POLICY_KEY, claim_date, "claim_amount"), policies, POLICY_KEY
        )
        .filter((claim_date >= F.col("start_date")) & (claim_date < F.col("end_date")))
        .groupBy("scope", "claim_amount")
        .agg(F.count("*").alias("claims"), total("claim_amount").alias("cost"))
    )


def _estimate_claim_recurrence(
    policies: DataFrame, amounts: DataFrame, as_of: date
) -> DataFrame:
    """Estimate each tenure's claim recurrence rate, expected claim count and expected cost."""

    def total_exposure(cutoff: date) -> Column:
        return F.sum(F.when(is_exposed(cutoff), exposed_days(cutoff)))

    past_days = total_exposure(as_of)
    recurrence = or_zero(
        ratio(
            total_exposure(as_of + timedelta(days=DAYS_PER_YEAR)) - past_days, past_days
        )
    )
    return (
        policies.unionByName(amounts, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            recurrence.alias("recurrence"),
            (recurrence * F.sum("claims")).alias("expected_claims"),
            (recurrence * F.sum("cost")).alias("expected_cost"),
        )
    )


def _build_severity_distribution(amount_rates: DataFrame, seed: int) -> DataFrame:
    """Return ``mean`` annual count, severity in ``cents`` and ``variance`` per amount or pool."""
    cents = F.col("cents")
    claims = F.col("claims")
    log2_bucket = F.col("octave")
    severities = amount_rates.withColumn(
        "cents", (F.col("claim_amount") * 100).cast("double")
    )
    severities = severities.filter(F.col("recurrence") > 0).withColumn(
        "octave", F.floor(F.log2(cents))
    )
    # Decimal sums are order-independent, and scaling to the bucket keeps squares from overflowing.
    scaled_square = F.pow(cents / F.pow(2, log2_bucket), 2).cast("decimal(13,12)")
    mean = (claims * F.col("recurrence")).alias("mean")
    pools = materialize(
        severities.groupBy("scope", "octave", "recurrence")
        .agg(
            F.count("*").alias("amounts"),
            F.sum(claims).alias("claims"),
            (ratio(F.sum("cost"), F.sum(claims)) * 100).alias("cents"),
            (
                ratio(F.sum(claims * scaled_square), F.sum(claims))
                * F.pow(4, log2_bucket)
            ).alias("square"),
        )
        .filter(F.least("amounts", mean) >= _POOL_SIZE)
    )

    def select_parameters(
        rows: DataFrame, variance: Column, *key_cols: str
    ) -> DataFrame:
        row_seed = F.xxhash64(F.lit(seed), *key_cols)
        return rows.select(
            "scope", mean, cents, variance.alias("variance"), row_seed.alias("draw")
        )

    unpooled = severities.join(F.broadcast(pools), ["scope", "octave"], "left_anti")
    variance = F.greatest(F.col("square") - cents * cents, F.lit(0))
    return select_parameters(unpooled, F.lit(0.0), "scope", "claim_amount").union(
        select_parameters(pools, variance, "octave", "scope")
    )


def _simulated_cents(sizes: DataFrame, years: int) -> DataFrame:
    """Simulate each tenure's annual costs. Whole cents sum exactly as doubles, in any order."""
    mean = F.col("mean")
    u = F.col("chance")
    z = F.col("normal")
    pmf = (
        F.exp(-mean) * F.pow(mean, n) / math.factorial(n) for n in range(_TABLED_COUNTS)
    )
    cdf = {f"at_most_{n}": prob for n, prob in enumerate(accumulate(pmf))}
    lookup_count = F.coalesce(
        *(F.when(u < F.col(name), n) for n, name in enumerate(cdf)),
        F.lit(_TABLED_COUNTS),
    )
    frequency_z = _standard_normal(u, uniform("year", "draw"))
    # The Cornish-Fisher expansion of a Poisson quantile.
    approx_count = F.floor(mean + F.sqrt(mean) * z + (z * z + 2) / 6)
    count = F.when(mean <= _TABLED_MEAN, lookup_count).otherwise(
        F.greatest(approx_count, F.lit(0))
    )
    severity_z = _standard_normal(
        *(uniform("draw", "year", F.lit(i)) for i in range(2))
    )
    noise = F.when(
        F.col("variance") > 0, F.sqrt(F.col("count") * F.col("variance")) * severity_z
    )
    return (
        sizes.withColumns(cdf)
        .repartition(get_shuffle_partitions(sizes.sparkSession), "draw")
        .withColumn("year", F.explode(span(1, years)))
        .withColumn("chance", uniform("draw", "year"))
        .withColumn("normal", F.when(mean > _TABLED_MEAN, frequency_z))
        .withColumn("count", count)
        .groupBy("scope", "year")
        .agg(
            F.sum(F.rint(F.col("count") * F.col("cents") + or_zero(noise))).alias(
                "cents"
            )
        )
    )


def _standard_normal(u1: Column, u2: Column) -> Column:
    """Convert two uniform draws to a standard normal draw with the Box-Muller transform."""
    return F.sqrt(-2 * F.log1p(-u1)) * F.cos(math.tau * u2)


def _aggregate_with_portfolio_total(
    rows: DataFrame, by: list[str], *measures: str
) -> DataFrame:
    sums = rows.groupingSets([[*by, "scope"], by], *by, "scope").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    # An empty portfolio produces no groups, so add a placeholder to guarantee a total row.
    placeholder = rows.sparkSession.range(0, 1, 1, 1).select()
    return sums.unionByName(placeholder, allowMissingColumns=True).fillna(
        {"scope": PORTFOLIO_SCOPE}
    )
