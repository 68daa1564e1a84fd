"""Generate claims from planning rules, estimate their cost and compare them with actual claims."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.assumptions import CLAIM_RULES, FLAT_CLAIM_AMOUNT, ClaimRule
from coverbook.functions.cover import in_cohort
from coverbook.functions.dates import month_start
from coverbook.functions.draws import hash_draw, is_sampled
from coverbook.functions.money import TOTAL_TYPE, amount, total_or_zero
from coverbook.functions.numbers import ColumnOrName, as_column, or_zero, ratio
from coverbook.operators.experience import roll_up, with_measures
from coverbook.operators.liability import flat_liability
from coverbook.operators.preparation import with_calendar
from coverbook.sources.schemas import POLICY_KEY


def claims_on_date(
    policies: DataFrame,
    claim_date: ColumnOrName,
    claim_amount: Decimal,
    claim_type: int,
) -> DataFrame:
    """Generate one claim per policy, taking its date from a policy column or expression."""
    return policies.select(
        *POLICY_KEY,
        F.lit(claim_type).alias("claim_type"),
        as_column(claim_date).alias("claim_date"),
        amount(claim_amount).alias("claim_amount"),
    )


def claims_in_window(
    policies: DataFrame,
    window: tuple[date, date],
    claim_amount: Decimal,
    claim_type: int,
    seed: int,
    salt: str,
) -> DataFrame:
    """Generate one claim per policy on a deterministically sampled date in an inclusive window."""
    offset = hash_draw(POLICY_KEY, seed, salt) % len(_dates_in_window(window))
    claim_date = F.date_add(F.lit(window[0]), offset.cast("int"))
    return claims_on_date(policies, claim_date, claim_amount, claim_type)


def apply_rule(policies: DataFrame, rule: ClaimRule) -> DataFrame:
    """Generate a claim for each policy that matches the rule."""
    matched = policies.filter(_matches_rule(rule))
    if rule.window is None:
        return claims_on_date(matched, "start_date", rule.amount, rule.claim_type)
    day_salt = f"{rule.salt}_day"
    return claims_in_window(
        matched, rule.window, rule.amount, rule.claim_type, rule.seed, day_salt
    )


def rule_claims(
    policies: DataFrame, rules: Sequence[ClaimRule] = CLAIM_RULES
) -> DataFrame:
    """Union the claims from all rules and add year and month. A policy may match several rules."""
    claims = reduce(
        DataFrame.unionByName, (apply_rule(policies, rule) for rule in rules)
    )
    return with_calendar(claims, "claim_date", "claim").drop("claim_day")


def rule_scenario(
    policies: DataFrame,
    by: Sequence[str],
    rules: Sequence[ClaimRule] = CLAIM_RULES,
    liability_amount: Decimal = FLAT_CLAIM_AMOUNT,
) -> DataFrame:
    """Compute loss ratios, profit and liability per group from rule-generated claims only.

    Rule matching depends only on the policy's own row, so this needs one scan and no join.
    """
    flags = {f"_rule_{index}": rule for index, rule in enumerate(rules)}
    flagged = policies.withColumns(
        {
            flag: F.when(_matches_rule(rule), 1).otherwise(0)
            for flag, rule in flags.items()
        }
    )
    policy_totals = flagged.withColumns(
        {
            "claim_count": sum(F.col(flag) for flag in flags),
            "claim_cost": sum(
                F.col(flag) * amount(rule.amount) for flag, rule in flags.items()
            ),
        }
    )
    premium = or_zero("premium")
    return roll_up(with_measures(policy_totals), by).select(
        *by,
        "policy_count",
        "claim_count",
        "claim_cost",
        premium.alias("total_premium"),
        ratio("claim_cost", premium).alias("book_ratio"),
        ratio("claim_cost", "claimant_premium").alias("claimant_ratio"),
        (premium - F.col("claim_cost")).cast(TOTAL_TYPE).alias("profit"),
        flat_liability(liability_amount),
    )


def actual_versus_expected(
    policies: DataFrame, claims: DataFrame, rules: Sequence[ClaimRule] = CLAIM_RULES
) -> DataFrame:
    """Compare booked claims with the rules' expected values, per claim type and month."""
    probabilities = [
        entry for rule in rules for entry in _monthly_claim_probabilities(rule)
    ]
    policy_counts = policies.groupBy(
        "purchase_date", "start_date", "tenure_years"
    ).count()
    expected = policy_counts.select("count", F.inline(F.array(*probabilities)))
    actual = (
        claims.filter(F.col("claim_type").isin([rule.claim_type for rule in rules]))
        .groupBy("claim_type", month_start("claim_date").alias("month_start"))
        .agg(F.count("*").alias("claims"), total_or_zero("claim_amount").alias("cost"))
    )
    expected_claims = F.col("count") * F.col("chance")
    return (
        expected.unionByName(actual, allowMissingColumns=True)
        .dropna(subset="month_start")
        .groupBy("claim_type", "month_start")
        .agg(
            or_zero(F.sum(expected_claims)).alias("expected_claims"),
            or_zero(F.sum(expected_claims * F.col("amount"))).alias("expected_cost"),
            or_zero(F.sum("claims")).alias("actual_claims"),
            total_or_zero("cost").alias("actual_cost"),
        )
        .withColumn("cost_ratio", ratio("actual_cost", "expected_cost"))
    )


def _matches_rule(rule: ClaimRule) -> Column:
    return in_cohort(rule.cohort) & is_sampled(
        POLICY_KEY, rule.fraction, rule.seed, rule.salt
    )


def _dates_in_window(window: tuple[date, date]) -> list[date]:
    first, last = window
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def _monthly_claim_probabilities(rule: ClaimRule) -> list[Column]:
    """Build a claim probability struct per month; the month is null outside the rule's cohort."""
    if rule.window is None:
        weights = [(month_start("start_date"), 1.0)]
    else:
        days = Counter(day.replace(day=1) for day in _dates_in_window(rule.window))
        weights = [
            (F.lit(month), count / days.total()) for month, count in days.items()
        ]
    return [
        F.struct(
            F.lit(rule.claim_type).alias("claim_type"),
            F.when(in_cohort(rule.cohort), month).alias("month_start"),
            F.lit(rule.fraction * weight).alias("chance"),
            amount(rule.amount).alias("amount"),
        )
        for month, weight in weights
    ]
