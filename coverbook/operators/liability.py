"""Potential liability: the cost if every claim-free policy filed exactly one claim.

A policy with any claim row is not claim-free, regardless of the claim's date, type or amount.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.assumptions import FLAT_CLAIM_AMOUNT
from coverbook.functions.dates import last_complete_month, last_day_of, month_number
from coverbook.functions.money import TOTAL_TYPE, amount
from coverbook.operators.experience import claimed_keys
from coverbook.operators.series import fill_gaps, cumulative_window
from coverbook.sources.schemas import POLICY_KEY


def flat_liability(claim_amount: Decimal = FLAT_CLAIM_AMOUNT) -> Column:
    """Compute ``liability`` as ``unclaimed_policies`` times ``claim_amount``."""
    return (
        (F.col("unclaimed_policies") * amount(claim_amount))
        .cast(TOTAL_TYPE)
        .alias("liability")
    )


def filter_unclaimed_policies(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the policies that have no claims."""
    return policies.join(claimed_keys(claims), POLICY_KEY, "left_anti")


def liability(
    policies: DataFrame,
    claims: DataFrame,
    claim_amount: Decimal = FLAT_CLAIM_AMOUNT,
    as_of: date | None = None,
) -> DataFrame:
    """Compute the claim-free policy count and liability; ``as_of`` excludes expired policies."""
    if as_of is not None:
        policies = policies.filter(F.col("end_date") > as_of)
    counts = filter_unclaimed_policies(policies, claims).agg(
        F.count("*").alias("unclaimed_policies")
    )
    return counts.select("unclaimed_policies", flat_liability(claim_amount))


def liability_by_month_end(
    policies: DataFrame,
    claims: DataFrame,
    as_of: date,
    claim_amount: Decimal = FLAT_CLAIM_AMOUNT,
) -> DataFrame:
    """Compute liability at each month end since the first sale, using claims reported by then.

    A policy is open from purchase until its cover ends. A cumulative sum of deltas (+1 in the month
    it opens, -1 in the month it ends or first claims) avoids exploding policies by month.
    """
    first_reports = claims.groupBy(*POLICY_KEY).agg(
        F.min("reported_at").alias("first_report")
    )
    date_cols = {"opens": "purchase_date", "ends": "end_date", "claims": "first_report"}
    # Clamp so a decrement never precedes its increment. A null end defaults to the opening month.
    open_month = F.col("opens")
    end_month = F.greatest("opens", "ends")
    claim_free_end = F.greatest(open_month, F.least(end_month, "claims"))
    deltas = F.array(
        _policy_count_delta(open_month, 1, 1),
        _policy_count_delta(end_month, -1, 0),
        _policy_count_delta(claim_free_end, 0, -1),
    )
    monthly_deltas = (
        policies.filter(F.col("purchase_date") <= as_of)
        .join(first_reports, POLICY_KEY, "left")
        .select(
            *(
                month_number(date_col).alias(name)
                for name, date_col in date_cols.items()
            )
        )
        .select(F.inline(deltas))
        .filter(F.col("month") <= last_complete_month(as_of))
        .groupBy("month")
        .agg(F.sum("open").alias("open"), F.sum("unclaimed").alias("unclaimed"))
    )
    balances = fill_gaps(
        monthly_deltas, "month", last=last_complete_month(as_of)
    ).select(
        last_day_of("month").alias("month_end"),
        F.sum("open").over(cumulative_window("month")).alias("open_policies"),
        F.sum("unclaimed").over(cumulative_window("month")).alias("unclaimed_policies"),
    )
    return balances.select("*", flat_liability(claim_amount))


def _policy_count_delta(month: Column, open_delta: int, unclaimed_delta: int) -> Column:
    return F.struct(
        month.alias("month"),
        F.lit(open_delta).alias("open"),
        F.lit(unclaimed_delta).alias("unclaimed"),
    )
