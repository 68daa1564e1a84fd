"""Row-level views: policies with their derived columns, and claims with their policy's terms."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.joins import salted_join
from coverbook.distributed.ordering import (
    PreviousValue,
    RunningSum,
    nulls_last,
    with_ordered_values,
)
from coverbook.functions.cover import days_elapsed, tenure_days
from coverbook.functions.money import TOTAL_TYPE
from coverbook.operators.preparation import sold_in, with_calendar
from coverbook.sources.schemas import POLICY_COLUMNS, POLICY_KEY


def policy_ledger(policies: DataFrame, as_of: date) -> DataFrame:
    """Return booked policies with purchase day and month, tenure in days and age at ``as_of``."""
    return with_calendar(policies, "purchase_date", "purchase").select(
        *POLICY_COLUMNS,
        "purchase_day",
        "purchase_month",
        tenure_days().try_cast("int").alias("tenure_days"),
        days_elapsed(as_of).alias("days_elapsed"),
    )


def claim_ledger(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Inner join claims to their policy's terms and add purchase and claim date parts."""
    claim_cols = ["claim_amount", "claim_date", "claim_type"]
    joined = salted_join(claims.select(*POLICY_KEY, *claim_cols), policies, POLICY_KEY)
    ledger = with_calendar(
        with_calendar(joined, "purchase_date", "purchase"), "claim_date", "claim"
    )
    return ledger.select(
        *POLICY_COLUMNS, "purchase_day", *claim_cols, "claim_year", "claim_month"
    )


def claim_detail(
    policies: DataFrame, claims: DataFrame, sale_year: int | None = None
) -> DataFrame:
    """Return each claim's amount with its policy's tenure, purchase month and premium."""
    amounts = claims.select(*POLICY_KEY, "claim_amount")
    joined = salted_join(amounts, sold_in(policies, sale_year), POLICY_KEY)
    return joined.select(
        *POLICY_KEY, "tenure_years", "purchase_month", "claim_amount", "premium"
    )


def claim_history(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Number each policy's dated claims, adding days since the previous claim and running cost."""
    valid_claims = claims.select(*POLICY_KEY, "claim_date", "claim_amount").filter(
        F.col("vehicle_id").isNotNull() & F.col("claim_date").isNotNull()
    )
    ordered = with_ordered_values(
        valid_claims,
        {
            "claim_number": RunningSum(F.lit(1)),
            "running_cost": RunningSum("claim_amount"),
            "previous_date": PreviousValue("claim_date"),
        },
        order_by=["claim_date", *nulls_last("claim_amount")],
        group_by=POLICY_KEY,
    )
    return salted_join(ordered, policies, POLICY_KEY, sample_from=valid_claims).select(
        *POLICY_KEY,
        "claim_number",
        "claim_date",
        "claim_amount",
        F.datediff("claim_date", "previous_date").alias("days_since_previous"),
        F.col("running_cost").cast(TOTAL_TYPE),
        (F.col("running_cost") > F.col("premium")).alias("exceeds_premium"),
    )
