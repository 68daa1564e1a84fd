"""Data quality checks for rows that violate the reports' assumptions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.assumptions import DEFECT_CLAIM, PRODUCT, TERM_CLAIM, Product
from coverbook.distributed.joins import salted_join
from coverbook.functions.cover import cover_end, cover_start, has_cover
from coverbook.functions.money import TOTAL_TYPE
from coverbook.functions.numbers import or_zero
from coverbook.sources.schemas import POLICY_COLUMNS, POLICY_KEY

DUPLICATE_WINDOW_DAYS = 7

# Policies with the same start date all overlap, so the hot-key threshold is much lower than usual.
_HOT_START_DAY_THRESHOLD = 1_000


def quality_checks(
    policies: DataFrame, claims: DataFrame, product: Product = PRODUCT
) -> DataFrame:
    """Count checked and failed rows per ``check_name``. A row may fail multiple checks."""
    return _policy_checks(policies, product).unionByName(
        _claim_checks(policies, claims)
    )


def uncovered_reason() -> Column:
    """Return the reason a claim joined to ``cover_periods`` is uncovered, or null if covered."""
    claim_date = F.col("claim_date")
    return (
        F.when(F.col("booked").isNull(), "no_policy")
        .when(_any_null(["claim_date", "start_date", "end_date"]), "missing_date")
        .when(claim_date < F.col("start_date"), "before_start")
        .when(claim_date >= F.col("end_date"), "after_end")
    )


def cover_periods(policies: DataFrame) -> DataFrame:
    """Select the policy columns required by ``uncovered_reason``."""
    return policies.select(
        *POLICY_KEY, "start_date", "end_date", F.lit(True).alias("booked")
    )


def claims_outside_cover(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return claims not covered on their claim date, with the reason and days outside cover."""
    claim_columns = [*POLICY_KEY, "claim_date", "claim_amount", "claim_type"]
    reason = F.col("reason")
    days_outside = F.coalesce(
        F.when(reason == "before_start", F.datediff("start_date", "claim_date")),
        F.when(reason == "after_end", F.datediff("claim_date", "end_date") + 1),
    )
    return (
        salted_join(
            claims.select(*claim_columns), cover_periods(policies), POLICY_KEY, "left"
        )
        .withColumn("reason", uncovered_reason())
        .filter(reason.isNotNull())
        .select(*claim_columns, reason, days_outside.alias("days_outside"))
    )


def suspected_duplicates(
    claims: DataFrame, within_days: int = DUPLICATE_WINDOW_DAYS
) -> DataFrame:
    """Find claims with the same policy and amount on the same day or within ``within_days``.

    ``suspect_cost`` is the amount saved by paying only the first claim. Claims are pre-aggregated
    by day, so each window partition has at most one row per calendar day.
    """
    dedup_key = [*POLICY_KEY, "claim_amount"]
    lagged_date = F.lag("claim_date").over(
        Window.partitionBy(*dedup_key).orderBy("claim_date")
    )
    previous_date = F.when(
        F.datediff("claim_date", lagged_date) <= within_days, lagged_date
    )
    duplicate_count = F.col("claim_count") - F.col("previous_date").isNull().cast("int")
    return (
        claims.filter(
            ~_any_null(["vehicle_id", "claim_date"]) & (F.col("claim_amount") > 0)
        )
        .groupBy(*dedup_key, "claim_date")
        .agg(F.count("*").alias("claim_count"))
        .withColumn("previous_date", previous_date)
        .filter(duplicate_count > 0)
        .withColumn(
            "suspect_cost", (F.col("claim_amount") * duplicate_count).cast(TOTAL_TYPE)
        )
    )


def overlapping_cover(policies: DataFrame) -> DataFrame:
    """Find pairs of customers whose policies cover the same vehicle over overlapping dates.

    An overlap always begins on the start date of one of the two policies. Each policy is exploded
    into the vehicle's start dates within its cover period and equi-joined to the policies starting
    then, so cost scales with the number of overlaps, not quadratically with policies per vehicle.
    """
    periods = policies.filter(has_cover()).select(*POLICY_KEY, "start_date", "end_date")
    # The collected set is bounded by the number of distinct calendar dates.
    start_dates = (
        periods.groupBy("vehicle_id")
        .agg(
            F.collect_set("start_date").alias("start_days"),
            F.count("*").alias("policies"),
        )
        .filter(F.col("policies") > 1)
    )
    start = F.col("start_date")
    end = F.col("end_date")
    starts_in_period = F.filter("start_days", lambda day: (day >= start) & (day < end))
    active_policies = salted_join(periods, start_dates, ["vehicle_id"]).select(
        *periods.columns, F.explode(starts_in_period).alias("overlap_start")
    )
    starting_policies = periods.withColumnsRenamed(
        {
            "customer_id": "newcomer",
            "start_date": "overlap_start",
            "end_date": "newcomer_end",
        }
    )
    pairs = salted_join(
        active_policies,
        starting_policies,
        ["vehicle_id", "overlap_start"],
        sample_from=starting_policies,
        hot_key_rows=_HOT_START_DAY_THRESHOLD,
    ).filter(
        (start < F.col("overlap_start")) | (F.col("customer_id") < F.col("newcomer"))
    )
    overlap_end = F.least(end, "newcomer_end")
    return pairs.select(
        "vehicle_id",
        F.least("customer_id", "newcomer").alias("customer_a"),
        F.greatest("customer_id", "newcomer").alias("customer_b"),
        "overlap_start",
        overlap_end.alias("overlap_end"),
        F.datediff(overlap_end, "overlap_start").alias("overlap_days"),
    )


def _any_null(columns: Iterable[str]) -> Column:
    return reduce(operator.or_, (F.col(name).isNull() for name in columns))


def _policy_checks(policies: DataFrame, product: Product) -> DataFrame:
    failure_conditions = {
        "policy_missing_value": _any_null(POLICY_COLUMNS),
        "policy_bad_tenure": ~F.col("tenure_years").isin(*product.tenures),
        "policy_bad_premium": F.col("premium") <= 0,
        "policy_wait_differs": F.col("start_date") != cover_start(product.waiting_days),
        "policy_term_differs": F.col("end_date") != cover_end(),
    }
    return _count_check_failures(
        policies,
        F.lit(1),
        {name: cond.cast("int") for name, cond in failure_conditions.items()},
    )


def _claim_checks(policies: DataFrame, claims: DataFrame) -> DataFrame:
    copies = F.col("copies")
    failure_conditions = {
        "claim_missing_value": _any_null(
            name for name in claims.columns if name != "note"
        ),
        "claim_bad_amount": F.col("claim_amount") <= 0,
        "claim_bad_type": ~F.col("claim_type").isin(DEFECT_CLAIM, TERM_CLAIM),
        "claim_reported_early": F.to_date("reported_at") < F.col("claim_date"),
    }
    failures = {name: F.when(cond, copies) for name, cond in failure_conditions.items()}
    failures["claim_repeated"] = copies - 1
    per_policy = (
        # Notes can be tens of kilobytes long, so hash them before the shuffle.
        claims.withColumn("note", F.unhex(F.sha2("note", 256)))
        .groupBy(*claims.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*POLICY_KEY)
        .agg(
            F.sum(copies).alias("rows"),
            *(F.sum(f).alias(name) for name, f in failures.items()),
        )
        .join(cover_periods(policies), POLICY_KEY, "left")
    )
    failure_counts = {name: F.col(name) for name in failures}
    failure_counts["claim_unmatched"] = F.when(F.col("booked").isNull(), F.col("rows"))
    return _count_check_failures(per_policy, F.col("rows"), failure_counts)


def _count_check_failures(
    df: DataFrame, row_count: Column, failures: Mapping[str, Column]
) -> DataFrame:
    counts = {"rows_checked": row_count, **failures}
    return (
        df.agg(*(or_zero(F.sum(count)).alias(name) for name, count in counts.items()))
        .unpivot("rows_checked", list(failures), "check_name", "rows_failed")
        .select("check_name", "rows_checked", "rows_failed")
    )
