"""Merge policy changes into a book, build version history and match claims to policy versions.

Each change holds the full updated terms. Precedence goes to the latest ``changed_at``, then the
highest ``change_id``. Arrival order does not matter, and redelivered changes are deduplicated.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.joins import salted_join
from coverbook.distributed.ordering import (
    NextValue,
    PreviousValue,
    RunningSum,
    latest_per_key,
    nulls_last,
    with_ordered_values,
)
from coverbook.functions.money import total, total_or_zero
from coverbook.sources.schemas import POLICY_COLUMNS, POLICY_KEY, POLICY_TERMS

CHANGE_PRECEDENCE = ["changed_at", "change_id"]
VERSION_COLUMNS = [*POLICY_KEY, "change_id", "changed_at", "cancelled", *POLICY_TERMS]


def policies_as_changes(policies: DataFrame) -> DataFrame:
    """Convert booked policies to the change schema, with a null ``changed_at`` that sorts first."""
    change_defaults = {
        "change_id": F.lit(None).cast("bigint"),
        "changed_at": F.lit(None).cast("timestamp_ntz"),
        "cancelled": F.lit(False),
    }
    return policies.withColumns(change_defaults).select(*VERSION_COLUMNS)


def merge_changes(book: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into a book produced by ``policies_as_changes`` or an earlier merge.

    Cancelled policies are kept as tombstones, so a late-arriving older change can't reinstate them.
    """
    version = F.struct(*CHANGE_PRECEDENCE, "cancelled", *POLICY_TERMS)
    existing = book.select(*POLICY_KEY, version.alias("held"))
    latest = latest_per_key(changes, POLICY_KEY, CHANGE_PRECEDENCE)
    return (
        existing.join(
            latest.select(*POLICY_KEY, version.alias("offered")), POLICY_KEY, "full"
        )
        .select(*POLICY_KEY, F.greatest("held", "offered").alias("version"))
        .select(*POLICY_KEY, "version.*")
        .select(*VERSION_COLUMNS)
    )


def get_uncancelled_policies(book: DataFrame) -> DataFrame:
    """Return the uncancelled policies in a merged book, each with the ID of its latest change."""
    last_change_id = F.col("change_id").alias("last_change_id")
    return book.filter(~F.col("cancelled")).select(*POLICY_COLUMNS, last_change_id)


def policy_history(policies: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 policy history, with each version valid in ``[valid_from, valid_to)``.

    The booked terms are version 0 and changes are numbered from 1. The latest version has a null
    ``valid_to``.
    """
    amended = with_ordered_values(
        changes.select(*VERSION_COLUMNS).distinct(),
        {"version": RunningSum(F.lit(1)), "valid_to": NextValue("changed_at")},
        order_by=CHANGE_PRECEDENCE,
        group_by=POLICY_KEY,
        sample_from=changes,
    )
    first_changes = changes.groupBy(*POLICY_KEY).agg(
        F.min("changed_at").alias("valid_to")
    )
    booked = policies_as_changes(policies).join(first_changes, POLICY_KEY, "left")
    versions = amended.unionByName(booked.withColumn("version", F.lit(0)))
    return versions.select(
        *POLICY_KEY,
        "version",
        "change_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        "cancelled",
        *POLICY_TERMS,
    )


def join_terms_as_of_report(
    claims: DataFrame, policies: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join each claim to its policy's ``state`` and terms as of the time it was reported.

    Claims and changes are unioned into one timeline per policy and the latest change is
    forward-filled. Joining on the key would pair every claim with every change for a hot key.
    """
    claim_columns = [*POLICY_KEY, "claim_date", "claim_amount"]
    reports = claims.select(*claim_columns, F.col("reported_at").alias("moment"))
    terms = F.struct("change_id", "cancelled", "tenure_years", "premium").alias("terms")
    versions = changes.select(
        *POLICY_KEY, F.col("changed_at").alias("moment"), "change_id", terms
    )
    timeline = with_ordered_values(
        reports.unionByName(versions, allowMissingColumns=True),
        {"held": PreviousValue("terms")},
        order_by=["moment", *nulls_last("change_id")],
        group_by=POLICY_KEY,
    )
    enriched_reports = timeline.filter(F.col("change_id").isNull()).select(
        *reports.columns, "held"
    )
    booked = policies.withColumn("booked", F.lit(True))
    latest_change = F.col("held")
    state = (
        F.when(latest_change["cancelled"], "cancelled")
        .when(latest_change.isNotNull(), "changed")
        .when(F.col("booked"), "booked")
        .otherwise("unknown")
    )
    return salted_join(
        enriched_reports, booked, POLICY_KEY, "left", sample_from=claims
    ).select(
        *claim_columns,
        F.col("moment").alias("reported_at"),
        state.alias("state"),
        "held.change_id",
        *(
            F.when(latest_change.isNull(), F.col(term))
            .otherwise(latest_change[term])
            .alias(term)
            for term in ("tenure_years", "premium")
        ),
    )


def policy_events(claims: DataFrame, changes: DataFrame) -> DataFrame:
    """Union claim reports and cancellations, batch or streaming, with ``moment`` as event time.

    ``change_id`` is set only for cancellations; ``claim_count`` and ``claim_cost`` only for reports.
    """
    reports = claims.filter(F.col("vehicle_id").isNotNull()).select(
        *POLICY_KEY,
        F.col("reported_at").alias("moment"),
        F.lit(1).alias("claim_count"),
        F.col("claim_amount").alias("claim_cost"),
    )
    cancellations = changes.filter("cancelled").select(
        *POLICY_KEY, F.col("changed_at").alias("moment"), "change_id"
    )
    return reports.unionByName(cancellations, allowMissingColumns=True)


def claims_before_cancellation(
    events: DataFrame, lookback: timedelta, sample_from: DataFrame | None = None
) -> DataFrame:
    """Return the cancellations in ``policy_events`` that follow a report by at most ``lookback``.

    Claim totals are the difference between the policy's running totals at the end and the start of
    the lookback window, which avoids joining claims to cancellations. ``sample_from`` can supply a
    cheaper events DataFrame to sample for hot keys.
    """
    event_totals = events.groupBy(*POLICY_KEY, "moment", "change_id").agg(
        F.sum("claim_count").alias("claim_count"),
        total("claim_cost").alias("claim_cost"),
    )
    # Timestamp ties sort as window start (-1), reports (0), window end (1): bounds are inclusive.
    edges = F.explode(
        F.when(F.col("change_id").isNull(), F.lit([0])).otherwise(F.lit([-1, 1]))
    )
    edge, event_time = F.col("edge"), F.col("moment")
    running_totals = with_ordered_values(
        event_totals.withColumn("edge", edges),
        {
            "claims_so_far": RunningSum("claim_count"),
            "cost_so_far": RunningSum("claim_cost"),
            "last_report": PreviousValue(F.when(edge == 0, event_time)),
        },
        order_by=[
            F.when(edge == -1, event_time - F.lit(lookback)).otherwise(event_time),
            edge,
        ],
        group_by=POLICY_KEY,
        sample_from=(events if sample_from is None else sample_from).withColumn(
            "edge", edges
        ),
    )
    return (
        running_totals.filter(edge != 0)
        .groupBy("change_id", *POLICY_KEY, event_time.alias("changed_at"))
        .agg(
            F.sum(edge * F.col("claims_so_far")).alias("claim_count"),
            total_or_zero(edge * F.col("cost_so_far")).alias("claim_cost"),
            F.max("last_report").alias("last_reported_at"),
        )
        .filter(F.col("claim_count") > 0)
    )
