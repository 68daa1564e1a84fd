"""Streaming jobs that process policy changes."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.joins import salted_join
from coverbook.distributed.scratch import cached
from coverbook.operators.amendments import (
    CHANGE_PRECEDENCE,
    VERSION_COLUMNS,
    claims_before_cancellation,
    policy_events,
)
from coverbook.sources.keyed import KeyedTable
from coverbook.sources.outputs import StoredTable
from coverbook.sources.schemas import POLICY_KEY, SCHEMAS
from coverbook.streaming.base import StreamJob


class LatestTerms(StreamJob):
    """Upsert the latest change for each amended policy, handling late and out-of-order changes."""

    @cached_property
    def terms(self) -> KeyedTable:
        return self._keyed_table(
            "terms", SCHEMAS["policy_changes"], POLICY_KEY, CHANGE_PRECEDENCE
        )

    def stream(self) -> DataFrame:
        return self._arriving("policy_changes")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.terms.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.terms.read().select(*VERSION_COLUMNS)


class ClaimThenCancel(StreamJob):
    """Flag cancellations made within thirty days after a claim is reported.

    Either side may arrive first and arbitrarily late, so a stream-stream join could never evict
    state, and it would pair every claim with every cancellation for a hot policy key. Both streams
    are appended to an event log instead, and each batch recomputes only the cancellations it may
    have affected.
    """

    look_back = timedelta(days=30)

    @cached_property
    def events(self) -> StoredTable:
        return self._table(
            "events",
            "customer_id bigint, vehicle_id bigint, moment timestamp_ntz, change_id bigint, "
            "claim_count bigint, claim_cost decimal(28,2), day date",
        )

    @cached_property
    def matches(self) -> KeyedTable:
        schema = (
            "change_id bigint, customer_id bigint, vehicle_id bigint, changed_at timestamp_ntz, "
            "claim_count bigint, claim_cost decimal(28,2), last_reported_at timestamp_ntz"
        )
        # A cancellation's claim count never decreases, so the highest count is the latest.
        return self._keyed_table("matches", schema, ["change_id"], ["claim_count"])

    def stream(self) -> DataFrame:
        events = policy_events(
            self._arriving("claims"), self._arriving("policy_changes")
        )
        # Parquet predicate pushdown can skip old files on a date column, but not on timestamp_ntz.
        return events.withColumn("day", F.to_date("moment"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        earliest_day, latest_day = batch_df.agg(F.min("day"), F.max("day")).first()
        if earliest_day is None:
            return
        self.events.append(batch_df, batch_id)
        in_range = F.col("day").between(
            earliest_day - self.look_back, latest_day + self.look_back
        )
        event_log = self.events.read().filter(in_range)
        affected = self._events_to_recount(batch_df, event_log)
        with cached(
            claims_before_cancellation(affected, self.look_back, event_log)
        ) as updates:
            self.matches.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _events_to_recount(
        self, batch_df: DataFrame, event_log: DataFrame
    ) -> DataFrame:
        """Return the cancellations the batch may affect and the claims in their lookback windows."""
        event_time = F.col("moment")
        look_back = F.lit(self.look_back)
        is_cancellation = F.col("change_id").isNotNull()
        new_events = batch_df.select(*POLICY_KEY, event_time.alias("arrival"))
        cancellations = event_log.filter(is_cancellation).select(
            *POLICY_KEY, event_time
        )
        periods = (
            new_events.unionByName(cancellations, allowMissingColumns=True)
            .groupBy(*POLICY_KEY)
            .agg(
                F.greatest(F.min("arrival"), F.min(event_time)).alias("first"),
                F.least(F.max("arrival") + look_back, F.max(event_time)).alias("last"),
                ((F.count("arrival") > 0) & (F.count(event_time) > 0)).alias(
                    "has_both"
                ),
            )
            .filter(F.col("has_both") & (F.col("first") <= F.col("last")))
        )
        window_end = F.when(is_cancellation, event_time).otherwise(
            event_time + look_back
        )
        in_period = (window_end >= F.col("first")) & (event_time <= F.col("last"))
        return salted_join(event_log, periods, POLICY_KEY).filter(in_period)
