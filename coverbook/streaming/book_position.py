"""Per-tenure reports for a static policy book, updated incrementally from the claims stream.

Each batch is reduced to one row per policy before it is joined to the book, and the deltas are
added to the stored report. The book is read once, when the report is initialized, into a
column-pruned snapshot from which each batch reads only the key ranges of its own claims.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.functions.numbers import or_zero, ratio
from coverbook.operators.experience import policy_experience
from coverbook.operators.liability import flat_liability
from coverbook.sources.keyed import KeyedTable
from coverbook.sources.outputs import StoredTable
from coverbook.sources.schemas import POLICY_KEY
from coverbook.sources.tables import check_files, read_table
from coverbook.streaming.base import StreamJob


class _TenureReport(StreamJob):
    """Running totals per tenure, initialized from the policy book and updated by each batch."""

    sums: ClassVar[tuple[str, ...]]
    report_schema: ClassVar[str]

    @cached_property
    def policies(self) -> KeyedTable:
        schema = "customer_id bigint, vehicle_id bigint, tenure_years int, premium decimal(18,2)"
        snapshot = self._keyed_table("policies", schema, POLICY_KEY, order_by=[])
        if not snapshot.current():
            check_files(self.spark, self.input_dir, "policies")
            snapshot.replace(read_table(self.spark, self.input_dir, "policies"))
        return snapshot

    @cached_property
    def report(self) -> StoredTable:
        return self._table("report", self.report_schema)

    def result(self) -> DataFrame:
        return self._held()

    def _book(self, deltas: DataFrame, batch_id: int) -> None:
        """Add a batch's deltas to the stored totals."""
        self.report.replace(self._added(self._held(batch_id), deltas), batch_id)

    def _held(self, before: int | None = None) -> DataFrame:
        stored = self.report.read(before)
        return (
            stored
            if self.report.current(before)
            else self._added(stored, self._opening())
        )

    def _added(self, totals: DataFrame, deltas: DataFrame) -> DataFrame:
        sum_exprs = (
            or_zero(F.sum(col)).cast(totals.schema[col].dataType).alias(col)
            for col in self.sums
        )
        combined = totals.unionByName(deltas, allowMissingColumns=True)
        return (
            combined.groupBy("tenure_years")
            .agg(*sum_exprs)
            .select("*", *self._derived())
        )

    @abstractmethod
    def _opening(self) -> DataFrame:
        """Return each policy's initial contribution to the totals, before any claims."""

    @abstractmethod
    def _derived(self) -> list[Column]:
        """Return the report columns derived from the totals."""


class LossRatioByTenure(_TenureReport):
    """Maintain the loss ratio per tenure, on both the book basis and the claimant basis."""

    sums = ("premium", "claimant_premium", "claim_count", "total_claim_cost")
    report_schema = (
        "tenure_years int, premium decimal(28,2), claimant_premium decimal(28,2), "
        "claim_count bigint, total_claim_cost decimal(28,2), book_ratio double, "
        "claimant_ratio double"
    )

    def stream(self) -> DataFrame:
        return self._arriving("claims").select(*POLICY_KEY, "claim_amount")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        claimants = policy_experience(self.policies.look_up(batch_df), batch_df)
        cost = F.col("claim_cost").alias("total_claim_cost")
        deltas = claimants.select(
            "tenure_years", "claimant_premium", "claim_count", cost
        )
        self._book(deltas, batch_id)

    def result(self) -> DataFrame:
        return super().result().drop("premium", "claimant_premium")

    def _opening(self) -> DataFrame:
        return self.policies.read().select("tenure_years", "premium")

    def _derived(self) -> list[Column]:
        return [
            ratio("total_claim_cost", "premium").alias("book_ratio"),
            ratio("total_claim_cost", "claimant_premium").alias("claimant_ratio"),
        ]


class PotentialLiability(_TenureReport):
    """Maintain the potential liability per tenure, reducing it on each policy's first claim.

    Deduplication uses a stored table of previously seen keys. Streaming ``dropDuplicates`` would
    shuffle every claim for a hot policy key to one task and hold all keys in executor state.
    """

    sums = ("claimed_policies", "unclaimed_policies")
    report_schema = (
        "tenure_years int, claimed_policies bigint, unclaimed_policies bigint, "
        "liability decimal(28,2)"
    )

    @cached_property
    def claimed(self) -> KeyedTable:
        schema = "customer_id bigint, vehicle_id bigint"
        return self._keyed_table("claimed", schema, POLICY_KEY, order_by=[])

    def stream(self) -> DataFrame:
        return self._arriving("claims").select(*POLICY_KEY).dropna()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.claimed.upsert(batch_df, batch_id)
        seen_keys = self.claimed.look_up(batch_df, before=batch_id)
        newly_claimed = self.policies.look_up(batch_df).join(
            seen_keys, POLICY_KEY, "left_anti"
        )
        count_deltas = {"claimed_policies": F.lit(1), "unclaimed_policies": F.lit(-1)}
        self._book(newly_claimed.withColumns(count_deltas), batch_id)

    def _opening(self) -> DataFrame:
        return self.policies.read().select(
            "tenure_years", F.lit(1).alias("unclaimed_policies")
        )

    def _derived(self) -> list[Column]:
        return [flat_liability()]
