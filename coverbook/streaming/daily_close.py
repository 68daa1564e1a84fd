"""Streaming job for the daily close of claim totals."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.functions.money import total_or_zero
from coverbook.functions.numbers import or_zero
from coverbook.sources.outputs import StoredTable
from coverbook.sources.schemas import SCHEMAS
from coverbook.streaming.base import StreamJob

GRACE_DAYS = 7


class DailyClaimClose(StreamJob):
    """Close each reporting day's totals once, and record late-arriving claims as adjustments.

    A day closes when a batch contains a claim reported at least seven days after the day's end.
    A Spark watermark would silently drop late data, so the last closed date is committed as
    metadata with the closed totals and used to split each batch into on-time and late claims.
    """

    _DAYS_SCHEMA = "report_date date, claim_count bigint, claim_cost decimal(28,2)"

    @cached_property
    def closed_days(self) -> StoredTable:
        return self._table("closed_days", self._DAYS_SCHEMA)

    @cached_property
    def recent_days(self) -> StoredTable:
        """Totals for the days that were still open when the latest batch arrived."""
        return self._table("recent_days", self._DAYS_SCHEMA)

    @cached_property
    def adjustments(self) -> StoredTable:
        return self._table("adjustments", SCHEMAS["claims"])

    def stream(self) -> DataFrame:
        return self._arriving("claims")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Odd version numbers are reserved for closes that run between batches.
        version = 2 * batch_id
        closed_through = self._closed_through(before=version)
        is_late = _is_closed(F.to_date("reported_at"), closed_through)
        self.adjustments.append(batch_df.filter(is_late), version)

        open_days = self._open_days(closed_through, before=version)
        self.recent_days.replace(
            _aggregate_by_day(
                open_days.unionByName(_to_daily_rows(batch_df.filter(~is_late)))
            ),
            version,
        )
        if latest := self._latest_day():
            cutoff = latest - timedelta(days=GRACE_DAYS + 1)
            self._close(closed_through, max(cutoff, closed_through or cutoff), version)

    def run_to_end(self) -> DataFrame:
        """Process all available files, then close the days that are still open."""
        self.start().awaitTermination()
        if latest := self._latest_day():
            self._close(
                self._closed_through(),
                latest,
                self.recent_days.current()[-1].number + 1,
            )
        return self.result()

    def result(self) -> DataFrame:
        """Return each closed day's adjusted totals, with the adjustments also as separate columns."""
        late_claims = _to_daily_rows(self.adjustments.read()).withColumns(
            {"late_count": F.col("claim_count"), "late_cost": F.col("claim_cost")}
        )
        return _aggregate_by_day(
            self.closed_days.read().unionByName(late_claims, allowMissingColumns=True),
            or_zero(F.sum("late_count")).alias("late_count"),
            total_or_zero("late_cost").alias("late_cost"),
        )

    def _closed_through(self, before: int | None = None) -> date | None:
        day = self.closed_days.notes(before).get("closed_through")
        return date.fromisoformat(day) if day else None

    def _open_days(
        self, closed_through: date | None, before: int | None = None
    ) -> DataFrame:
        is_closed = _is_closed(F.col("report_date"), closed_through)
        return self.recent_days.read(before).filter(~is_closed)

    def _latest_day(self) -> date | None:
        return self.recent_days.read().agg(F.max("report_date")).first()[0]

    def _close(self, closed_through: date | None, cutoff: date, version: int) -> None:
        days_to_close = self._open_days(closed_through).filter(
            F.col("report_date") <= cutoff
        )
        self.closed_days.append(
            days_to_close, version, {"closed_through": cutoff.isoformat()}
        )


def _is_closed(day: Column, closed_through: date | None) -> Column:
    return F.lit(False) if closed_through is None else day <= closed_through


def _to_daily_rows(claims: DataFrame) -> DataFrame:
    return claims.select(
        F.to_date("reported_at").alias("report_date"),
        F.lit(1).alias("claim_count"),
        F.col("claim_amount").alias("claim_cost"),
    )


def _aggregate_by_day(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return df.groupBy("report_date").agg(
        F.sum("claim_count").alias("claim_count"),
        total_or_zero("claim_cost").alias("claim_cost"),
        *extra_aggs,
    )
