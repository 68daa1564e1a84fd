"""Running claim totals by calendar period. Spark's state store holds one row per period."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.distributed.cluster import with_shuffle_partitions
from coverbook.functions.money import total_or_zero
from coverbook.functions.numbers import span
from coverbook.operators.claim_cost import CLAIM_MONTH_KEY
from coverbook.operators.intake import combine_feeds
from coverbook.operators.preparation import with_calendar
from coverbook.sources.outputs import StoredTable
from coverbook.sources.schemas import CLAIM_FEEDS
from coverbook.streaming.base import StreamJob

WINDOW_DAYS = 7
STATE_PARTITIONS = 8


class _PeriodTotals(StreamJob):
    """A streaming aggregation in complete output mode, where each batch holds the full result.

    Spark commits its state only if the batch is consumed, so these jobs rewrite a replayed batch
    instead of skipping it by batch ID.
    """

    output_mode = "complete"

    @cached_property
    def _stream_session(self) -> SparkSession:
        # A query keeps one state store per shuffle partition, fixed when it first starts. A count
        # tuned for the claims table would create thousands of stores for a few thousand rows.
        return with_shuffle_partitions(self.spark, STATE_PARTITIONS)


class MonthlyClaimCost(_PeriodTotals):
    """Maintain monthly claim counts per feed and the total claim cost across both feeds."""

    @cached_property
    def months(self) -> StoredTable:
        return self._table(
            "months",
            "claim_year int, claim_month int, defect_claims bigint, term_claims bigint, "
            "total_claim_cost decimal(28,2)",
        )

    def stream(self) -> DataFrame:
        claims = combine_feeds(
            {name: self._arriving(table) for name, table in CLAIM_FEEDS.items()}
        )
        counts = (
            F.count_if(F.col("feed") == name).alias(f"{name}_claims")
            for name in CLAIM_FEEDS
        )
        return (
            with_calendar(claims, "claim_date", "claim")
            .groupBy(*CLAIM_MONTH_KEY)
            .agg(*counts, total_or_zero("claim_amount").alias("total_claim_cost"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.months.replace(batch_df)

    def result(self) -> DataFrame:
        return self.months.read()


class WeeklyClaimLoad(_PeriodTotals):
    """Maintain the claim count, total cost and largest claim over sliding seven-day windows.

    The state store holds daily totals. These totals, rather than individual claims, are then
    exploded into seven windows each.
    """

    @cached_property
    def windows(self) -> StoredTable:
        return self._table(
            "windows",
            "window_start date, claim_type int, claim_count bigint, claim_cost decimal(28,2), "
            "largest_claim decimal(18,2)",
        )

    def stream(self) -> DataFrame:
        return (
            self._arriving("claims")
            .groupBy(F.to_date("reported_at").alias("report_date"), "claim_type")
            .agg(
                F.count("*").alias("claim_count"),
                total_or_zero("claim_amount").alias("claim_cost"),
                F.max("claim_amount").alias("largest_claim"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.replace(
            batch_df.withColumn("days_back", F.explode(span(0, WINDOW_DAYS - 1)))
            .groupBy(
                F.date_sub("report_date", "days_back").alias("window_start"),
                "claim_type",
            )
            .agg(
                F.sum("claim_count").alias("claim_count"),
                total_or_zero("claim_cost").alias("claim_cost"),
                F.max("largest_claim").alias("largest_claim"),
            )
        )

    def result(self) -> DataFrame:
        return self.windows.read()
