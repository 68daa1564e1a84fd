"""Queries for data ingestion, incremental updates, data quality checks and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.distributed.scratch import make_scratch_path
from coverbook.jobs import closing, intake, publishing, upkeep
from coverbook.operators import amendments, quality
from coverbook.operators.intake import FEED_COLUMNS, combine_feeds
from coverbook.sources.tables import (
    read_book,
    read_claim_feeds,
    read_table,
    read_tables,
)


def valuation_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-tenure report from policies and claims as known at the valuation date."""
    return closing.close_books(spark, data_dir, make_scratch_path(spark, "close"))


def policy_month_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish exposure, earnings and claims per policy and month, using each day's terms."""
    return publishing.publish_policy_months(
        spark, data_dir, make_scratch_path(spark, "months")
    )


def policy_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all policies with date parts, term in days and age at the valuation date."""
    return publishing.publish_policy_ledger(
        spark, data_dir, make_scratch_path(spark, "policy-ledger")
    )


def claim_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all matched claims with their policy terms and date parts."""
    return publishing.publish_claim_ledger(
        spark, data_dir, make_scratch_path(spark, "claim-ledger")
    )


def claim_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export claims to CSV and read them back in a lossless round trip."""
    return publishing.export_claim_csv(
        spark, data_dir, make_scratch_path(spark, "claim-csv")
    )


def policy_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dealer orders, assign statuses and turn accepted ones into dated, priced policies."""
    return intake.take_in_orders(
        spark, data_dir, make_scratch_path(spark, "order-intake")
    )


def combined_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both claim feeds by column name, aligning types and keeping duplicates."""
    return combine_feeds(read_claim_feeds(spark, data_dir)).select(*FEED_COLUMNS)


def claim_feed_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both claim feeds, assign each row a status and book the accepted claims."""
    return intake.take_in_claim_feeds(
        spark, data_dir, make_scratch_path(spark, "feed-intake")
    )


def policy_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all amendments, new policies and cancellations into the stored policy book."""
    return upkeep.merge_policy_changes(
        spark, data_dir, make_scratch_path(spark, "merged-book")
    )


def policy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each policy's version history from the booked terms and the change log."""
    return publishing.publish_policy_history(
        spark, data_dir, make_scratch_path(spark, "history")
    )


def claims_with_terms_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to the policy terms in effect when it was reported."""
    tables = read_tables(spark, data_dir, "claims", "policies", "policy_changes")
    return amendments.join_terms_as_of_report(*tables)


def book_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the policy and claim rows that fail each data quality check the reports rely on."""
    return quality.quality_checks(*read_book(spark, data_dir))


def claims_outside_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims not covered by any policy on the claim date, with the reason."""
    return quality.claims_outside_cover(*read_book(spark, data_dir))


def suspected_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate claims: same policy and amount within a week."""
    return quality.suspected_duplicates(read_table(spark, data_dir, "claims"))


def overlapping_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles covered by two customers' policies at the same time."""
    return quality.overlapping_cover(read_table(spark, data_dir, "policies"))
