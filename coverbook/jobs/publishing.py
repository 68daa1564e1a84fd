"""Row-level tables for downstream teams: ledgers, policy history and experience, and claim CSVs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.assumptions import VALUATION_DATE
from coverbook.operators.amendments import policy_history
from coverbook.operators.ledgers import claim_ledger, policy_ledger
from coverbook.operators.policy_months import policy_months
from coverbook.sources.claim_csv import read_claim_csv, write_claim_csv
from coverbook.sources.outputs import VersionedOutput, publish_table
from coverbook.sources.tables import check_files, read_book, read_table, read_tables


def publish_policy_ledger(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Publish every policy with its date parts, term in days and age."""
    check_files(spark, input_dir, "policies")
    return publish_table(
        policy_ledger(read_table(spark, input_dir, "policies"), as_of), output_dir
    )


def publish_claim_ledger(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish every matched claim, enriched with its policy's terms."""
    check_files(spark, input_dir, "policies", "claims")
    return publish_table(claim_ledger(*read_book(spark, input_dir)), output_dir)


def publish_policy_history(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish every version of each policy with its validity interval."""
    check_files(spark, input_dir, "policies", "policy_changes")
    policies, changes = read_tables(spark, input_dir, "policies", "policy_changes")
    return publish_table(policy_history(policies, changes), output_dir)


def publish_policy_months(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Publish each policy's monthly exposure, earned premium and claims up to ``as_of``."""
    table_names = ("policies", "policy_changes", "claims")
    check_files(spark, input_dir, *table_names)
    return publish_table(
        policy_months(*read_tables(spark, input_dir, *table_names), as_of), output_dir
    )


def export_claim_csv(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Export the claims to a directory of CSV files that round-trip losslessly."""
    check_files(spark, input_dir, "claims")
    claims = read_table(spark, input_dir, "claims")
    with VersionedOutput(spark, output_dir).publishing() as version_dir:
        write_claim_csv(claims, version_dir)
    return read_claim_csv(spark, version_dir)


def import_claim_csv(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Import a directory of claim CSV files as a table, failing on any malformed record."""
    return publish_table(read_claim_csv(spark, input_dir), output_dir)
