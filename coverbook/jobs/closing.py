"""Close the books using all data available as of a valuation date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.assumptions import PRODUCT, VALUATION_DATE, Product
from coverbook.distributed.joins import find_hot_keys
from coverbook.distributed.scratch import materialize, stage_to_parquet
from coverbook.functions.cover import earned_cents
from coverbook.functions.money import (
    TOTAL_TYPE,
    sum_cents_as_rupees,
    to_cents,
    total_or_zero,
)
from coverbook.functions.numbers import ratio
from coverbook.operators.amendments import (
    policies_as_changes,
    get_uncancelled_policies,
    merge_changes,
)
from coverbook.operators.experience import policy_experience
from coverbook.operators.intake import (
    ACCEPTED,
    classify_booked_claims,
    classify_feed_claims,
    classify_orders,
    combine_feeds,
    price_orders,
)
from coverbook.operators.liability import flat_liability
from coverbook.sources.outputs import Tables, publish_tables
from coverbook.sources.schemas import CLAIM_FEEDS, POLICY_COLUMNS, POLICY_KEY, SCHEMAS
from coverbook.sources.tables import check_files, read_claim_feeds, read_tables

_TABLES = ("policies", "policy_orders", "policy_changes", "claims")


def close_books(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date = VALUATION_DATE,
    product: Product = PRODUCT,
) -> DataFrame:
    """Consolidate policies, orders, changes, claims and feeds as of the valuation date.

    Atomically publishes to ``output_dir/<date>``: the closing ``policies``, their ``claims``, the
    ``rejected_orders`` and ``rejected_claims`` with their status, and the ``report`` by tenure.
    Returns the report. A rerun overwrites only that date's output.
    """
    check_files(spark, input_dir, *_TABLES, *CLAIM_FEEDS.values())
    policies, orders, changes, claims = read_tables(spark, input_dir, *_TABLES)
    is_accepted = F.col("status") == ACCEPTED

    def filter_as_of(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.filter(F.to_date(timestamp_col) <= as_of)

    classified_orders = materialize(
        classify_orders(filter_as_of(orders, "received_at"), policies, product)
    )
    new_policies = price_orders(classified_orders.filter(is_accepted), product).select(
        *POLICY_COLUMNS
    )
    amended_policies = merge_changes(
        policies_as_changes(policies.unionByName(new_policies)),
        filter_as_of(changes, "changed_at"),
    )
    was_sold = F.coalesce(F.col("purchase_date") <= as_of, F.lit(True))
    policy_tables = {
        "policies": get_uncancelled_policies(amended_policies).filter(was_sold),
        "rejected_orders": classified_orders.filter(~is_accepted),
    }

    feed_claims = filter_as_of(
        combine_feeds(read_claim_feeds(spark, input_dir)), "reported_at"
    )

    def build_claim_tables(written_tables: Tables) -> Tables:
        closing_policies = written_tables["policies"]
        classified_claims = _classify_claims(
            filter_as_of(claims, "reported_at"), feed_claims, closing_policies
        )
        classified_claims = stage_to_parquet(classified_claims, "closing-claims")
        closing_claims = classified_claims.filter(is_accepted).select(
            *SCHEMAS["claims"].names, "feed"
        )
        return {
            "claims": closing_claims,
            "rejected_claims": classified_claims.filter(~is_accepted),
            "report": closing_report(closing_policies, closing_claims, as_of),
        }

    return publish_tables(
        policy_tables, f"{output_dir}/{as_of}", derive=build_claim_tables
    )["report"]


def closing_report(policies: DataFrame, claims: DataFrame, as_of: date) -> DataFrame:
    """Aggregate written, earned and unearned premium, claim cost and open liability by tenure."""
    written_premium = total_or_zero("premium")
    earned_premium = sum_cents_as_rupees("earned")
    is_open = (F.col("claim_count") == 0) & (F.col("end_date") > as_of)
    return (
        policy_experience(policies, claims)
        .withColumn("earned", earned_cents(to_cents("premium"), F.lit(as_of)))
        .groupBy("tenure_years")
        .agg(
            F.count("*").alias("policy_count"),
            F.sum("claim_count").alias("claim_count"),
            written_premium.alias("written_premium"),
            earned_premium.alias("earned_premium"),
            (written_premium - earned_premium)
            .cast(TOTAL_TYPE)
            .alias("unearned_premium"),
            total_or_zero("claim_cost").alias("claim_cost"),
            F.count_if(is_open).alias("unclaimed_policies"),
        )
        .withColumn("earned_loss_ratio", ratio("claim_cost", "earned_premium"))
        .withColumn("liability", flat_liability())
        .drop("unclaimed_policies")
    )


def _classify_claims(
    booked_claims: DataFrame, feed_claims: DataFrame, policies: DataFrame
) -> DataFrame:
    """Assign a ``status`` to booked claims and feed claims, and union the results.

    Both joins use the same salts, so Spark scans and shuffles the policies only once.
    """
    hot_keys = find_hot_keys(
        booked_claims.select(*POLICY_KEY).union(feed_claims.select(*POLICY_KEY)),
        POLICY_KEY,
    )
    return classify_booked_claims(booked_claims, policies, hot_keys).unionByName(
        classify_feed_claims(feed_claims, policies, hot_keys), allowMissingColumns=True
    )
