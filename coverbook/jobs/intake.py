"""Ingest raw orders and claim feeds, and quarantine rejected rows.

Accepted and quarantined rows are published atomically and overwrite the previous run's output, so
reruns never create duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.assumptions import PRODUCT, Product
from coverbook.distributed.scratch import materialize
from coverbook.operators.intake import (
    ACCEPTED,
    FEED_COLUMNS,
    classify_feed_claims,
    classify_orders,
    combine_feeds,
    price_orders,
)
from coverbook.sources.outputs import publish_tables
from coverbook.sources.schemas import CLAIM_FEEDS, POLICY_COLUMNS, SCHEMAS
from coverbook.sources.tables import (
    check_files,
    read_claim_feeds,
    read_table,
    read_tables,
)


def take_in_orders(
    spark: SparkSession, input_dir: str, output_dir: str, product: Product = PRODUCT
) -> DataFrame:
    """Convert dealer orders into policies with cover dates and premiums.

    Publishes the new ``policies``, a ``quarantine`` table of rejected orders as received, and the
    ``decisions`` for all orders. Returns the decisions.
    """
    check_files(spark, input_dir, "policy_orders", "policies")
    orders, policies = read_tables(spark, input_dir, "policy_orders", "policies")
    is_accepted = F.col("status") == ACCEPTED
    classified_orders = materialize(classify_orders(orders, policies, product))
    tables = {
        "policies": price_orders(classified_orders.filter(is_accepted), product).select(
            *POLICY_COLUMNS
        ),
        "quarantine": classified_orders.filter(~is_accepted),
        "decisions": price_orders(classified_orders, product),
    }
    return publish_tables(tables, output_dir)["decisions"]


def take_in_claim_feeds(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Ingest both claim feeds into a single claims table.

    Publishes the accepted ``claims`` and a ``quarantine`` table that preserves each row's raw date.
    Returns the rows from both tables with their status.
    """
    check_files(spark, input_dir, *CLAIM_FEEDS.values(), "policies")
    feeds = read_claim_feeds(spark, input_dir)
    policies = read_table(spark, input_dir, "policies")
    is_accepted = F.col("status") == ACCEPTED
    classified_claims = materialize(
        classify_feed_claims(combine_feeds(feeds), policies)
    )
    accepted_claims = classified_claims.filter(is_accepted).withColumn(
        "note", F.lit(None).cast("string")
    )
    tables = {
        "claims": accepted_claims.select(*SCHEMAS["claims"].names, "feed"),
        "quarantine": classified_claims.filter(~is_accepted),
    }
    published_tables = publish_tables(tables, output_dir)
    booked_claims = published_tables["claims"].select(
        *FEED_COLUMNS, F.lit(ACCEPTED).alias("status")
    )
    return booked_claims.unionByName(
        published_tables["quarantine"].select(*booked_claims.columns)
    )
