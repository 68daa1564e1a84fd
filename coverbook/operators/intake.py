"""Validate and classify raw dealer orders and workshop claims before they are booked."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coverbook.assumptions import PRODUCT, Product
from coverbook.distributed.joins import salted_join
from coverbook.functions.dates import parse_iso_date
from coverbook.functions.money import AMOUNT_TYPE
from coverbook.operators.preparation import issue_policies
from coverbook.sources.schemas import POLICY_COLUMNS, POLICY_KEY

ACCEPTED = "accepted"
FEED_COLUMNS = [
    "feed",
    *POLICY_KEY,
    "claim_date",
    "claim_amount",
    "claim_type",
    "reported_at",
]
# Sort key for selecting the latest valid order when a policy has several.
ORDER_PRECEDENCE = ["received_at", "order_id"]


def order_rejection_reason(product: Product = PRODUCT) -> Column:
    """Return the first row-level validation error for a raw order, or null if it is valid."""
    is_valid_tenure = F.coalesce(
        F.col("tenure_years").isin(*product.tenures), F.lit(False)
    )
    return (
        F.when(_has_null_key(), "missing_key")
        .when(~is_valid_tenure, "bad_tenure")
        .when(parse_iso_date("purchase_date").isNull(), "bad_date")
    )


def classify_orders(
    orders: DataFrame, policies: DataFrame, product: Product = PRODUCT
) -> DataFrame:
    """Deduplicate orders and add a ``status``, leaving the raw columns unchanged.

    The status is the rejection reason, if any; else ``already_booked`` if the policy exists,
    ``superseded`` if a later valid order corrects it, and otherwise ``accepted``.
    """
    validated = orders.withColumn("fault", order_rejection_reason(product))
    latest_orders = (
        validated.filter(F.col("fault").isNull())
        .groupBy(*POLICY_KEY)
        .agg(F.max(F.struct(*ORDER_PRECEDENCE))["order_id"].alias("winner"))
        .join(_booked_keys(policies), POLICY_KEY, "left")
    )
    status = F.coalesce(
        "fault",
        F.when(F.col("booked"), "already_booked")
        .when(F.col("order_id") != F.col("winner"), "superseded")
        .otherwise(ACCEPTED),
    )
    joined = salted_join(validated, latest_orders, POLICY_KEY, "left")
    return joined.select(*orders.columns, status.alias("status")).distinct()


def price_orders(classified: DataFrame, product: Product = PRODUCT) -> DataFrame:
    """Compute policy dates and premium for accepted orders; these are null for all others."""
    is_accepted = F.col("status") == ACCEPTED
    purchase_date = F.when(is_accepted, parse_iso_date("purchase_date"))
    return (
        issue_policies(classified.withColumn("purchase_date", purchase_date), product)
        .withColumn("premium", F.when(is_accepted, F.col("premium")))
        .select("order_id", "status", *POLICY_COLUMNS)
    )


def combine_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming claim feeds by column name, keeping duplicates.

    Column types differ between feeds, so each is cast to a common schema first to avoid implicit
    type coercion. ``raw_claim_date`` preserves the original date value.
    """
    return reduce(
        DataFrame.unionByName,
        (_align_feed_schema(name, feed) for name, feed in feeds.items()),
    )


def classify_feed_claims(
    feed_claims: DataFrame, policies: DataFrame, hot: Mapping[int, int] | None = None
) -> DataFrame:
    """Add a ``status`` to each feed row: ``accepted`` or the first rejection reason.

    ``hot`` optionally takes the precomputed ``find_hot_keys`` result for the rows.
    """
    status = (
        F.when(_has_null_key(), "missing_key")
        .when(F.col("claim_date").isNull(), "bad_date")
        .when(F.col("claim_amount").isNull(), "bad_amount")
        .when(F.col("booked").isNull(), "no_policy")
        .otherwise(ACCEPTED)
    )
    joined = salted_join(
        feed_claims, _booked_keys(policies), POLICY_KEY, "left", hot=hot
    )
    return joined.select(*feed_claims.columns, status.alias("status"))


def classify_booked_claims(
    claims: DataFrame, policies: DataFrame, hot: Mapping[int, int] | None = None
) -> DataFrame:
    """Add a ``status`` to each booked claim: ``accepted``, or ``no_policy`` if unmatched.

    ``hot`` optionally takes the precomputed ``find_hot_keys`` result for the claims.
    """
    status = F.when(F.col("booked"), ACCEPTED).otherwise("no_policy")
    joined = salted_join(claims, _booked_keys(policies), POLICY_KEY, "left", hot=hot)
    return joined.select(*claims.columns, status.alias("status"))


def _has_null_key() -> Column:
    return F.col("customer_id").isNull() | F.col("vehicle_id").isNull()


def _booked_keys(policies: DataFrame) -> DataFrame:
    return policies.select(*POLICY_KEY, F.lit(True).alias("booked"))


def _align_feed_schema(name: str, feed: DataFrame) -> DataFrame:
    raw_date = F.col("claim_date")
    is_string = isinstance(feed.schema["claim_date"].dataType, StringType)
    return feed.select(
        F.lit(name).alias("feed"),
        *POLICY_KEY,
        (parse_iso_date(raw_date) if is_string else raw_date.cast("date")).alias(
            "claim_date"
        ),
        F.col("claim_amount").cast(AMOUNT_TYPE),
        "claim_type",
        "reported_at",
        raw_date.cast("string").alias("raw_claim_date"),
    )
