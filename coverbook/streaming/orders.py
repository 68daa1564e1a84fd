"""Compute written premium from the stream of dealer orders."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverbook.assumptions import PRODUCT
from coverbook.functions.cover import list_premium
from coverbook.functions.dates import month_start, parse_iso_date
from coverbook.operators.intake import ORDER_PRECEDENCE, order_rejection_reason
from coverbook.sources.keyed import KeyedTable
from coverbook.sources.outputs import StoredTable
from coverbook.sources.schemas import POLICY_KEY, SCHEMAS
from coverbook.streaming.base import StreamJob


class WrittenPremium(StreamJob):
    """Maintain premium by sale month and tenure, deduplicating orders and applying corrections.

    The highest-precedence order for each policy is stored. Each batch adds its policies' current
    orders to the report and retracts their previous ones, so a resent order has no net effect.
    """

    product = PRODUCT

    @cached_property
    def orders(self) -> KeyedTable:
        return self._keyed_table(
            "orders", SCHEMAS["policy_orders"], POLICY_KEY, ORDER_PRECEDENCE
        )

    @cached_property
    def quarantine(self) -> KeyedTable:
        schema = StructType(list(SCHEMAS["policy_orders"])).add("status", "string")
        return self._keyed_table("quarantine", schema, ["order_id"], ["received_at"])

    @cached_property
    def report(self) -> StoredTable:
        return self._table(
            "report",
            "sale_month date, tenure_years int, policy_count bigint, written_premium decimal(28,2)",
        )

    def stream(self) -> DataFrame:
        return self._arriving("policy_orders").withColumn(
            "status", order_rejection_reason(self.product)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("status").isNull()
        self.quarantine.upsert(batch_df.filter(~is_valid), batch_id)
        valid_orders = batch_df.filter(is_valid).drop("status")
        self.orders.upsert(valid_orders, batch_id)
        self.report.replace(self._report_with(valid_orders, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.report.read()

    def _report_with(self, valid_orders: DataFrame, batch_id: int) -> DataFrame:
        previous_orders = self.orders.look_up(valid_orders, before=batch_id)
        current_orders = self.orders.winners(previous_orders.unionByName(valid_orders))
        premium = list_premium(self.product.annual_rate) * F.col("policy_count")
        return (
            self.report.read(before=batch_id)
            .drop("written_premium")
            .unionByName(_policy_count_deltas(current_orders, 1))
            .unionByName(_policy_count_deltas(previous_orders, -1))
            .groupBy("sale_month", "tenure_years")
            .agg(F.sum("policy_count").alias("policy_count"))
            .filter(F.col("policy_count") > 0)
            .withColumn("written_premium", premium)
        )


def _policy_count_deltas(orders: DataFrame, sign: int) -> DataFrame:
    sale_month = month_start(parse_iso_date("purchase_date")).alias("sale_month")
    return orders.select(sale_month, "tenure_years", F.lit(sign).alias("policy_count"))
