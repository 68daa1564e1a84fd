"""Claim concentration by customer and by group of linked customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.distributed.components import find_component_roots
from coverbook.distributed.joins import salted_join
from coverbook.distributed.ordering import RunningSum, with_ordered_values
from coverbook.distributed.placement import PARTITION, JoinPartitioner
from coverbook.distributed.scratch import materialize
from coverbook.functions.money import TOTAL_TYPE, total
from coverbook.functions.numbers import or_zero, ratio
from coverbook.operators.experience import book_totals, policy_experience
from coverbook.sources.schemas import POLICY_KEY


def customer_totals(
    policies: DataFrame, claims: DataFrame, partitioner: JoinPartitioner | None = None
) -> DataFrame:
    """Aggregate policy count, claim count, premium and claim cost per customer.

    A ``partitioner`` keyed by customer avoids the shuffle after the join, but leaves one partial
    aggregate per partition for each salted customer.
    """
    by = partitioner.group_key if partitioner else ["customer_id"]
    experience = policy_experience(policies, claims, partitioner)
    return experience.groupBy(*by).agg(*book_totals()).drop(PARTITION)


def claim_concentration(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Rank all customers by claim cost, with their profit and cumulative share of total cost."""
    partitioner = JoinPartitioner(policies, claims, POLICY_KEY, ["customer_id"])
    partial_totals = materialize(customer_totals(policies, claims, partitioner))
    customers = _merge_salted_totals(partial_totals, partitioner.is_spread)
    cost = F.col("total_claim_cost")
    customer_count, total_cost = customers.agg(F.count("*"), total(cost)).first()
    ranked = with_ordered_values(
        customers,
        {"cost_rank": RunningSum(F.lit(1)), "cost_so_far": RunningSum(cost)},
        order_by=[-cost, "customer_id"],
        row_count=customer_count,
    )
    return ranked.select(
        *customers.columns,
        (F.col("total_premium") - cost).cast(TOTAL_TYPE).alias("profit"),
        "cost_rank",
        ratio("cost_so_far", F.lit(total_cost)).alias("cumulative_share"),
    )


def linked_groups(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Assign each customer to a connected component by shared vehicles and add its totals.

    Each owner of a vehicle gets an edge only to the owner with the lowest ID. This gives the same
    components as connecting every pair of owners, with one edge per policy.
    """
    owners = policies.select(*POLICY_KEY)
    shared_vehicles = (
        owners.groupBy("vehicle_id")
        .agg(F.min("customer_id").alias("lowest_owner"), F.count("*").alias("owners"))
        .filter(F.col("owners") > 1)
    )
    edges = salted_join(owners, shared_vehicles, ["vehicle_id"])
    roots = find_component_roots(edges, "customer_id", "lowest_owner")
    members = materialize(
        customer_totals(policies, claims)
        .join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("root", "customer_id").alias("group_id"),
            "total_premium",
            "total_claim_cost",
        )
    )
    group_totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        total("total_premium").alias("group_premium"),
        total("total_claim_cost").alias("group_claim_cost"),
    )
    joined = salted_join(
        members.select("customer_id", "group_id"), group_totals, ["group_id"]
    )
    return joined.select("customer_id", *group_totals.columns)


def _merge_salted_totals(totals: DataFrame, is_salted: Column) -> DataFrame:
    """Merge the partial aggregates of salted customers without shuffling the other rows."""
    merged = (
        totals.filter(is_salted)
        .groupBy("customer_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("policy_count", "claim_count")),
            *(
                or_zero(total(name)).alias(name)
                for name in ("total_premium", "total_claim_cost")
            ),
        )
    )
    return totals.filter(~is_salted).unionByName(materialize(merged))
