"""Tests for customer aggregation and ranking, including fleet customers and edge cases."""

import re
from decimal import Decimal
from unittest import mock

import pytest

from coverbook.distributed import placement
from coverbook.operators import customers
from tests.books import SAMPLE_CLAIMS, SAMPLE_POLICIES
from tests.helpers import make_df, get_physical_plan, collect_sorted

MAX_AMOUNT = Decimal("9999999999999999.99")


def make_policy(customer_id, vehicle_id, premium):
    return {"customer_id": customer_id, "vehicle_id": vehicle_id, "premium": premium}


def run_claim_concentration(spark, policies, claims):
    input_dfs = make_df(spark, "policies", policies), make_df(spark, "claims", claims)
    return customers.claim_concentration(*input_dfs)


def test_customer_aggregation_does_not_shuffle_after_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    with mock.patch.object(
        customers, "materialize", wraps=customers.materialize
    ) as materialize_spy:
        run_claim_concentration(session, SAMPLE_POLICIES, SAMPLE_CLAIMS)
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_physical_plan(materialize_spy.call_args_list[0].args[0]),
        re.M,
    )
    after_join = operators[operators.index("SortMergeJoin") :]
    assert "HashAggregate" in after_join and "Exchange" not in after_join


@pytest.mark.parametrize("hot_group_rows", [20, 1_000_000])
def test_ranks_fleets_null_keys_and_duplicates_with_and_without_skew_handling(
    spark, monkeypatch, hot_group_rows
):
    monkeypatch.setattr(placement, "HOT_GROUP_ROWS", hot_group_rows)
    policies = [
        *(make_policy(1, vehicle_id, MAX_AMOUNT) for vehicle_id in range(40)),
        *(make_policy(None, vehicle_id, 1) for vehicle_id in range(30)),
        *[make_policy(2, 2, 10)] * 2,
        make_policy(3, None, None),
        make_policy(4, 4, 5),
    ]
    claims = [
        *((1, vehicle_id, None, 2) for vehicle_id in range(50)),
        *[(1, 0, None, 1)] * 25,
        *((9, vehicle_id, None, 7) for vehicle_id in range(30)),
        (None, 1, None, 7),
        (2, 2, None, 10),
        (3, None, None, 7),
        (4, 4, None, -25),
        (4, 4, None, None),
    ]
    assert collect_sorted(run_claim_concentration(spark, policies, claims)) == [
        (None, 30, 0, 30, 0, 30, 3, 1.25),
        (1, 40, 65, 40 * MAX_AMOUNT, 105, 40 * MAX_AMOUNT - 105, 1, 1.05),
        (2, 2, 2, 20, 20, 0, 2, 1.25),
        (3, 1, 0, 0, 0, 0, 4, 1.25),
        (4, 1, 2, 5, -25, 30, 5, 1),
    ]


def test_handles_empty_policies_or_claims(spark):
    assert collect_sorted(run_claim_concentration(spark, [], SAMPLE_CLAIMS)) == []
    assert collect_sorted(
        run_claim_concentration(spark, [make_policy(1, 1, 5)], [])
    ) == [(1, 1, 0, 5, 0, 5, 1, None)]
