"""Test pre-join filtering and edge-case handling in renewal quotes."""

import math
from unittest import mock

import pytest

from coverbook.assumptions import VALUATION_DATE
from coverbook.distributed import joins, placement
from coverbook.operators import renewals
from tests.helpers import make_df, collect_sorted

# EXPIRED and EXPIRING each have 100 days of exposure; the others have none.
EXPIRED = {"start_date": "2025-01-01", "end_date": "2025-04-11"}
EXPIRING = {"start_date": "2025-11-21", "end_date": "2026-11-21"}
NOT_STARTED = {"start_date": "2026-06-01", "end_date": "2028-06-01"}
EXPIRING_WITHOUT_START = {"end_date": "2026-06-01"}


def make_policy(customer_id, vehicle_id, cover_dates):
    return {"customer_id": customer_id, "vehicle_id": vehicle_id, **cover_dates}


def run_renewal_quotes(spark, policies, claims=(), register=()):
    return renewals.renewal_quotes(
        make_df(spark, "policies", policies),
        make_df(spark, "claims", claims),
        make_df(spark, "vehicle_id bigint, segment string", register),
        VALUATION_DATE,
    )


def factor(expected_claims, actual_over_expected):
    return 1 + math.sqrt(expected_claims / 1_082) * (actual_over_expected - 1)


def test_irrelevant_policies_and_customers_are_filtered_before_joins(spark):
    policies = [
        make_policy(1, 1, EXPIRING),
        make_policy(1, 2, EXPIRED),
        make_policy(1, 3, NOT_STARTED),
        make_policy(2, 4, EXPIRED),
        make_policy(3, 5, {}),
    ]
    with mock.patch.object(
        renewals, "salted_join", wraps=joins.salted_join
    ) as join_spy:
        assert collect_sorted(run_renewal_quotes(spark, policies), "vehicle_id") == [
            (1,)
        ]
    segment_join_args, experience_join_args = (
        call.args for call in join_spy.call_args_list
    )
    assert collect_sorted(segment_join_args[0], "vehicle_id") == [(1,), (2,), (4,)]
    assert collect_sorted(experience_join_args[1], "customer_id") == [(1,)]


def test_hot_key_customer_with_one_expiring_policy_is_rated_on_all_policies(
    spark, monkeypatch
):
    monkeypatch.setattr(placement, "HOT_GROUP_ROWS", 20)
    fleet_policies = [
        make_policy(1, 0, EXPIRING),
        *(make_policy(1, n, EXPIRED) for n in range(1, 50)),
    ]
    other_policies = [make_policy(2, n, EXPIRED) for n in range(50, 100)]
    claims = [(1, n, "2025-02-02", 500) for n in range(1, 21)]
    (quote,) = run_renewal_quotes(
        spark, fleet_policies + other_policies, claims
    ).collect()
    assert quote.base_premium == pytest.approx(365)
    assert quote.experience_factor == pytest.approx(factor(10, 2))


def test_handles_null_keys_duplicate_rows_and_blank_segments(spark):
    """Vans have 500 days of exposure, as the duplicated policy counts twice per register row."""
    policies = [
        *[make_policy(1, 1, EXPIRING)] * 2,
        make_policy(None, 2, EXPIRING),
        make_policy(3, None, EXPIRING),
        make_policy(4, 4, EXPIRING_WITHOUT_START),
        make_policy(5, 5, EXPIRING),
    ]
    day = "2026-01-01"
    claims = [
        (1, 1, day, 250),
        (None, 2, day, 9),
        (3, None, day, 9),
        (4, 4, day, 9),
        (5, 5, day),
    ]
    register = [(1, "van"), (1, "van"), (2, "van"), (None, "van"), (4, ""), (5, None)]
    quotes = run_renewal_quotes(spark, policies, claims, register)
    assert collect_sorted(
        quotes, "customer_id", "segment", "base_premium", "experience_factor"
    ) == [
        *[(1, "van", 730, pytest.approx(factor(3.2, 1.25)))] * 4,
        (3, "unknown", 0, 1),
        (4, "", 0, 1),
        (5, "unknown", 0, 1),
    ]


@pytest.mark.parametrize("policies", [[], [make_policy(1, 1, NOT_STARTED)]])
def test_returns_no_quotes_without_expiring_policies(spark, policies):
    assert run_renewal_quotes(spark, policies, [(1, 1, "2026-01-01", 5)]).count() == 0
