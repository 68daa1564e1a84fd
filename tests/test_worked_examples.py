"""Operator tests on small, hand-checkable portfolios, with default and custom assumptions."""

import random
from bisect import bisect_left
from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from coverbook.operators import (
    claim_cost,
    liability,
    premium,
    pricing,
    profitability,
    reserving,
)
from coverbook.operators.quality import quality_checks
from tests.books import SAMPLE_CLAIMS, SAMPLE_POLICIES
from tests.helpers import make_df, collect_sorted

AS_OF = date(2026, 2, 28)
TENURE = ["tenure_years"]


@pytest.fixture(scope="module")
def policies(spark):
    return make_df(spark, "policies", SAMPLE_POLICIES)


@pytest.fixture(scope="module")
def claims(spark):
    return make_df(spark, "claims", SAMPLE_CLAIMS)


@pytest.mark.parametrize(
    ("by", "basis", "sale_year", "expected"),
    [
        ("tenure_years", "claimant", None, {1: 100, 3: 100 / 3, 4: 25}),
        ("tenure_years", "book", None, {1: 50, 2: 0, 3: 50 / 3, 4: 50}),
        ("purchase_month", "claimant", None, {7: 50, 12: 25}),
        ("purchase_month", "claimant", 2024, {7: 100 / 3, 12: 25}),
        ("purchase_month", "book", 2024, {1: 0, 2: 0, 7: 100 / 3, 12: 200 / 7}),
        ("purchase_year", "book", 2025, {2025: 100}),
    ],
)
def test_loss_ratios(policies, claims, by, basis, sale_year, expected):
    ratios = dict(
        profitability.loss_ratio(policies, claims, [by], basis, sale_year).collect()
    )
    assert ratios == approx(expected)


def test_loss_ratio_rejects_unknown_basis(policies, claims):
    with pytest.raises(ValueError, match="basis"):
        profitability.loss_ratio(policies, claims, [], "gross")


@pytest.mark.parametrize(
    ("basis", "expected"),
    [
        ("claimant", [(1, -9_900), (3, -9_700), (4, -19_200)]),
        ("book", [(1, -9_800), (2, 200), (3, -9_400), (4, -19_600)]),
    ],
)
def test_profit(policies, claims, basis, expected):
    profit_df = profitability.profit(policies, claims, TENURE, basis)
    assert collect_sorted(profit_df, "tenure_years", "profit") == expected


def test_best_segment_breaks_ties_by_lowest_non_null_key(spark, claims):
    sales = [(20, 20, 3, 100), (21, 21, 2, 100), (22, 22, None, 900)]
    tied_policies_df = make_df(
        spark, "policies", [(*sale[:3], None, None, None, sale[3]) for sale in sales]
    )
    assert collect_sorted(
        profitability.best_segment(tied_policies_df, claims, TENURE, "book")
    ) == [(2, 100, 0, 100)]


def test_single_period_and_compound_claim_growth(policies, claims):
    stressed_df = profitability.stress_test_portfolio(policies, claims, "claimant")
    assert collect_sorted(stressed_df) == [(40_000, 1_200, 42_000, 35)]
    projected_df = profitability.project_claim_growth(
        policies, claims, "book", Decimal("0.1"), years=2
    )
    assert collect_sorted(projected_df)[-1] == approx(
        (2, 48_400, 48_400 / 1_400, -47_000)
    )


def test_exact_break_even_is_not_a_loss(spark):
    policies_df = make_df(spark, "policies", [(1, 1, 1, None, None, None, "110.25")])
    rates_df = pricing.break_even_rates(
        policies_df, make_df(spark, "claims", [(1, 1, None, 100)]), years=3
    )
    assert collect_sorted(rates_df, "year_index", "loses_money") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_liability_with_and_without_expiry(policies, claims):
    assert collect_sorted(
        liability.filter_unclaimed_policies(policies, claims), "vehicle_id"
    ) == [(1,), (2,), (5,)]
    assert collect_sorted(liability.liability(policies, claims)) == [(3, 30_000)]
    assert collect_sorted(
        liability.liability(policies, claims, Decimal("7.50"), AS_OF)
    ) == [(2, 15)]


def test_pooled_earnings_accrue_from_purchase_date(policies):
    earnings = premium.pooled_earnings(policies, AS_OF).first()
    assert (earnings.total_premium, earnings.total_days_elapsed) == (1_400, 3_221)
    assert earnings.earned_premium == approx(882.47, abs=0.005)
    assert earnings.monthly_premium == approx(8.219178)


def test_pro_rata_earnings_and_runoff(policies):
    earned, unearned = premium.pro_rata_earnings(policies, AS_OF).first()
    assert (earned, unearned) == (Decimal("303.54"), Decimal("1096.46"))
    monthly_runoff = collect_sorted(premium.runoff(policies, AS_OF))
    assert monthly_runoff[0] == (1, date(2026, 3, 1), Decimal("23.83"))
    assert monthly_runoff[-1] == (46, date(2029, 12, 1), Decimal("24.11"))
    assert sum(row[2] for row in monthly_runoff) == unearned


def test_mid_month_rollforward_ends_at_last_complete_month(policies):
    month_end, *_, closing_balance = collect_sorted(
        premium.unearned_rollforward(policies, date(2026, 3, 15))
    )[-1]
    assert (month_end, closing_balance) == (AS_OF, Decimal("1096.46"))


def test_deductible_is_smallest_whole_cent_amount_meeting_target(spark):
    policies_df = make_df(spark, "policies", [(1, 1, 1, None, None, None, 100)])
    claims_df = make_df(
        spark, "claims", [(1, 1, None, amount) for amount in (60, 60, 60, 10, -500)]
    )
    deductibles_df = pricing.target_deductibles(
        policies_df, claims_df, TENURE, [0, 100, 160, 190]
    )
    assert collect_sorted(
        deductibles_df, "target_pct", "deductible", "net_claim_cost"
    ) == [
        (0, 60, 0),
        (100, Decimal("26.67"), Decimal("99.99")),
        (160, Decimal("7.50"), 160),
        (190, 0, 190),
    ]


def test_deductible_with_distinct_amounts_in_one_bucket(spark):
    policies_df = make_df(spark, "policies", [(1, 1, 1, None, None, None, 100)])
    claims_df = make_df(
        spark, "claims", [(1, 1, None, amount) for amount in (100_000, 100_200)]
    )
    rows = collect_sorted(
        pricing.target_deductibles(policies_df, claims_df, TENURE),
        "target_pct",
        "deductible",
    )
    assert rows == [(50, 100_150), (75, 100_125), (100, 100_100)]


def test_deductibles_match_binary_search_over_cents(spark):
    rng = random.Random(8)
    premiums = {group: rng.choice([0, 0, 1, 40, 900, 10**7]) for group in range(60)}
    claim_cents = {
        group: [
            rng.choice([500, 10**7, 10**7]) + rng.randrange(rng.choice([3, 90_000]))
            for _ in range(rng.randrange(40))
        ]
        for group in premiums
    }
    policies_df = make_df(
        spark, "policies", [(g, g, g, None, None, None, p) for g, p in premiums.items()]
    )
    claims_df = make_df(
        spark,
        "claims",
        [(g, g, None, c / 100) for g in claim_cents for c in claim_cents[g]],
    )
    rows = pricing.target_deductibles(policies_df, claims_df, TENURE).collect()
    assert len(rows) == 3 * len(premiums)

    def compute_net_cost(group, deductible):
        return sum(max(amount - deductible, 0) for amount in claim_cents[group])

    for group, target_pct, _, deductible, net_cost in rows:
        budget = premiums[group] * target_pct
        min_deductible = bisect_left(
            range(2 * 10**7), True, key=lambda d: compute_net_cost(group, d) <= budget
        )
        assert (100 * deductible, 100 * net_cost) == (
            min_deductible,
            compute_net_cost(group, min_deductible),
        )


def test_growth_is_not_rounded(spark):
    policies_df = make_df(spark, "policies", [(1, 1, 1, None, None, None, 1)])
    claims_df = make_df(spark, "claims", [(1, 1, None, 0.01)])
    projected_cost = collect_sorted(
        profitability.project_claim_growth(policies_df, claims_df, "book"), "claim_cost"
    )[-1][0]
    rate = collect_sorted(
        pricing.break_even_rates(policies_df, claims_df), "break_even_rate"
    )[-1][0]
    assert (projected_cost, rate) == approx((0.012762815625,) * 2, abs=1e-17)


def test_percentiles_with_all_amounts_in_one_bucket(spark):
    amounts = [Decimal(1_000_000) + Decimal(cents) / 100 for cents in range(1, 201)]
    claims_df = make_df(spark, "claims", [(1, 1, None, amount) for amount in amounts])
    assert collect_sorted(
        claim_cost.amount_percentiles(claims_df, ["claim_type"], [1, 25, 98])
    ) == [
        (
            None,
            200,
            amounts[1],
            amounts[49],
            amounts[195],
            amounts[199],
            sum(amounts[196:]),
        )
    ]


def test_chain_ladder_applies_historical_development_factors_to_recent_months(spark):
    reports = [
        ("2025-12-05", 100, "2025-12-06"),
        ("2025-12-05", 50, "2026-01-06"),
        ("2025-12-05", 15, "2026-02-06"),
        ("2026-02-05", 200, "2026-02-06"),
        ("2026-02-05", 999, "2026-03-01"),
    ]
    claims_df = make_df(
        spark,
        "claims",
        [
            (1, 1, claim_date, amount, 1, reported_at)
            for claim_date, amount, reported_at in reports
        ],
    )
    december, february = collect_sorted(reserving.chain_ladder(claims_df, AS_OF))
    assert december == (date(2025, 12, 1), 165, 1, 165, 0)
    assert february[2:] == approx((1.5 * 1.1, 330, 130))


def test_sentinel_tenure_fails_quality_check_without_raising(spark, claims):
    policies_df = make_df(
        spark, "policies", [(1, 1, 2**31 - 1, *SAMPLE_POLICIES[0][3:])]
    )
    assert ("policy_bad_tenure", 1, 1) in collect_sorted(
        quality_checks(policies_df, claims)
    )
