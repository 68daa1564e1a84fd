"""Test planned books and rule-generated claims against values derived from the assumptions."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pytest import approx

from coverbook.assumptions import (
    TERM_RULE,
    VALUATION_DATE,
    ClaimRule,
    Cohort,
    Product,
    SalesPlan,
)
from coverbook.distributed.scratch import materialize
from coverbook.jobs.reports import publish_reports
from coverbook.operators.claim_rules import rule_claims, rule_scenario
from coverbook.operators.preparation import (
    assign_bands,
    plan_book,
    spread_over_days,
    with_term,
)
from coverbook.operators.profitability import loss_ratio
from tests.helpers import make_df, collect_sorted


def make_vehicles_df(spark, count):
    return spark.range(1, count + 1).selectExpr("id AS customer_id", "id AS vehicle_id")


def make_sequence_df(spark, count):
    return spark.range(1, count + 1).toDF("seq")


@pytest.fixture(scope="module")
def million(spark):
    return materialize(plan_book(make_vehicles_df(spark, 1_000_000)))


def test_million_policy_book_matches_sales_plan(million):
    tenure_counts = collect_sorted(million.groupBy("tenure_years").count())
    assert tenure_counts == [(1, 200_000), (2, 300_000), (3, 400_000), (4, 100_000)]
    daily_sales = collect_sorted(million.groupBy("purchase_date").count())
    assert [count for _, count in daily_sales] == [2_739] * 365 + [265]
    assert daily_sales[-1][0] == date(2024, 12, 31)
    assert million.filter(F.col("end_date") <= VALUATION_DATE).count() == 164_340


def test_million_policy_reports_match_expected_metrics(million, output_dir):
    reports = publish_reports(
        million, rule_claims(million), output_dir, 2024, VALUATION_DATE
    )
    metrics = {(report, segment): value for report, segment, value in reports.collect()}
    assert metrics["written_premium", "all"] == 240_000_000
    assert metrics["daily_premium", "all"] == approx(100 / 365)
    assert metrics["earned_premium", "all"] == approx(166_288_083.56, abs=0.01)
    assert [metrics["ratio_by_tenure", tenure] for tenure in "1234"] == approx(
        [100, 50, 100 / 3, 25]
    )
    # These two metrics depend on which policies are sampled.
    assert metrics["portfolio_ratio", "all"] == approx(36.54, rel=0.01)
    assert metrics["liability", "all"] == approx(9.51e9, rel=0.002)


def test_claim_rules_sample_configured_fraction_of_each_cohort(million):
    claims_by_type = rule_claims(million).groupBy("claim_type")
    defects, failures = collect_sorted(
        claims_by_type.agg(F.count("*"), F.count_distinct("claim_date"))
    )
    assert defects[1] == approx(0.3 * 131_472, abs=5 * 166)
    assert failures[1] == approx(0.1 * 100_000, abs=5 * 95)
    assert (defects[2], failures[2]) == (48, 59)


def test_supports_custom_product_sales_plan_and_claim_rule(spark):
    plan = SalesPlan(
        tenure_shares=(0.5, 0.5), first_day=date(2030, 1, 30), selling_days=2
    )
    product = Product(tenures=(2, 5), waiting_days=1, annual_rate=Decimal("9.99"))
    book = plan_book(make_vehicles_df(spark, 2), plan, product)
    assert collect_sorted(book) == [
        (
            1,
            1,
            2,
            date(2030, 1, 30),
            date(2030, 1, 31),
            date(2032, 1, 31),
            Decimal("19.98"),
            1,
        ),
        (
            2,
            2,
            5,
            date(2030, 1, 31),
            date(2030, 2, 1),
            date(2035, 2, 1),
            Decimal("49.95"),
            2,
        ),
    ]
    day = date(2031, 5, 5)
    rule = ClaimRule(7, Cohort(tenures=(5,)), 1, "recall", (day, day), Decimal(250))
    assert collect_sorted(rule_claims(book, [rule])) == [(2, 2, 7, day, 250, 2031, 5)]


def test_rule_scenario_matches_join_with_generated_claims(spark):
    book = plan_book(make_vehicles_df(spark, 5_000))
    expected = loss_ratio(
        book, rule_claims(book.repartition(7)), ["tenure_years"], "book"
    )
    scenario = rule_scenario(book, ["tenure_years"])
    assert collect_sorted(scenario, "tenure_years", "book_ratio") == collect_sorted(
        expected
    )


@pytest.mark.parametrize(
    ("count", "days"), [(1, 1), (364, 364), (365, 365), (1_000, 500)]
)
def test_daily_quota_is_a_positive_integer(spark, count, days):
    sales = spread_over_days(make_sequence_df(spark, count), count)
    assert sales.select("purchase_date").distinct().count() == days


def test_band_boundaries_avoid_floating_point_error(spark):
    banded = assign_bands(
        make_sequence_df(spark, 10), 10, shares=(0.7, 0.1, 0.2), values=(1, 2, 3)
    )
    assert collect_sorted(banded.groupBy("tenure_years").count()) == [
        (1, 7),
        (2, 1),
        (3, 2),
    ]


def test_cover_starting_on_leap_day_ends_on_last_day_of_february(spark):
    sale = make_df(spark, "purchase_date date, tenure_years int", [("2023-03-01", 1)])
    assert tuple(with_term(sale).first())[2:] == (date(2024, 2, 29), date(2025, 2, 28))


def test_invalid_assumptions_raise_value_error(spark):
    with pytest.raises(ValueError, match="adding up to 1"):
        assign_bands(make_sequence_df(spark, 1), 1, shares=(0.5, 0.4), values=(1, 2))
    with pytest.raises(ValueError, match="fraction"):
        replace(TERM_RULE, fraction=1.5)
    with pytest.raises(ValueError, match="window"):
        replace(TERM_RULE, window=TERM_RULE.window[::-1])
    with pytest.raises(ValueError, match="selling_days"):
        SalesPlan(selling_days=0)
