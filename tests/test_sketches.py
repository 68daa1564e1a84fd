"""Test sketch-based approximations against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from coverbook.operators.sketches import (
    claim_size_quantiles,
    claimant_estimates,
    frequent_claimants,
    monthly_claimant_sketches,
)
from coverbook.plans import claims as plans
from coverbook.sources.tables import read_table
from tests.books import awkward_book, empty_book
from tests.helpers import append_input_files, make_df, collect_sorted, run_sql


@pytest.fixture(scope="module", params=["sample", "lopsided", "empty"])
def book_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    book = (
        empty_book()
        if request.param == "empty"
        else awkward_book(2_000, hot_share=1 / 3)
    )
    return append_input_files(tmp_path_factory.mktemp(request.param), **book)


def test_distinct_count_estimates_are_within_five_percent(spark, book_dir):
    claims_by_period = defaultdict(list)
    for claim in run_sql(
        "FROM claims WHERE claim_date IS NOT NULL", book_dir
    ).to_pylist():
        for period in (
            f"{claim['claim_date']:%Y-%m}",
            f"{claim['claim_date']:%Y}",
            "all",
        ):
            claims_by_period[period].append(claim)
    estimates = plans.approx_claimant_counts(spark, book_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(claims_by_period)
    for period, claim_count, *approx_counts in estimates:
        assert claim_count == len(claims_by_period[period])
        for column, estimate in zip(("customer_id", "vehicle_id"), approx_counts):
            exact = len({claim[column] for claim in claims_by_period[period]} - {None})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark, sample_dir):
    claims = read_table(spark, sample_dir, "claims")
    baseline, with_duplicates = (
        collect_sorted(
            claimant_estimates(monthly_claimant_sketches(df)).drop("claim_count")
        )
        for df in (claims, claims.union(claims.filter("claim_type = 1")).repartition(5))
    )
    assert baseline == with_duplicates


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, book_dir):
    amounts_by_group = defaultdict(list)
    policy_claims = run_sql(
        "FROM claims JOIN policies USING (customer_id, vehicle_id)", book_dir
    )
    for row in policy_claims.to_pylist():
        if row["claim_date"] and row["claim_amount"] is not None:
            amounts_by_group[row["tenure_years"], row["claim_date"].year].append(
                row["claim_amount"]
            )
    quantiles = plans.approx_claim_quantiles(spark, book_dir).collect()
    assert len(quantiles) == 3 * len(amounts_by_group)
    for tenure, year, percentile, count, amount in quantiles:
        amounts = sorted(amounts_by_group[tenure, year])
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = 0.001 * count + 1
        assert count == len(amounts)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_frequent_claimants_match_exact_counts_above_support_threshold(spark, book_dir):
    claim_counts = Counter(
        run_sql("SELECT customer_id FROM claims", book_dir)[0].to_pylist()
    )
    total = claim_counts.total()
    expected = [
        (customer, n, total)
        for customer, n in sorted(claim_counts.items())
        if n > 0.002 * total
    ]
    assert collect_sorted(plans.approx_frequent_claimants(spark, book_dir)) == expected


def test_detects_frequent_claimant_distributed_across_all_partitions(spark):
    claims = spark.range(200_000, numPartitions=16)
    claims = claims.selectExpr("if(id % 490 = 0, -1, id) AS customer_id")
    assert collect_sorted(frequent_claimants(claims)) == [(-1, 409, 200_000)]


def test_quantiles_preserve_amounts_beyond_double_precision(spark):
    amounts = [Decimal("0.07"), Decimal("1234567890123456.78")]
    claims = make_df(
        spark, "claims", [(1, 1, "2025-01-01", amount) for amount in amounts]
    )
    quantiles = claim_size_quantiles(
        make_df(spark, "policies", [(1, 1)]), claims, [50, 99]
    )
    assert collect_sorted(quantiles) == [
        (None, 2025, 50, 2, amounts[0]),
        (None, 2025, 99, 2, amounts[1]),
    ]
