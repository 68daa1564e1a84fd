"""Test physical plan properties that affect performance on a large cluster."""

import re
from unittest import mock

import pytest

from coverbook.assumptions import VALUATION_DATE
from coverbook.distributed import joins
from coverbook.distributed.concurrency import run_concurrently
from coverbook.operators.policy_months import policy_months
from coverbook.operators.profitability import loss_ratio
from coverbook.operators.quality import overlapping_cover
from coverbook.plans import claims, liability, planning, premium, profitability
from coverbook.plans.catalog import named_queries
from coverbook.sources.schemas import POLICY_KEY
from coverbook.sources.tables import read_book, read_tables
from tests.helpers import get_physical_plan

SLOW_OPERATORS = r"EvalPython|InPandas|CartesianProduct|BroadcastNestedLoopJoin"


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_scanned_columns(plan):
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(re.findall(r"(\w+):", scan) for scan in scans)


def test_reports_avoid_python_udfs_and_cross_joins(large, sample_dir):
    report_modules = {
        module.__name__ for module in (claims, liability, premium, profitability)
    }
    queries = [
        query
        for query in named_queries().values()
        if query.__module__ in report_modules
    ]
    plans = run_concurrently(
        large, lambda query: get_physical_plan(query(large, sample_dir)), queries
    )
    assert [
        q.__name__ for q, plan in zip(queries, plans) if re.search(SLOW_OPERATORS, plan)
    ] == []


def test_loss_ratio_prunes_columns_and_pushes_down_sale_year_filter(large, sample_dir):
    plan = get_physical_plan(profitability.loss_ratio_by_sale_month(large, sample_dir))
    assert get_scanned_columns(plan) == [
        ["customer_id", "vehicle_id", "claim_amount"],
        ["customer_id", "vehicle_id", "purchase_date", "premium"],
    ]
    assert "GreaterThanOrEqual(purchase_date,2024-01-01)" in plan
    assert "Join type: Inner" in plan


@pytest.mark.parametrize(
    "query",
    [
        profitability.loss_ratio_by_tenure,
        profitability.book_profit_by_tenure,
        profitability.loss_ratio_cube,
        profitability.basis_reconciliation,
        liability.potential_liability,
        liability.liability_by_month_end,
    ],
)
def test_claims_are_preaggregated_and_shuffled_once(large, sample_dir, query):
    plan = get_physical_plan(query(large, sample_dir))
    assert len(get_scanned_columns(plan)) == 2
    assert len(re.findall(r"hashpartitioning\(customer_id", plan)) == 2
    assert len(re.findall(r"HashAggregate\n.*\nKeys \[2\]: \[customer_id", plan)) == 2
    assert "BroadcastExchange" not in plan


@pytest.mark.parametrize(
    "query",
    [premium.earned_premium, premium.premium_runoff, planning.rule_scenario_report],
)
def test_query_uses_single_scan_and_no_join(large, sample_dir, query):
    plan = get_physical_plan(query(large, sample_dir))
    assert len(get_scanned_columns(plan)) == 1
    assert "Join" not in plan


def test_bucketed_policies_are_not_shuffled(large, sample_dir, output_dir):
    policies, claims_df = read_book(large, sample_dir)
    num_buckets = int(large.conf.get("spark.sql.shuffle.partitions"))
    policies.write.bucketBy(num_buckets, *POLICY_KEY).saveAsTable(
        "bucketed_policies", path=output_dir
    )
    plan = get_physical_plan(
        loss_ratio(large.table("bucketed_policies"), claims_df, [], "book")
    )
    assert not re.search(r"premium#.*\nArguments: hashpartitioning", plan)


def test_policy_months_are_not_sorted_or_aggregated_after_explode(large, sample_dir):
    tables = read_tables(large, sample_dir, "policies", "policy_changes", "claims")
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_physical_plan(policy_months(*tables, VALUATION_DATE)),
        re.M,
    )
    assert set(operators[operators.index("Generate") :]) == {
        "Generate",
        "Project",
        "AdaptiveSparkPlan",
    }


def test_row_numbering_does_not_shuffle_policies_to_single_partition(large, sample_dir):
    plan = get_physical_plan(planning.policy_sequence(large, sample_dir))
    assert not re.search(r"customer_id.*\nArguments: SinglePartition", plan)


def test_hottest_key_does_not_inflate_salt_counts_of_other_keys(spark):
    """One vehicle has 200,000 policies with the same start date, and 40 others have 2,000 each."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    policies = session.range(280_000).selectExpr(
        "id AS customer_id",
        "if(id < 80000, id % 40, -1) AS vehicle_id",
        "DATE'2025-01-01' AS start_date",
        "DATE'2026-01-01' AS end_date",
    )
    with mock.patch.object(
        joins, "literal_table", wraps=joins.literal_table
    ) as literal_table_spy:
        overlapping_cover(policies)
    *other_salt_counts, max_salt_count = sorted(
        count for _, count in literal_table_spy.call_args.args[-1]
    )
    assert (
        max_salt_count > 700
        and len(other_salt_counts) == 40
        and max(other_salt_counts) <= 14
    )
