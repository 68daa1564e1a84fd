"""End-to-end jobs and individual steps for generating planned policies and rule-based claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.assumptions import DEFECT_RULE, SALE_YEAR, TERM_RULE, Cohort
from coverbook.distributed.ordering import nulls_last, with_row_number
from coverbook.distributed.scratch import make_scratch_path
from coverbook.functions.numbers import or_zero
from coverbook.jobs import planning
from coverbook.operators import claim_rules, preparation
from coverbook.operators.experience import policy_experience
from coverbook.sources.schemas import POLICY_COLUMNS, POLICY_KEY
from coverbook.sources.tables import read_book, read_table


def planned_book_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build planned policies, rule-based claims and all reports from the vehicle register."""
    return planning.run_planned_book_reports(
        spark, data_dir, make_scratch_path(spark, "plan")
    )


def policy_book_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a planned policy per registered vehicle, with tenure, sale date, cover and premium."""
    return planning.build_policy_book(
        spark, data_dir, make_scratch_path(spark, "policy-book")
    )


def rule_claims_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate claims by applying both claim rules to the booked policies."""
    return planning.build_rule_claims(
        spark, data_dir, make_scratch_path(spark, "rule-claims")
    )


def rule_scenario_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratios, profit and liability per tenure, assuming claims follow the two rules."""
    return claim_rules.rule_scenario(
        read_table(spark, data_dir, "policies"), ["tenure_years"]
    )


def actual_vs_rule_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare booked claims with those predicted by the two rules, by type and month."""
    return claim_rules.actual_versus_expected(*read_book(spark, data_dir))


def policy_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to policies, ordered by purchase date."""
    sales = read_table(spark, data_dir, "policies").select(*POLICY_KEY, "purchase_date")
    return with_row_number(
        sales, [*nulls_last("purchase_date"), "vehicle_id", "customer_id"]
    )


def tenure_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each registered vehicle a tenure using the sales plan's proportions."""
    return preparation.assign_bands(*_numbered_vehicles(spark, data_dir))


def purchase_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each registered vehicle a purchase date using the sales plan's daily quota."""
    return preparation.spread_over_days(*_numbered_vehicles(spark, data_dir))


def policy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's standard cover dates alongside its booked dates."""
    column_renames = {"start_date": "booked_start_date", "end_date": "booked_end_date"}
    policies = read_table(spark, data_dir, "policies").drop("premium")
    return preparation.with_term(policies.withColumnsRenamed(column_renames))


def policy_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's list premium alongside its booked premium."""
    booked_premium = F.col("premium").alias("booked_premium")
    policies = read_table(spark, data_dir, "policies")
    return preparation.with_premium(
        policies.select(*POLICY_KEY, "tenure_years", booked_premium)
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and day from each policy's purchase date."""
    sales = read_table(spark, data_dir, "policies").select(*POLICY_KEY, "purchase_date")
    return preparation.with_calendar(sales, "purchase_date", "purchase")


def policy_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled policy cohorts used by the claim rules and sale-year reports."""
    cohorts = {
        "purchase_days": DEFECT_RULE.cohort,
        "tenure_4": TERM_RULE.cohort,
        f"sale_year_{SALE_YEAR}": Cohort(sale_year=SALE_YEAR),
    }
    return preparation.label_cohorts(read_table(spark, data_dir, "policies"), cohorts)


def cohort_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the defect rule's deterministic 30% cohort sample, with claim totals per policy."""
    policies, claims = read_book(spark, data_dir)
    rule = DEFECT_RULE
    cohort = preparation.select_cohort(policies, DEFECT_RULE.cohort)
    # Sampling depends only on the key, so claims can also be filtered before the shuffle.
    sample_args = POLICY_KEY, rule.fraction, rule.seed, rule.salt
    sampled = policy_experience(
        *(preparation.sample_by_key(df, *sample_args) for df in (cohort, claims))
    )
    return sampled.select(
        *POLICY_COLUMNS, "claim_count", or_zero("claim_cost").alias("claim_cost")
    )


def inception_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the defect rule's claims, each dated on its policy's first day of cover."""
    return claim_rules.apply_rule(read_table(spark, data_dir, "policies"), DEFECT_RULE)


def window_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the term rule's claims, each on a date sampled from the rule's window."""
    return claim_rules.apply_rule(read_table(spark, data_dir, "policies"), TERM_RULE)


def _numbered_vehicles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    vehicles = read_table(spark, data_dir, "vehicles").select(*POLICY_KEY)
    return with_row_number(vehicles, POLICY_KEY), vehicles.count()
