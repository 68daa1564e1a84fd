"""Tests for column expressions, validated against plain Python."""

import hashlib
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coverbook.functions.cover import earned_cents
from coverbook.functions.dates import last_complete_month, last_day_of, parse_iso_date
from coverbook.functions.draws import hash_draw, is_sampled, poisson_count, uniform
from coverbook.functions.money import sum_cents_as_rupees
from coverbook.functions.numbers import ratio, span
from tests.books import INVALID_DATE_STRINGS
from tests.helpers import make_df, collect_sorted

MAX_CENTS = 10**18 - 1


def test_parses_only_valid_iso_dates(spark):
    valid_dates = {"2024-02-29": date(2024, 2, 29), "  1999-12-31 ": date(1999, 12, 31)}
    df = make_df(
        spark,
        "text string",
        [(text,) for text in (*valid_dates, *INVALID_DATE_STRINGS)],
    )
    parsed = dict(df.select("text", parse_iso_date("text")).collect())
    assert parsed == valid_dates | dict.fromkeys(INVALID_DATE_STRINGS)


@pytest.mark.parametrize(
    ("as_of", "month_end"),
    [(date(2026, 2, 28), date(2026, 2, 28)), (date(2024, 2, 28), date(2024, 1, 31))],
)
def test_month_is_complete_on_its_last_day(spark, as_of, month_end):
    assert (
        spark.range(1).select(last_day_of(last_complete_month(as_of))).first()[0]
        == month_end
    )


def test_hash_draw_is_reproducible_outside_spark(spark):
    keys = make_df(spark, "a bigint, b bigint", [(7, 19), (-1, 2**62)])
    for a, b, actual in keys.select("*", hash_draw(["a", "b"], 42, "anchor")).collect():
        assert actual == int(
            hashlib.md5(f"42|anchor|{a}|{b}".encode()).hexdigest()[:8], 16
        )


def test_larger_sample_is_superset_of_smaller_sample(spark):
    empty, small, large, full = (
        is_sampled(["id"], fraction, 1, "s") for fraction in (0, 0.1, 0.3, 1)
    )
    counts = spark.range(20_000).agg(
        *map(F.count_if, (empty, small, large, full, small & ~large))
    )
    assert tuple(counts.first()) == pytest.approx(
        (0, 2_000, 6_000, 20_000, 0), rel=0.08
    )


def test_poisson_counts_have_mean_and_variance_one(spark):
    counts = spark.range(100_000).select(poisson_count(uniform("id")).alias("n"))
    assert tuple(counts.agg(F.avg("n"), F.var_pop("n")).first()) == pytest.approx(
        (1, 1), abs=0.02
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-MAX_CENTS, MAX_CENTS),
            st.integers(-1, 60),
            st.integers(-9, 25_000),
        ),
        min_size=20,
    )
)
def test_earned_cents_truncates_toward_zero_without_overflow(spark, cases):
    as_of = date(2026, 2, 28)
    rows = [
        (cents, tenure, as_of - timedelta(age), age) for cents, tenure, age in cases
    ]
    policies = make_df(
        spark, "cents bigint, tenure_years int, start_date date, age int", rows
    )
    for row in policies.withColumn(
        "earned", earned_cents(F.col("cents"), F.lit(as_of))
    ).collect():
        term_days = 365 * row.tenure_years
        abs_earned = (
            abs(row.cents) * min(max(row.age, 0), term_days) // term_days
            if term_days > 0
            else 0
        )
        assert row.earned == (abs_earned if row.cents >= 0 else -abs_earned)


def test_sum_cents_supports_totals_beyond_bigint_range(spark):
    cents = [MAX_CENTS] * 50 + [-1, None]
    total_df = make_df(spark, "cents bigint", [(c,) for c in cents]).agg(
        sum_cents_as_rupees("cents")
    )
    assert total_df.first()[0] == Decimal(50 * MAX_CENTS - 1) / 100


def test_ratio_and_span_return_null_when_undefined(spark):
    pairs = make_df(spark, "a int, b int", [(1, 2), (1, 0), (None, 1)])
    assert collect_sorted(
        pairs, "a", "b", ratio("a", "b"), span(F.col("a"), F.col("b"))
    ) == [
        (None, 1, None, None),
        (1, 0, None, None),
        (1, 2, 0.5, [1, 2]),
    ]
