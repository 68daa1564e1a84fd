"""Test the named queries on small datasets against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal
from math import sqrt

import pytest

from coverbook.distributed.concurrency import run_concurrently
from coverbook.plans.catalog import named_queries
from tests.books import empty_book
from tests.helpers import append_input_files, collect_sorted


def make_policy(key, tenure=1, sold=None, start=None, end=None, premium=100):
    return (
        *(key if isinstance(key, tuple) else (key, key)),
        tenure,
        sold,
        start,
        end,
        premium,
    )


def claim(key, day=None, amount=10, kind=1, reported="2026-01-01 00:00"):
    return (
        *(key if isinstance(key, tuple) else (key, key)),
        day,
        amount,
        kind,
        reported,
    )


LEAP_DAY_POLICY = make_policy(1, 2, "2024-02-29", "2025-02-28", "2027-02-28", 200)
FUTURE_POLICY = make_policy(2, 4, "2026-03-07", "2027-03-07", "2031-03-07", -5)
NULL_TERMS_POLICY = make_policy(3, None, premium=None)
YEAR_END_POLICY = make_policy(4, 4, "2024-12-28", premium=None)
LEDGER_BOOK = {
    "policies": [LEAP_DAY_POLICY, FUTURE_POLICY, NULL_TERMS_POLICY, YEAR_END_POLICY],
    "claims": [
        *[claim(1, "2025-12-31")] * 2,
        claim(3, None, None, None),
        claim(4, "2020-01-01", -3, 2),
        claim((1, 2)),
        claim((1, None)),
    ],
}
NOON = "2025-05-05 12:00:00"
EVENING = "2025-05-05 18:00:00"
POLICY_CHANGES = [
    *[(7, 1, 1, NOON, False, 3, None, None, None, 300)] * 2,
    (8, 1, 1, NOON, False, None),
    (5, 1, 1, EVENING, True),
    (9, 6, 6, NOON, False, 1, None, None, None, 50),
]
NULL_TERMS = (None,) * 5
BLANK_CELL = (None, None, None, 1, 1, 0, 0, None)
LEAP_TOTALS = (1, 2, 200, 20, 0.1)

# Query name -> (input tables, expected rows in ascending order with nulls first).
CASES = {
    "claim_policy_detail": (
        LEDGER_BOOK,
        [*[(1, 1, 2, 2, 10, 200)] * 2, (4, 4, 4, 12, -3, None)],
    ),
    "policy_ledger": (
        LEDGER_BOOK,
        [
            (*LEAP_DAY_POLICY, 29, 2, 730, 730),
            (*FUTURE_POLICY, 7, 3, 1_460, -7),
            (*NULL_TERMS_POLICY, None, None, None, None),
            (*YEAR_END_POLICY, 28, 12, 1_460, 3 + 365 + 59),
        ],
    ),
    "claim_ledger": (
        LEDGER_BOOK,
        [
            *[(*LEAP_DAY_POLICY, 29, 10, "2025-12-31", 1, 2025, 12)] * 2,
            (*NULL_TERMS_POLICY, None, None, None, None, None, None),
            (*YEAR_END_POLICY, 28, -3, "2020-01-01", 2, 2020, 1),
        ],
    ),
    "policy_cohorts": (
        LEDGER_BOOK,
        [
            ("purchase_days", *FUTURE_POLICY),
            ("purchase_days", *YEAR_END_POLICY),
            ("sale_year_2024", *LEAP_DAY_POLICY),
            ("sale_year_2024", *YEAR_END_POLICY),
            ("tenure_4", *FUTURE_POLICY),
            ("tenure_4", *YEAR_END_POLICY),
        ],
    ),
    "basis_reconciliation": (LEDGER_BOOK, [(195, -5, 200, 400, 37, 2, 20, 17)]),
    "customer_claim_concentration": (
        LEDGER_BOOK,
        [
            (1, 1, 2, 200, 20, 180, 1, 20 / 17),
            (2, 1, 0, -5, 0, -5, 2, 20 / 17),
            (3, 1, 1, 0, 0, 0, 3, 20 / 17),
            (4, 1, 1, 0, -3, 3, 4, 1),
        ],
    ),
    "policy_history": (
        {
            "policies": [LEAP_DAY_POLICY, NULL_TERMS_POLICY],
            "policy_changes": POLICY_CHANGES,
        },
        [
            (1, 1, 0, None, None, NOON, False, *LEAP_DAY_POLICY[2:]),
            (1, 1, 1, 7, NOON, NOON, False, 3, None, None, None, 300),
            (1, 1, 2, 8, NOON, EVENING, False, *NULL_TERMS),
            (1, 1, 3, 5, EVENING, None, True, *NULL_TERMS),
            (3, 3, 0, None, None, None, False, *NULL_TERMS),
            (6, 6, 1, 9, NOON, None, False, 1, None, None, None, 50),
        ],
    ),
    "claims_with_terms_as_of": (
        {
            "policies": [LEAP_DAY_POLICY],
            "policy_changes": POLICY_CHANGES,
            "claims": [
                *(claim(key, reported="2025-05-05 11:59:59") for key in (1, 6)),
                *(claim(key, reported=NOON) for key in (1, 1, 6, (1, None))),
                claim(1, reported=EVENING),
            ],
        },
        [
            (1, None, None, 10, NOON, "unknown", None, None, None),
            (1, 1, None, 10, "2025-05-05 11:59:59", "booked", None, 2, 200),
            *[(1, 1, None, 10, NOON, "changed", 8, None, None)] * 2,
            (1, 1, None, 10, EVENING, "cancelled", 5, None, None),
            (6, 6, None, 10, "2025-05-05 11:59:59", "unknown", None, None, None),
            (6, 6, None, 10, NOON, "changed", 9, 1, 50),
        ],
    ),
    "repeat_claim_history": (
        {
            "policies": [LEAP_DAY_POLICY, NULL_TERMS_POLICY],
            "claims": [
                *(claim(1, "2024-02-28", amount) for amount in (None, 100, 100)),
                claim(1, "2024-03-01", 0.01),
                claim(1, None),
                *(claim(key, "2024-03-01") for key in (3, 9)),
            ],
        },
        [
            (1, 1, 1, "2024-02-28", 100, None, 100, False),
            (1, 1, 2, "2024-02-28", 100, 0, 200, False),
            (1, 1, 3, "2024-02-28", None, 0, 200, False),
            (1, 1, 4, "2024-03-01", 0.01, 2, 200.01, True),
            (3, 3, 1, "2024-03-01", 10, None, 10, None),
        ],
    ),
    "overlapping_cover": (
        {
            "policies": [
                make_policy((3, 7), start="2025-01-01", end="2025-01-11"),
                make_policy((2, 7), start="2025-01-01", end="2025-01-20"),
                make_policy((1, 7), start="2025-01-10", end="2025-01-15"),
                make_policy((4, 7), start="2025-01-20", end="2025-02-01"),
                make_policy((5, 7), start="2025-01-05", end="2025-01-05"),
                make_policy((6, 7), start="2025-01-05"),
                make_policy((1, 8), start="2025-01-01", end="2025-01-11"),
            ]
        },
        [
            (7, 1, 2, "2025-01-10", "2025-01-15", 5),
            (7, 1, 3, "2025-01-10", "2025-01-11", 1),
            (7, 2, 3, "2025-01-01", "2025-01-11", 10),
        ],
    ),
    "suspected_duplicate_claims": (
        {
            "claims": [
                *(claim(1, f"2025-01-{day}") for day in ("01", "08", "08", "16")),
                *(claim(1, "2025-01-02", 11, kind) for kind in (1, 2, None)),
                *[
                    claim(2, "2025-01-01", 0),
                    claim((2, None), "2025-01-01"),
                    claim(2, None),
                ]
                * 2,
            ]
        },
        [
            (1, 1, 10, "2025-01-08", 2, "2025-01-01", 20),
            (1, 1, 11, "2025-01-02", 3, None, 22),
        ],
    ),
    "claims_outside_cover": (
        {
            "policies": [LEAP_DAY_POLICY, NULL_TERMS_POLICY],
            "claims": [
                *(
                    claim(1, f"{year}-02-{day}")
                    for year in (2025, 2027)
                    for day in (27, 28)
                ),
                *[claim(3, "2025-06-01")] * 2,
                claim(1, None),
                claim((1, None), None),
            ],
        },
        [
            (1, None, None, 10, 1, "no_policy", None),
            (1, 1, None, 10, 1, "missing_date", None),
            (1, 1, "2025-02-27", 10, 1, "before_start", 1),
            (1, 1, "2027-02-28", 10, 1, "after_end", 1),
            *[(3, 3, "2025-06-01", 10, 1, "missing_date", None)] * 2,
        ],
    ),
    "policies_in_force_daily": (
        {
            "policies": [
                make_policy(1, start="2028-02-28", end="2028-03-01"),
                make_policy(2, start="2028-02-29", end="2028-03-02", premium=None),
                make_policy(3, start="2028-03-04", end="2028-03-05", premium=7),
                make_policy(4, None, start="2028-02-28", end="2028-02-29"),
                make_policy(5, start="2028-02-29", end="2028-02-28"),
                make_policy(6, start="2028-02-28"),
            ]
        },
        [
            ("2028-02-28", None, 1, 100, 1),
            ("2028-02-28", 1, 1, 100, 1),
            ("2028-02-29", 1, 2, 100, 1),
            ("2028-03-01", 1, 1, 0, 0),
            ("2028-03-04", 1, 1, 7, 1),
        ],
    ),
    "time_to_first_claim": (
        {
            "policies": [
                *(
                    make_policy(key, start="2026-02-01", end="2027-02-01")
                    for key in (1, 2, 3)
                ),
                make_policy(4, start="2026-02-01", end="2026-02-11"),
                make_policy(5, start="2026-02-18", end="2027-02-01"),
                make_policy(6, start="2026-03-01", end="2027-02-01"),
            ],
            "claims": [
                *(
                    claim(1, day, None)
                    for day in ("2026-02-01", "2026-02-01", "2026-02-05")
                ),
                *(claim(2, day) for day in ("2026-01-31", "2026-02-11")),
                claim(3, "2026-03-01"),
                claim(4, "2026-02-11"),
            ],
        },
        [(1, 0, 5, 1, 4 / 5), (1, 10, 3, 1, 4 / 5 * 2 / 3)],
    ),
    "defect_batch_alerts": (
        {
            "vehicles": [
                *(
                    (n, n, 1, "2022-01-31" if n < 10 else "2022-02-01")
                    for n in range(15)
                ),
                (15, 15, 2, "2022-01-01"),
                (16, 16, None, "2022-01-01"),
            ],
            "policies": [
                *(
                    make_policy(n, start="2026-03-01" if n == 14 else "2026-02-28")
                    for n in range(17)
                ),
                make_policy((99, 0), start="2020-01-01"),
            ],
            "claims": [
                *(claim((77, n)) for n in (0, 0, 1, 2, 3, 4, 10, 14, 15)),
                claim(5, kind=2),
            ],
        },
        [
            (1, "2022-01-01", 10, 5, 0.5, 0.25, True),
            (1, "2022-02-01", 4, 1, 0.25, 0.5, False),
            (2, "2022-01-01", 1, 1, 1, None, False),
        ],
    ),
    "purchase_day_risk": (
        {
            "policies": [
                *(make_policy(n, 1, f"2024-0{n}-07", "2026-02-28") for n in (1, 2)),
                *(make_policy(n, 1, "2024-01-31", "2025-01-30") for n in (3, 4)),
                make_policy(5, 1, "2024-01-07", "2026-03-01"),
                make_policy(6, 1, None, "2025-01-01"),
            ],
            "claims": [
                claim(1),
                claim(1),
                claim(3, kind=2),
                claim(5),
                claim(6),
                claim((9, 4)),
            ],
        },
        [
            (7, 2, 1, 0.5, 0, 0.5 / sqrt(3 / 16)),
            (31, 2, 0, 0, 0.5, -0.5 / sqrt(3 / 16)),
        ],
    ),
    "cohort_loss_development": (
        {
            "policies": [
                *(make_policy(n, sold="2025-12-31") for n in (1, 2)),
                make_policy(3, sold="2026-02-28", premium=None),
                make_policy(4, sold="2026-03-01"),
            ],
            "claims": [
                claim(1, day)
                for day in ("2020-01-01", "2026-02-28", "2026-02-28", "2026-03-01")
            ],
        },
        [
            ("2025-12-01", 0, 200, 10, 0.05),
            ("2025-12-01", 1, 200, 10, 0.05),
            ("2025-12-01", 2, 200, 30, 0.15),
            ("2026-02-01", 0, 0, 0, None),
        ],
    ),
    "liability_by_month_end": (
        {
            "policies": [
                make_policy(1, sold="2025-11-15", end="2025-11-30"),
                make_policy(2, sold="2025-12-31", end="2026-02-28"),
                *(make_policy(n, sold="2026-01-01", end="2026-03-01") for n in (3, 4)),
                make_policy(5, sold="2026-01-01"),
            ],
            "claims": [
                claim(3, reported="2026-01-31 23:59:59"),
                claim(4, reported="2026-02-01"),
            ],
        },
        [
            ("2025-11-30", 0, 0, 0),
            ("2025-12-31", 1, 1, 10_000),
            ("2026-01-31", 3, 2, 20_000),
            ("2026-02-28", 2, 0, 0),
        ],
    ),
    "top_claims_per_month": (
        {
            "policies": [LEAP_DAY_POLICY],
            "claims": [
                *[claim(1, "2025-01-09")] * 8,
                claim((1, None), "2025-01-09"),
                claim(2, "2025-01-08"),
                claim(3, "2025-01-31", 100),
                *(claim(2, "2025-02-01", amount) for amount in (5, -5, None)),
                claim(1, None, 999),
            ],
        },
        [
            ("2025-01-01", 1, 3, 3, "2025-01-31", 100, None, None, 0.5),
            ("2025-01-01", 2, 2, 2, "2025-01-08", 10, None, None, 0.05),
            *(
                ("2025-01-01", n, 1, 1, "2025-01-09", 10, 2, 200, 0.05)
                for n in range(3, 11)
            ),
            ("2025-02-01", 1, 2, 2, "2025-02-01", 5, None, None, None),
            ("2025-02-01", 2, 2, 2, "2025-02-01", -5, None, None, None),
        ],
    ),
    "claim_cost_trend": (
        {
            "claims": [
                *[claim(1, "2024-12-31")] * 2,
                claim(1, "2025-01-01", None),
                claim(1, "2025-12-01", 30),
                claim(1, "2026-01-31", 7),
                claim(1, None),
            ]
        },
        [
            ("2024-12-01", 2, 20, 20, 20, None),
            ("2025-01-01", 1, 0, 0, 20, None),
            *((f"2025-{month:02d}-01", 0, 0, 0, 20, None) for month in range(2, 12)),
            ("2025-12-01", 1, 30, 30, 30, 1.5),
            ("2026-01-01", 1, 7, 7, 37, None),
        ],
    ),
    "loss_ratio_cube": (
        {
            "policies": [LEAP_DAY_POLICY, NULL_TERMS_POLICY],
            "claims": LEDGER_BOOK["claims"],
        },
        [
            *[(0, *BLANK_CELL), (0, 2, 2024, 2, *LEAP_TOTALS)],
            *[(1, *BLANK_CELL), (1, 2, 2024, None, *LEAP_TOTALS)],
            *[(2, *BLANK_CELL), (2, 2, None, 2, *LEAP_TOTALS)],
            *[(3, *BLANK_CELL), (3, 2, None, None, *LEAP_TOTALS)],
            *[(4, *BLANK_CELL), (4, None, 2024, 2, *LEAP_TOTALS)],
            *[(5, *BLANK_CELL), (5, None, 2024, None, *LEAP_TOTALS)],
            *[(6, *BLANK_CELL), (6, None, None, 2, *LEAP_TOTALS)],
            (7, None, None, None, 2, 3, 200, 20, 0.1),
        ],
    ),
    "monthly_earned_loss_ratio": (
        {
            "policies": [
                make_policy(1, 2, start="2026-01-22", end="2026-01-23", premium=730),
                make_policy(2, 1, start="2026-02-28", premium=None),
                make_policy(3, 0, start="2026-01-01"),
                make_policy(4, 3, start="2026-03-01"),
            ],
            "claims": [
                *(
                    claim(1, day, 14)
                    for day in ("2025-06-01", "2026-02-28", "2026-03-01", None)
                ),
                claim(3, "2026-01-05"),
            ],
        },
        [
            (1, "2026-02-01", 0, 0, None),
            (2, "2025-06-01", 0, 14, None),
            (2, "2026-01-01", 10, 0, 0),
            (2, "2026-02-01", 28, 14, 0.5),
        ],
    ),
    "actual_vs_rule_claims": (
        {
            "policies": [LEAP_DAY_POLICY, FUTURE_POLICY, YEAR_END_POLICY],
            "claims": [
                *[claim(9, "2027-03-31", 750)] * 2,
                claim(1, "2025-01-01", None, 2),
                claim(1, "2026-01-01", kind=9),
                claim(1, None),
            ],
        },
        [
            (1, "2027-03-01", 0.3, 3_000, 2, 1_500, 0.5),
            (2, "2025-01-01", 0, 0, 1, 0, None),
            (2, "2026-01-01", 0.2 * 31 / 59, 2_000 * 31 / 59, 0, 0, 0),
            (2, "2026-02-01", 0.2 * 28 / 59, 2_000 * 28 / 59, 0, 0, 0),
        ],
    ),
    "frequency_severity_by_segment": (
        {
            "vehicle_models": [(1, "Maker", "One", "van")],
            "vehicles": [
                (1, 9, 1, None, " Hills"),
                (2, 9, 1, None, "hills"),
                (3, 9, 8, None, " "),
            ],
            "policies": [
                *(
                    make_policy(n, start="2026-02-19", end="2027-01-01")
                    for n in (1, 3, 4)
                ),
                make_policy(2, start="2025-01-01", end="2025-01-06"),
                make_policy((8, 2), start="2026-03-01", end="2027-01-01"),
            ],
            "claims": [
                *(claim(1, day) for day in ("2026-02-18", "2026-02-28", "2026-03-01")),
                *(claim(2, day, None) for day in ("2025-01-01", "2025-01-06")),
            ],
        },
        [
            ("unknown", "unknown", 2, 20 / 365, 0, 0, 0, None),
            ("van", "hills", 2, 15 / 365, 2, 10, 2 * 365 / 15, 5),
        ],
    ),
    "policy_month_experience": (
        {
            "policies": [
                make_policy(1, 1, None, "2026-01-22", "2027-01-22", 365),
                NULL_TERMS_POLICY,
            ],
            "policy_changes": [
                *[(1, 1, 1, "2026-02-03 23:00", True)] * 2,
                (2, 1, 1, "2026-02-25 08:00", True),
                (
                    3,
                    1,
                    1,
                    "2026-02-25 08:00",
                    False,
                    2,
                    None,
                    "2020-01-01",
                    "2030-01-01",
                    7_300,
                ),
                (4, 1, 1, "2026-03-01 00:00", True),
                (
                    5,
                    6,
                    6,
                    "2026-01-31 08:00",
                    False,
                    0,
                    None,
                    "2020-01-01",
                    "2026-02-01",
                    50,
                ),
            ],
            "claims": [
                claim(1, f"2026-02-{day}") for day in ("02", "02", "03", "24", "25")
            ],
        },
        [
            (1, 1, "2026-01-01", 1, 10, 10, 0, 0),
            (1, 1, "2026-02-01", 2, 2 + 4, 2 + 40, 3, 30),
            (6, 6, "2026-01-01", 0, 1, 0, 0, 0),
        ],
    ),
    "renewal_quotes": (
        {
            "vehicle_models": [(1, "Maker", "One", "van")],
            "vehicles": [(n, 9, 1) for n in (1, 2, 3)],
            "policies": [
                make_policy(1, start="2026-02-19", end="2026-03-01"),
                make_policy(2, start="2026-02-19", end="2027-03-01"),
                make_policy((2, 3), start="2026-02-08", end="2026-02-28"),
                make_policy(4, end="2027-02-28"),
            ],
            "claims": [*[claim(1, "2026-02-28", 40)] * 2, claim(2, "2026-02-20", -9)],
        },
        [
            (
                1,
                1,
                "2026-03-01",
                "van",
                730,
                z := sqrt(0.5 / 1_082),
                1 + 3 * z,
                730 * (1 + 3 * z),
            ),
            (4, 4, "2027-02-28", "unknown", 0, 0, 1, 0),
        ],
    ),
}


def plain(value):
    """Convert dates and timestamps to ISO strings; round decimals and floats to nine places."""
    if isinstance(value, date | datetime):
        return str(value)
    return round(float(value), 9) if isinstance(value, Decimal | float) else value


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("books")
    queries = named_queries()

    def run_query(name):
        input_dir = append_input_files(root / name, **empty_book() | CASES[name][0])
        return [
            tuple(map(plain, row))
            for row in collect_sorted(queries[name](spark, input_dir))
        ]

    return dict(zip(CASES, run_concurrently(spark, run_query, CASES)))


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(name, results):
    assert results[name] == [tuple(map(plain, row)) for row in CASES[name][1]]
