"""Synthetic datasets that cover all input tables, for use in tests."""

import random
from datetime import date, datetime, time, timedelta

from coverbook.sources.schemas import SCHEMAS

# Six policies, covering a leap day, an expired policy, a second vehicle and a later sale year.
SAMPLE_POLICIES = [
    (1, 1, 1, "2024-01-01", "2024-12-31", "2025-12-31", 100),
    (2, 2, 2, "2024-02-29", "2025-02-28", "2027-02-28", 200),
    (3, 3, 3, "2024-07-07", "2025-07-07", "2028-07-07", 300),
    (4, 4, 4, "2024-12-07", "2025-12-07", "2029-12-07", 400),
    (4, 5, 3, "2024-12-31", "2025-12-31", "2028-12-31", 300),
    (6, 6, 1, "2025-07-14", "2026-07-14", "2027-07-14", 100),
]
# Five claims: two on one policy, one after the valuation date and one without a policy.
SAMPLE_CLAIMS = [
    (3, 3, "2025-07-07", 10000, 1, "2025-07-08 09:00"),
    (4, 4, "2025-12-07", 10000, 1, "2025-12-08 09:00"),
    (4, 4, "2026-02-28", 10000, 2, "2026-03-02 09:00"),
    (6, 6, "2026-07-14", 10000, 1, "2026-07-15 09:00"),
    (9, 9, "2026-01-01", 10000, 2, "2026-01-02 09:00"),
]

# Synthetic malformed dates and edge-case workshop notes.
INVALID_DATE_STRINGS = [
    None,
    "",
    " ",
    "unknown",
    "2025-02-29",
    "2024-13-01",
    "0000-00-00",
    "0000-01-01",
    "2024-1-5",
    "2024-06",
    "20240601",
    "01/06/2024",
    "2024-06-01T00:00:00",
    "2024-06-01 or so",
    "2024-06-01\n",
    "\t2024-06-01",
    "+2024-06-01",
    "２０２４-０６-０１",
]
EDGE_CASE_NOTES = [
    None,
    "",
    " ",
    "NULL",
    "null",
    "\\N",
    '""',
    '"',
    "a,b",
    'says "again"',
    "back\\",
    '\\"',
    " padded ",
    "one\ntwo",
    "one\r\ntwo",
    "one\rtwo",
    "\n",
    "tab\t",
    "#hash",
    "110 °C ₹",
    "\ufeffx",
    "Gearbox",
    "gearbox",
]

# Boundary dates at which a business rule's result changes.
_EDGE_DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 28),
    date(2024, 2, 29),
    date(2024, 3, 7),
    date(2024, 9, 8),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 2, 28),
    date(2025, 3, 1),
    date(2025, 3, 2),
    date(2026, 1, 31),
    date(2026, 2, 27),
    date(2026, 2, 28),
    date(2026, 3, 1),
    date(2026, 3, 2),
]
_TIMES = [time(0), time(0, 30), time(12), time(23, 59, 59, 999999)]
_TERRITORIES = ["hills", "Hills ", " coast", "COAST", "metro", "unknown", "", "  "]


def empty_book():
    """Return an empty list of rows for every input table."""
    return {name: [] for name in SCHEMAS}


def awkward_book(size=400, hot_share=0.0, seed=7):
    """Generate tables with nulls, ties, duplicates, unmatched keys and boundary dates.

    ``hot_share`` adds skew: about that fraction of each table belongs to a single customer, vehicle
    or policy, and half of those claims, orders and changes are duplicates of one row.
    """
    gen = _BookGenerator(size, hot_share, seed)
    return {
        "policies": [(*key, *gen.terms(key)) for key in gen.keys],
        "claims": gen.rows(
            lambda _: (*gen.claim(), gen.pick(EDGE_CASE_NOTES)), 2 * size
        ),
        "defect_claim_feed": gen.rows(gen.defect_claim, size),
        "term_claim_feed": gen.rows(gen.term_claim, size),
        "policy_orders": gen.rows(gen.order, size),
        "policy_changes": gen.rows(gen.change, 2 * size),
        "vehicles": [gen.vehicle(vehicle_id) for vehicle_id in range(size * 3 // 4)],
        "vehicle_models": [
            (1, "Maker", "One", "van", 900000),
            (2, "Maker", "Two", "scooter", None),
            (3, "Other", "Three", "", 60000),
        ],
    }


class _BookGenerator:
    def __init__(self, size, hot_share, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.size = size
        self.hot_share = hot_share
        self.keys = sorted(
            {(0, 0), *((self.some_id(), self.some_id()) for _ in range(size))}
        )

    def chance(self, probability):
        return self.random.random() < probability

    def or_null(self, value):
        return None if self.chance(0.06) else value

    def rows(self, make_row, count):
        rows = [make_row(i) for i in range(count)]
        hot_row = make_row(count)
        rows = [hot_row if self.chance(self.hot_share / 2) else row for row in rows]
        rows += self.random.choices(rows, k=count // 10)
        self.random.shuffle(rows)
        return rows

    def some_id(self):
        return (
            0 if self.chance(self.hot_share) else self.random.randrange(-5, self.size)
        )

    def key(self):
        if self.chance(self.hot_share):
            return 0, 0
        if self.chance(0.1):
            return self.some_id(), self.some_id()
        return self.pick(self.keys[: 20 if self.chance(0.4) else None])

    def day(self):
        if self.chance(0.4):
            return self.pick(_EDGE_DAYS) + timedelta(self.pick([0, 0, 0, 7, 8, 30]))
        return date(2023, 1, 1) + timedelta(self.random.randrange(1300))

    def moment(self):
        return datetime.combine(self.day(), self.pick(_TIMES))

    def money(self):
        amount = self.random.randrange(3_000_000) / 100
        return self.or_null(
            self.pick([0, -250.55, 0.01, 500, 500, 10000, amount, amount])
        )

    def date_text(self):
        if self.chance(0.2):
            return self.pick(INVALID_DATE_STRINGS)
        return self.day().isoformat().center(self.pick([10, 13]))

    def terms(self, key):
        tenure = self.pick([1, 2, 3, 4, 4, 0, 5, -1])
        start = self.day()
        sale_date = self.pick([start - timedelta(365)] * 2 + [self.day()])
        end = self.pick([start + timedelta(365 * tenure)] * 2 + [self.day()])
        if key[1] == 0 and key[0] != 0:
            end = start + timedelta(self.pick([0, 1, 5]))
        return (*map(self.or_null, (tenure, sale_date, start, end)), self.money())

    def claim(self):
        (customer, vehicle), day = self.key(), self.day()
        lagged_ts = datetime.combine(
            day + timedelta(self.pick([0, 1, 40])), self.pick(_TIMES)
        )
        kind = self.or_null(self.pick([1, 1, 2, 2, 9]))
        reported_at = self.pick([lagged_ts, self.moment()])
        return (
            customer,
            self.or_null(vehicle),
            self.or_null(day),
            self.money(),
            kind,
            reported_at,
        )

    def defect_claim(self, _):
        customer, vehicle, day, amount, *rest = self.claim()
        return self.or_null(customer), vehicle, amount and int(amount), day, *rest

    def term_claim(self, _):
        customer, vehicle, _, *rest = self.claim()
        return self.or_null(customer), vehicle, self.date_text(), *rest

    def order(self, order_id):
        customer, vehicle = self.key()
        vehicle += 0 if self.chance(0.1) else 2 * self.size
        tenure = self.pick([1, 2, 3, 4, 1, 2, 3, 4, 0, -1, 36, 2**31 - 1])
        nullable_fields = map(self.or_null, (customer, vehicle, tenure))
        return order_id, *nullable_fields, self.date_text(), self.moment()

    def change(self, change_id):
        key, cancelled = self.key(), self.chance(0.3)
        return (
            change_id,
            *key,
            self.moment(),
            cancelled,
            *(() if cancelled else self.terms(key)),
        )

    def vehicle(self, vehicle_id):
        build_date = date(2022, self.pick([1, 2, 3]), self.pick([1, 28]))
        distance = self.pick([0, -1, 999999, 8000, 30000])
        details = (
            self.pick([1, 1, 2, 3, 99]),
            build_date,
            self.pick(_TERRITORIES),
            distance,
        )
        return vehicle_id, self.some_id(), *map(self.or_null, details)
