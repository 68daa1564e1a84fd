"""Default business assumptions. Operators and jobs accept each one as an argument."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import Any

# Reporting calendar.
SALE_YEAR = 2024
VALUATION_DATE = date(2026, 2, 28)
BACK_TEST_DATE = date(2025, 2, 28)
RUNOFF_MONTHS = 46

# Day-count convention: leap days are ignored.
DAYS_PER_YEAR = 365
DAYS_PER_MONTH = 30

# Planning assumptions: amount per claim in rupees, and annual claim cost growth.
FLAT_CLAIM_AMOUNT = Decimal(10000)
CLAIM_GROWTH = Decimal("0.05")
PROJECTION_YEARS = 5

# Claim types: a manufacturing defect, and a failure during the policy term.
DEFECT_CLAIM = 1
TERM_CLAIM = 2


@dataclass(frozen=True)
class Product:
    """Product terms: tenures in years, waiting period in days and annual rate in rupees."""

    tenures: tuple[int, ...] = (1, 2, 3, 4)
    waiting_days: int = 365
    annual_rate: Decimal = Decimal(100)


@dataclass(frozen=True)
class SalesPlan:
    """The share of sales for each product tenure, and the sales calendar."""

    tenure_shares: tuple[float, ...] = (0.2, 0.3, 0.4, 0.1)
    first_day: date = date(2024, 1, 1)
    selling_days: int = 365

    def __post_init__(self) -> None:
        if self.selling_days < 1:
            raise ValueError(
                f"selling_days must be at least 1, got {self.selling_days}"
            )


@dataclass(frozen=True)
class Cohort:
    """A policy filter. All conditions must match; a condition left as None is ignored."""

    purchase_days: tuple[int, ...] | None = None
    tenures: tuple[int, ...] | None = None
    sale_year: int | None = None


@dataclass(frozen=True)
class ClaimRule:
    """A planning rule in which ``fraction`` of a cohort's policies each file one ``amount`` claim.

    The claim date is sampled from ``window`` (inclusive), or is the first day of cover if there is
    no window. Rules with different salts sample their policies independently.
    """

    claim_type: int
    cohort: Cohort
    fraction: float
    salt: str
    window: tuple[date, date] | None = None
    amount: Decimal = FLAT_CLAIM_AMOUNT
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.fraction <= 1:
            raise ValueError(f"fraction must lie between 0 and 1, got {self.fraction}")
        if self.window and self.window[0] > self.window[1]:
            raise ValueError(f"the claim window ends before it starts: {self.window}")


PRODUCT = Product()
SALES_PLAN = SalesPlan()

# Default claim rules.
DEFECT_RULE = ClaimRule(
    claim_type=DEFECT_CLAIM,
    cohort=Cohort(purchase_days=(7, 14, 21, 28)),
    fraction=0.3,
    salt="anchor",
)
TERM_RULE = ClaimRule(
    claim_type=TERM_CLAIM,
    cohort=Cohort(tenures=(4,)),
    fraction=0.1,
    salt="window",
    window=(date(2026, 1, 1), date(2026, 2, 28)),
)
CLAIM_RULES = (DEFECT_RULE, TERM_RULE)


def product_from_json(text: str) -> Product:
    """Parse a product from a JSON object. Omitted fields use their defaults."""
    return Product(**json.loads(text, object_hook=_coerce_fields))


def plan_from_json(text: str) -> SalesPlan:
    """Parse a sales plan from a JSON object. Omitted fields use their defaults."""
    return SalesPlan(**json.loads(text, object_hook=_coerce_fields))


def rules_from_json(text: str) -> tuple[ClaimRule, ...]:
    """Parse claim rules from a JSON array with one object per rule."""
    return tuple(
        ClaimRule(**fields) for fields in json.loads(text, object_hook=_coerce_fields)
    )


def _coerce_fields(fields: dict[str, Any]) -> dict[str, Any]:
    return {
        name: _coerce_value(name, value)
        for name, value in fields.items()
        if value is not None
    }


def _coerce_value(name: str, value: Any) -> Any:
    if name in ("annual_rate", "amount"):
        return Decimal(str(value))
    if name == "first_day":
        return date.fromisoformat(value)
    if name == "window":
        return tuple(map(date.fromisoformat, value))
    if name == "cohort":
        return Cohort(**value)
    return tuple(value) if isinstance(value, list) else value
