"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverbook.functions.numbers import ColumnOrName, as_column

_EPOCH = date(1970, 1, 1)
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-mm-dd date, ignoring surrounding spaces; return null for anything else.

    A plain cast would accept free-form input such as ``2024-06`` or ``2024-06-01 or later``.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_ISO_DATE), trimmed.try_cast("date"))


def in_year(date_col: ColumnOrName, year: int) -> Column:
    """Check whether the date is in ``year``, using a range to allow Parquet predicate pushdown."""
    return as_column(date_col).between(date(year, 1, 1), date(year, 12, 31))


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(day: ColumnOrName | date) -> Column:
    """Return the month index (months since January 1970), for calendar month arithmetic."""
    if isinstance(day, date):
        return F.lit((day.year - _EPOCH.year) * 12 + day.month - 1)
    return (F.year(day) - _EPOCH.year) * 12 + F.month(day) - 1


def last_complete_month(as_of: date) -> Column:
    """Return the index of the latest month that ends on or before ``as_of``."""
    return month_number(as_of + timedelta(days=1)) - 1


def first_day_of(month_index: ColumnOrName) -> Column:
    """Return the first day of the month with the given index."""
    return F.add_months(F.lit(_EPOCH), as_column(month_index))


def last_day_of(month_index: ColumnOrName) -> Column:
    """Return the last day of the month with the given index."""
    return F.last_day(first_day_of(month_index))
