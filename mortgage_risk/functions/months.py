"""Month-end arithmetic for SQL expressions and for the Python dates passed to jobs."""

from __future__ import annotations

import calendar
from collections.abc import Collection
from datetime import date

from mortgage_risk.functions.sql import is_in, literal
from mortgage_risk.keys import MONTH

# Tapes are due this many days after month-end.
DEADLINE_DAYS = 14

# Date and month formats used in deliveries and reports.
DATE_STYLES = {
    "iso": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "file": "yyyy_MM",
    "long": "MMMM d, yyyy",
}

# Month-end dates to select, or None for all months.
MonthFilter = Collection[date] | None


def month_index(date_expr: str) -> str:
    """Return an index that increases by one each calendar month."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def calendar_months_between(start: str, end: str) -> str:
    """Return the number of calendar months from ``start`` to ``end``, ignoring days."""
    return f"({month_index(end)} - {month_index(start)})"


def calendar_years_between(start: str, end: str) -> str:
    """Return the number of calendar years from ``start`` to ``end``, ignoring months and days."""
    return f"(year({end}) - year({start}))"


def shift_month_end(date_expr: str, months: int | str) -> str:
    """Shift a date by ``months`` and return the last day of the resulting month."""
    return f"last_day(add_months({date_expr}, {months}))"


def format_date(date_expr: str, style: str = "iso") -> str:
    """Format a date using one of the ``DATE_STYLES``."""
    return f"date_format({date_expr}, {literal(DATE_STYLES[style])})"


def month_end(base_date: date, months: int = 0) -> date:
    """Shift a Python date by ``months`` and return its month-end, like ``shift_month_end``."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def month_end_range(start: date, end: date) -> list[date]:
    """Return the month-ends from the month of ``start`` to the month of ``end``, inclusive."""
    num_months = 12 * (end.year - start.year) + end.month - start.month + 1
    return [month_end(start, offset) for offset in range(num_months)]


def report_dates(months: MonthFilter) -> MonthFilter:
    """Return the report date of each calculation month, which is the following month-end."""
    return None if months is None else [month_end(month, 1) for month in months]


def with_previous_months(months: MonthFilter) -> MonthFilter:
    """Return each month and its previous month, as needed for month-over-month comparisons."""
    return (
        None
        if months is None
        else {month_end(m, offset) for m in months for offset in (-1, 0)}
    )


def in_months(months: MonthFilter, column: str = MONTH) -> str:
    """Build a predicate that matches the given month-ends, or all rows if ``months`` is None."""
    return "TRUE" if months is None else is_in(column, sorted(months))


def may_contain_month(text: str, months: MonthFilter, *formats: str) -> str:
    """Build a coarse month filter on raw text, which lets a Parquet scan skip row groups.

    False positives are possible.
    """
    if not months:
        return in_months(months)
    month_literals = (
        literal(month.strftime(fmt)) for month in months for fmt in formats
    )
    return f"({' OR '.join(f'contains({text}, {month_literal})' for month_literal in month_literals)})"


def is_late(arrival_time: str, month: str, deadline_days: int = DEADLINE_DAYS) -> str:
    """Check whether a row's arrival date is after its month's delivery deadline."""
    return f"(datediff(CAST({arrival_time} AS DATE), {month}) > {deadline_days})"
