"""Tests for the SQL expression builders, covering format edge cases and bucket boundaries."""

from __future__ import annotations

import random
import re
from contextlib import suppress
from datetime import date, datetime

import pytest

from mortgage_risk.functions import lists, months, numbers, parsing, rating
from mortgage_risk.functions.sql import is_in, literal, map_lookup
from tests.compare import assert_rows_equal
from tests.tables import make_df

# Synthetic invalid inputs for which every parser must return null.
UNPARSEABLE_CASES = dict.fromkeys([None, "", " ", "ND5", "1e5", "7\n", "\t7", "٣"])
DAY = date(2026, 2, 28)

CASES = {
    "number": (
        parsing.number("x"),
        "STRING",
        {
            " -12.50 ": -12.5,
            "12,5": None,
            ".5": None,
            "5.": None,
            "1" * 16: None,
            **UNPARSEABLE_CASES,
        },
    ),
    "comma number": (
        parsing.parse_comma_decimal("x"),
        "STRING",
        {"12,5": 12.5, "12.5": 12.5, "1.000,00": None, **UNPARSEABLE_CASES},
    ),
    "whole number": (
        parsing.whole_number("x"),
        "STRING",
        {
            "360.00": 360,
            " -7 ": -7,
            "1.5": None,
            "1234567890": None,
            **UNPARSEABLE_CASES,
        },
    ),
    "ISO date": (
        parsing.iso_date("x"),
        "STRING",
        {" 2026-02-28": DAY, "2026-02-29": None, "2026-2-8": None, "1899-01-01": None},
    ),
    "day-first date": (
        parsing.day_first_date("x", "-./"),
        "STRING",
        {
            " 28.02/2026 ": DAY,
            "31-02-2026": None,
            "28-02-2026;x": None,
            "2026-02-28": None,
        },
    ),
    "compact date": (
        parsing.parse_compact_date("x"),
        "STRING",
        {"20260228": DAY, **UNPARSEABLE_CASES},
    ),
    "month in a name": (
        f"IF({parsing.has_month_at('x', 3, '_')}, {parsing.parse_month_end_at('x', 3, '_')}, NULL)",
        "STRING",
        {"é/2026_02.csv": DAY, "a/2026_13": None, "2026_02": None, "2026-02": None},
    ),
    "ECB text": (
        parsing.ecb_text("x"),
        "STRING",
        {"ND,6": None, "ND,7": "ND,7", " ": " "},
    ),
    "named band": (
        numbers.bucketize_by_range("x", (40, 50)),
        "DOUBLE",
        {39.99: "<40", 40.0: "40-50", 50.0: ">=50", None: None},
    ),
    "uneven bands": (
        numbers.bucketize_by_number("x", (-10, 65, 95)),
        "DOUBLE",
        {-1e300: 1, -10.01: 1, -10.0: 2, 64.99: 2, 65.0: 3, 94.99: 3, float("inf"): 4},
    ),
    "long date": (
        months.format_date("x", "long"),
        "DATE",
        {DAY: "February 28, 2026", None: None},
    ),
    "file month": (months.format_date("x", "file"), "DATE", {DAY: "2026_02"}),
    "half up": (
        numbers.round_half_up("x * 0.1337D", 2),
        "DOUBLE",
        {50.0: 6.69, -50.0: -6.69},
    ),
    "finite": (
        numbers.finite_or_null("exp(x) - exp(x)"),
        "DOUBLE",
        {1.0: 0.0, 1000.0: None},
    ),
    "grade": (
        rating.pd_to_grade("x"),
        "DOUBLE",
        {
            0.0099: 1,
            0.01: 2,
            0.04: 2,
            0.0401: 3,
            60.86: 16,
            99.99: 17,
            99.991: None,
            None: None,
        },
    ),
    "PD of a grade": (
        rating.grade_to_pd("x"),
        "INT",
        {1: 0.0, 8: 1.1, 18: 100.0, None: None},
    ),
    "years": (
        months.calendar_years_between("DATE '2025-12-31'", "x"),
        "DATE",
        {date(2026, 1, 1): 1},
    ),
    "months": (
        months.calendar_months_between("x", "DATE '2026-01-01'"),
        "DATE",
        {DAY: -1, None: None},
    ),
    "look-up": (
        map_lookup({"1": {"a": 0.5}}, "x", "'a'"),
        "INT",
        {1: 0.5, 2: None, None: None},
    ),
    "empty look-up": (map_lookup({}, "x"), "INT", {1: None}),
    "empty list": (is_in("x", ()), "INT", {1: False}),
    "list sum": (
        lists.list_sum("x", "entry"),
        "ARRAY<INT>",
        {(1, None, 2): 3.0, (None,): None, (): None, None: None},
    ),
    "first in a list": (
        lists.list_min_by("x", "abs(entry)"),
        "ARRAY<INT>",
        {(None, 3, 2, -2): 2, (): None},
    ),
}


@pytest.mark.parametrize(
    ("expression", "input_type", "expected"), CASES.values(), ids=CASES
)
def test_expression(spark, expression, input_type, expected):
    df = make_df(spark, f"x {input_type}", [(value,) for value in expected])
    assert [row[0] for row in df.selectExpr(expression).collect()] == list(
        expected.values()
    )


def test_parsers_match_python_on_fuzzed_input(spark):
    choice = random.Random(0).choice

    def mutate(text: str) -> str:
        pos = choice(range(len(text) + 1))
        return text[:pos] + choice(["", *"0139-.,/ e\n"]) + text[pos + choice([0, 1]) :]

    def parse_number(text: str) -> float | None:
        return (
            float(text) if re.fullmatch(r" *-?[0-9]{1,15}(\.[0-9]+)? *", text) else None
        )

    def parse_date(text: str, fmt: str) -> date | None:
        with suppress(ValueError):
            parsed = datetime.strptime(text.strip(" "), fmt).date()
            if parsed.strftime(fmt) == text.strip(" ") and 1900 <= parsed.year <= 2999:
                return parsed
        return None

    texts = [
        mutate(choice(["-12.5", "0", "2024-02-29", "31-10-1999"])) for _ in range(2000)
    ]
    parsed_df = make_df(spark, "x STRING", zip(texts)).selectExpr(
        "x", parsing.number("x"), parsing.iso_date("x"), parsing.day_first_date("x")
    )
    assert_rows_equal(
        parsed_df,
        [
            (x, parse_number(x), parse_date(x, "%Y-%m-%d"), parse_date(x, "%d-%m-%Y"))
            for x in texts
        ],
    )


def test_literals_round_trip_through_sql_parser(spark):
    texts = ["it's", "back\\slash", "${spark.app.name}", "') OR (1=1"]
    values = [*texts, -1e-7, 3, True, date(999, 1, 31), None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_month_end_handles_year_boundaries_and_leap_years():
    assert months.month_end(date(2027, 12, 5), 2) == date(2028, 2, 29)
    assert months.month_end(date(2026, 1, 31), -1) == date(2025, 12, 31)
