"""Tests for the results and query plans of the skew-safe relational operators."""

from __future__ import annotations

import random
from datetime import date

import pytest

from mortgage_risk.operators.relational import (
    conform_to_schema,
    join_asof,
    join_lookup,
    filter_not_in,
    with_global_row_number,
    first_row_per_key,
)
from tests.compare import assert_rows_equal
from tests.tables import make_df


@pytest.mark.parametrize(
    ("listed", "left"), [([], [1, 2, None]), ([1, 1], [2]), ([1, None], [])]
)
def test_filter_not_in_follows_sql_null_semantics(spark, listed, left):
    df, keys_df = (
        make_df(spark, "key INT", zip(values)) for values in ([1, 2, None], listed)
    )
    assert_rows_equal(filter_not_in(df, keys_df, "key"), zip(left))


def test_first_row_per_key_removes_duplicates(spark):
    df = make_df(spark, "key STRING, n INT", [("a", 1), ("a", 2), ("a", 2), (None, 3)])
    assert_rows_equal(first_row_per_key(df, ["key"], "n DESC"), [("a", 2), (None, 3)])


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [("a", "x"), ("b", None), (None, None)]),
        ("inner", [("a", "x")]),
        ("left_semi", [("a",)]),
        ("left_anti", [("b",), (None,)]),
    ],
)
def test_join_lookup_never_matches_null_keys(spark, how, expected):
    df = make_df(spark, "key STRING", [("a",), ("b",), (None,)])
    lookup_df = make_df(spark, "key STRING, value STRING", [("a", "x"), (None, "y")])
    assert_rows_equal(join_lookup(df, lookup_df, ["key"], how), expected)


def test_join_asof_matches_latest_record_even_if_value_is_null(spark):
    days = [date(2026, 1, day) for day in range(1, 6)]
    df = make_df(spark, "key INT, day DATE", [(1, day) for day in days])
    history_df = make_df(
        spark, "key INT, since DATE, flag STRING", [(1, days[1], "x"), (1, days[3])]
    )
    joined_rows = (
        join_asof(df, history_df, ["key"], "since", "day").orderBy("day").collect()
    )
    assert [row.flag for row in joined_rows] == [None, "x", "x", None, None]
    assert [row.since for row in joined_rows] == [
        None,
        days[1],
        days[1],
        days[3],
        days[3],
    ]


def test_global_row_number_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = random.Random(0).sample(range(10_000), 500)
    numbered_df = with_global_row_number(
        make_df(session, "n INT", zip(values)), ["-n"], "position"
    )
    assert_rows_equal(numbered_df, enumerate(sorted(values, reverse=True), start=1))


def test_conform_to_schema_rejects_missing_columns_unless_fill_is_set(spark):
    df = make_df(spark, "a INT", [(1,)])
    with pytest.raises(ValueError, match="'b'"):
        conform_to_schema(df, "a BIGINT, b DATE")
    assert conform_to_schema(df, "b DATE, a BIGINT", fill=True).dtypes == [
        ("b", "date"),
        ("a", "bigint"),
    ]
