"""Relational operators that tolerate skewed keys.

A single landlord may account for a third of a portfolio, so nothing here shuffles all of a key's
rows to one task. Other modules partition windows only by keys whose group size is bounded by the
number of months, such as a tranche.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mortgage_risk.functions.sql import literals
from mortgage_risk.sources.scratch import materialize

RowFilter = Callable[[DataFrame], DataFrame]


def derive_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions.

    An expression may reference new columns defined earlier in the same call. References to a
    column that is being replaced resolve to its original value throughout the call.
    """
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def select_columns(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns, followed by the computed ``columns``."""
    return rows.selectExpr(
        *kept, *(f"{sql} AS {name}" for name, sql in columns.items())
    )


def aggregate_by(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    aggregates = [F.expr(f"{sql} AS {name}") for name, sql in measures.items()]
    return rows.groupBy(*map(F.expr, keys)).agg(*aggregates)


def conform_to_schema(
    rows: DataFrame, schema_ddl: str, fill: bool = False
) -> DataFrame:
    """Reorder and cast columns to a DDL schema. With ``fill``, missing ones become typed nulls."""
    schema = StructType.fromDDL(schema_ddl)
    missing_columns = set() if fill else set(schema.names) - set(rows.columns)
    if missing_columns:
        raise ValueError(f"rows lack the columns {sorted(missing_columns)}")
    return rows.to(schema)


def union_all(dataframes: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        dataframes,
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, limit: int, row_number_column: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered in ``row_number_column``.

    Spark pushes a limit of up to 1000 into each map task, before the shuffle, so the reducer for
    a key receives a few rows per map task rather than the whole group.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {order}"
    ranked = rows.selectExpr(
        "*", f"row_number() OVER ({window}) AS {row_number_column}"
    )
    return ranked.filter(f"{row_number_column} <= {limit}")


def first_row_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``."""
    return top_n_per_key(rows, keys, order, 1, "_position").drop("_position")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str = "TRUE",
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution splits
    skewed partitions, but only if both sides come directly from a shuffle, which is not true of a
    lookup just aggregated by its key. Adding the key's hash to the join keys forces that shuffle
    on both sides.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    lookup_aliases = {key: f"_lookup_{key}" for key in ("_hash", *keys)}
    left = rows.selectExpr("*", f"{hash_expr} AS _hash")
    right = lookup.selectExpr("*", f"{hash_expr} AS _hash").withColumnsRenamed(
        lookup_aliases
    )
    keys_match = " AND ".join(
        f"{key} = {alias}" for key, alias in lookup_aliases.items()
    )
    return left.join(right, F.expr(f"{keys_match} AND ({condition})"), how).drop(
        "_hash", *lookup_aliases.values()
    )


def join_preserving_partitioning(
    rows: DataFrame, other: DataFrame, partition_key: str, extra_keys: Sequence[str]
) -> DataFrame:
    """Left-join on all given keys without reshuffling rows partitioned by ``partition_key``.

    Spark would shuffle both sides by every equi-join column, so ``extra_keys`` are matched with
    range predicates instead. Every pair of rows sharing a partition key is compared, so this suits
    keys with few rows, such as a tranche.
    """
    aliases = {name: f"_along_{name}" for name in (partition_key, *extra_keys)}
    range_predicates = (
        f"{name} >= {aliases[name]} AND {name} <= {aliases[name]}"
        for name in extra_keys
    )
    join_condition = " AND ".join(
        [f"{partition_key} = {aliases[partition_key]}", *range_predicates]
    )
    return rows.join(
        other.withColumnsRenamed(aliases), F.expr(join_condition), "left"
    ).drop(*aliases.values())


def build_key_filter(
    allowed_keys: DataFrame, key: str, max_inline_keys: int = 1000
) -> RowFilter:
    """Build a filter that keeps rows whose ``key`` is in ``allowed_keys``. Nulls never match.

    Up to ``max_inline_keys`` keys are inlined in an ``IN`` predicate that is pushed down to the
    Parquet scan for page skipping. Larger key sets use a semi join, with the same result.
    """
    distinct_keys = allowed_keys.select(key).dropna().distinct()
    key_values = [row[key] for row in distinct_keys.take(max_inline_keys + 1)]
    if len(key_values) > max_inline_keys:
        return lambda rows: join_lookup(rows, distinct_keys, [key], "left_semi")
    condition = F.col(key).isin(key_values)
    return lambda rows: rows.filter(condition)


def filter_not_in(rows: DataFrame, excluded_keys: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is not in ``excluded_keys``, with SQL ``NOT IN`` null semantics.

    A null in ``excluded_keys`` removes every row, and a row with a null key is kept only if
    ``excluded_keys`` is empty. Unlike Spark's ``NOT IN``, this does not force a broadcast.
    """
    total_count, non_null_count = (
        excluded_keys.selectExpr(f"count({column})").scalar() for column in ("*", key)
    )
    candidates = rows.filter(
        (total_count == 0) | (F.col(key).isNotNull() & (non_null_count == total_count))
    )
    return join_lookup(
        candidates, excluded_keys.select(key).distinct(), [key], "left_anti"
    )


def join_asof(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    effective_date: str,
    as_of_date: str,
) -> DataFrame:
    """Left-join each row to its key's latest ``history`` record effective on ``as_of_date``.

    ``history`` must have at most one record per key and ``effective_date``.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {effective_date}"
    validity_periods = history.selectExpr(
        "*", f"lead({effective_date}) OVER ({window}) AS _superseded"
    )
    is_effective = f"{effective_date} <= {as_of_date} AND (_superseded IS NULL OR {as_of_date} < _superseded)"
    return join_lookup(rows, validity_periods, keys, condition=is_effective).drop(
        "_superseded"
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[str], row_number_column: str
) -> DataFrame:
    """Number all rows from 1 in ascending ``order``, without shuffling to a single partition.

    After a range sort, a row's number is its position within its partition plus the sizes of the
    preceding partitions. The sorted rows are materialized first, so a retry cannot renumber them.
    """
    # The lower 33 bits of the id hold the row's index within its partition.
    sorted_rows = materialize(
        derive_columns(
            rows.orderBy(*map(F.expr, order)),
            _range="spark_partition_id()",
            _place=f"monotonically_increasing_id() % {1 << 33}",
        )
    )
    # Collects only one row per partition to the driver.
    partition_sizes = dict(
        aggregate_by(sorted_rows, ["_range"], size="count(*)").collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_number_expr = f"array({literals(offsets)})[_range] + _place"
    return sorted_rows.selectExpr(
        f"{row_number_expr} AS {row_number_column}", *rows.columns
    )
