"""Tests for cleanup and retention of intermediate results in scratch storage."""

from __future__ import annotations

from itertools import islice

import pytest

from mortgage_risk.sources import scratch
from mortgage_risk.sources.scratch import materialize_steps, iterate, materialize
from tests.compare import assert_rows_equal


@pytest.fixture
def shared(monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    return tmp_path


def doubled(rows):
    return materialize(rows).selectExpr("2 * id AS id")


def test_materialize_steps_retains_only_final_result_and_existing_data(spark, shared):
    def quadruple_ids(rows):
        return next(islice(iterate(rows, doubled), 1, None))

    input_df = materialize(spark.range(1, 3, numPartitions=1))
    *_, final_df = materialize_steps(
        input_df, [doubled, quadruple_ids, lambda rows: rows]
    )
    assert_rows_equal(final_df, [(8,), (16,)])
    assert_rows_equal(input_df, [(1,), (2,)])
    assert len(list(shared.iterdir())) == 2


def test_failed_step_deletes_intermediate_data_and_retains_input(spark, shared):
    def failing_step(rows):
        materialize(rows)
        raise ArithmeticError

    results = materialize_steps(
        spark.range(1, 2, numPartitions=1), [doubled, failing_step]
    )
    first_df = next(results)
    with pytest.raises(ArithmeticError):
        next(results)
    assert_rows_equal(first_df, [(2,)])
    assert len(list(shared.glob("*/rows"))) == 1
