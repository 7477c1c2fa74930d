"""Helpers for inspecting the stored output of a month-end close."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatch
from pathlib import Path

from mortgage_risk.sources.store import Store
from tests.compare import assert_tables_equal, run_reference_sql

LAYERS = (
    "macro_input_load",
    "ecb_tape_load",
    "esma_tape_load",
    "arrears_list_a",
    "arrears_list_b",
    "probability_of_default",
    "loss_given_default",
    "scenario_risk",
    "portfolio_stats",
    "expected_credit_loss",
    "finance_feed",
    "regulatory_feed",
    "key_risk_indicators",
    "arrears_stats",
)


def get_expected_rows(job_name: str, data_dir: str) -> list[dict]:
    """Return a job's expected rows for the inputs in ``data_dir``."""
    return run_reference_sql(job_name, data_dir).to_pylist()


def list_data_files(store: Store, pattern: str) -> set[Path]:
    """Return the published Parquet files whose path relative to the store root matches a glob.

    Every write generates new file names, so equal sets mean that nothing was rewritten.
    """
    files = (
        file for folder in store.in_use() for file in Path(folder).rglob("*.parquet")
    )
    return {
        file for file in files if fnmatch(str(file.relative_to(store.root)), pattern)
    }


def assert_matches_full_close(store: Store, data_dir: str) -> None:
    """Assert that every layer matches its reference SQL run over all the rows in ``data_dir``."""

    def assert_layer_matches(layer: str) -> None:
        assert_tables_equal(
            store.read(layer).toArrow(), run_reference_sql(layer, data_dir)
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(assert_layer_matches, LAYERS))
