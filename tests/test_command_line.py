"""Tests that the CLI exposes every job and its parameters."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from mortgage_risk.__main__ import JOBS, build_parser, main


def test_option_types_match_job_parameters():
    parse_args = build_parser().parse_args
    close_args = parse_args(
        ["close_months", "in", "--output-dir", "out", "--months", "2026-08-31"]
    )
    assert (close_args.output_dir, close_args.months) == ("out", [date(2026, 8, 31)])
    assert parse_args(["latest_loan_view", "in", "--pools", "1", "2"]).pools == [1, 2]
    assert parse_args(["default_lookback", "in"]).years == 3
    assert (
        parse_args(
            ["report_quarters", "in", "--close-dir", "c", "--provisional"]
        ).provisional
        is True
    )
    assert parse_args(["report_months", "closed"]).close_dir == "closed"


def test_close_months_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["close_months", "in"])
    assert "--output-dir" in capsys.readouterr().err


def test_job_runs_and_saves_result(spark, sample_dir, tmp_path):
    main(
        [
            "largest_borrowers",
            sample_dir,
            "--count",
            "2",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "top")).selectExpr("max(position)").first()[0]
        == 2
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
