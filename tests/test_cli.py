"""Tests for the command-line interface."""

from datetime import UTC, date, datetime
from pathlib import Path

import pandas as pd
import pytest

from formbook import cli
from formbook.catalog import JOBS


def test_runs_job_with_options(spark, awkward_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    path_args = ["--data-dir", awkward_data, "--output-dir", f"{tmp_path}/out"]
    path_args += ["--result", f"{tmp_path}/result"]
    cli.main(
        ["ingest_recent_logs", *path_args, "--run-date", "2025-09-30", "--days", "30"]
    )
    game_dates = pd.read_parquet(tmp_path / "result").game_date
    assert date(2025, 9, 1) <= game_dates.min() < game_dates.max() <= date(2025, 9, 30)


def test_run_date_defaults_to_today():
    options = cli.build_parser().parse_args(
        ["upcoming_schedule", "--data-dir", "feeds"]
    )
    assert (datetime.now(UTC).date() - options.run_date).days in (0, 1)


def test_job_that_writes_requires_output_dir():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["build_team_games", "--data-dir", "feeds"])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
