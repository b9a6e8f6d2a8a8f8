"""Tests for the weekly run and the CLI."""

import pytest

from formcast import __main__ as command_line
from formcast.jobs import advice
from formcast.plans.forecasts import (
    weekly_run_fresh_squads,
    weekly_run_manager_sheets,
    weekly_run_manager_transfers,
)
from formcast.sources.store import StoredTable
from tests.compare import to_sorted_tuples
from tests.rows import season_time


def stop(*_):
    raise InterruptedError


def assert_valid_team_sheet(rows, hit_cost=0):
    assert [(row.line, row.is_starter) for row in rows] == [
        (line_number, line_number <= 11) for line_number in range(1, 16)
    ]
    assert sorted(row.tag for row in rows) == [
        *[""] * 9,
        "(C)",
        "(V)",
        *["[bench]"] * 4,
    ]
    starter_points = [row.predicted_points for row in rows[:11]]
    assert [row.predicted_points for row in rows if row.tag == "(C)"] == [
        max(starter_points)
    ]
    assert rows[0].total_predicted_points == pytest.approx(
        sum(starter_points) + max(starter_points) - hit_cost
    )


def test_cli_runs_job_and_reports_missing_input(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["show-teams", "--data-dir", small_dir, "--output-dir", str(tmp_path)]
    )
    team_sheets_df = StoredTable(spark, str(tmp_path), advice.TEAM_SHEETS).read()
    invalid_managers_df = StoredTable(
        spark, str(tmp_path), advice.INVALID_MANAGERS
    ).read()
    assert (
        team_sheets_df.filter("line = 1").count() + invalid_managers_df.count()
        == advice.read_manager_states(spark, small_dir).count()
    )
    with pytest.raises(SystemExit, match="match_facts is missing"):
        command_line.main(
            ["train", "--data-dir", str(tmp_path), "--model-dir", str(tmp_path)]
        )
