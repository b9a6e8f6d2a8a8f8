"""Tests for the fact table and its reports, using hand-built rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formcast.plans import facts
from formcast.sources.schemas import TEAMS
from formcast.sources.tables import MissingTableError, SchemaMismatchError, read_table
from tests.compare import to_sorted_tuples
from tests.rows import season_time, write_input_tables

INPUT_TABLES = {
    "teams": [{"team_id": 5}, {"team_id": 4}, {"league_id": 2, "team_code": 999}],
    "players": [
        {"player_id": 1, "selected_by_percent": " 2.5 "},
        {"player_id": 2, "team_code": 999},
    ],
    "fixtures": [
        {},
        {"fixture_id": 2},
        {"fixture_id": 3, "finished": False, "gameweek": None},
    ],
    "histories": [
        {"total_points": 1, "bps": 30, "threat": "junk"},
        *[{"total_points": 6, "threat": "-0.5", "fetched_at": season_time(1)}] * 2,
        {
            "fixture_id": 2,
            "total_points": 2,
            "threat": "0,45",
            "team_h_score": 2,
            "team_a_score": 0,
        },
        {"fixture_id": 3},
        {"player_id": 2},
        {"player_id": 3, "fixture_id": 4},
    ],
}


def test_facts_deduplicate_to_latest_record_and_lowest_team_id(spark, tmp_path):
    duplicated_tables = {name: rows * 2 for name, rows in INPUT_TABLES.items()}
    facts_df = facts.build_match_facts(
        spark, write_input_tables(tmp_path, **duplicated_tables)
    )
    columns = (
        "player_id",
        "fixture_id",
        "total_points",
        "bps",
        "threat",
        "team_id",
        "selected_by_percent",
    )
    assert to_sorted_tuples(facts_df, *columns) == [
        (1, 1, 6, None, -0.5, 4, 2.5),
        (1, 2, 2, None, None, 4, 2.5),
    ]


def test_audit_counts_rows_by_reason(spark, tmp_path):
    audit_df = facts.audit_stored_tables(
        spark, write_input_tables(tmp_path, **INPUT_TABLES)
    )
    assert to_sorted_tuples(audit_df, *audit_df.columns) == [
        (1, 7, 2, 1, 1, 1, 1, 1, 2, 1),
        (2, *[0] * 9),
    ]


def test_club_strength_ratings_for_single_match(spark, tmp_path):
    home_defence = away_defence = 1
    for _ in range(20):
        home_attack = 3 / (1 + away_defence)
        away_attack = 1 / (1 + home_defence)
        home_defence = 1 / (1 + away_attack)
        away_defence = 3 / (1 + home_attack)
    ratings_df = facts.club_strength_ratings(
        spark, write_input_tables(tmp_path, **INPUT_TABLES)
    )
    assert to_sorted_tuples(ratings_df, *ratings_df.columns[1:]) == [
        pytest.approx((1, 1, 2, 0, home_attack, home_defence), rel=1e-14),
        pytest.approx((2, 1, 0, 2, away_attack, away_defence), rel=1e-14),
    ]


def test_missing_table_and_schema_mismatch_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(MissingTableError, match="teams"):
        read_table(spark, str(tmp_path), TEAMS)
    pq.write_table(pa.table({"league_id": ["1"]}), tmp_path / "teams.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="league_id should be bigint but is string; team_id .* absent",
    ):
        read_table(spark, str(tmp_path), TEAMS)
