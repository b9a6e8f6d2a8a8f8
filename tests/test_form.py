"""Tests for rolling means and form features, using hand-built rows."""

import pytest

from formcast.operators.features import FORM_FEATURES, MODEL_INPUTS
from formcast.operators.rolling import RollingMeans
from formcast.sources.tables import create_literal_df
from tests.compare import to_sorted_tuples
from tests.rows import write_input_tables


def compute_rolling_means(spark, matches, period, point_in_time=False):
    matches_df = create_literal_df(
        spark,
        dict.fromkeys(["id", "gameweek", "points"], "bigint"),
        [(1, *m) for m in matches],
    )
    rolling = RollingMeans(["id"], ["points"], period)
    return [
        mean
        for _, mean in to_sorted_tuples(
            rolling.add_to(matches_df, point_in_time), "gameweek", *rolling.names
        )
    ]


def test_window_includes_current_gameweek(spark):
    assert compute_rolling_means(spark, enumerate([13, 2, 4, 20, 6]), period=2) == [
        13,
        7.5,
        3,
        12,
        13,
    ]


def test_window_counts_gameweeks_not_rows(spark):
    matches = [(1, 2), (2, 4), (2, 6), (3, 8), (7, 10), (8, None), (20, None)]
    assert compute_rolling_means(spark, matches, period=5) == [2, 4, 4, 5, 9, 10, None]
    assert compute_rolling_means(spark, matches, period=5, point_in_time=True) == [
        None,
        2,
        2,
        4,
        6,
        9,
        None,
    ]


def test_feature_names_and_period_validation():
    assert RollingMeans(["id"], ["bps"], 3, "away").names == [
        "bps_rolling_previous_3i_away"
    ]
    assert (
        len(set(FORM_FEATURES)),
        len(set(MODEL_INPUTS)),
        max(map(len, MODEL_INPUTS)) <= 63,
    ) == (52, 58, True)
    with pytest.raises(ValueError, match="period"):
        RollingMeans(["id"], ["bps"], 0)


@pytest.fixture
def derby(spark, tmp_path):
    """Write input tables for two clubs that meet three times in gameweek 1 and once in gameweek 2.

    Each club has one player with match history.
    """
    home_club_by_fixture = {1: 1, 2: 1, 3: 2}
    return write_input_tables(
        tmp_path,
        teams=[{"team_id": club, "team_code": 3 - club} for club in (1, 2)],
        players=[
            *(
                {"player_id": club, "team": club, "team_code": 3 - club}
                for club in (1, 2)
            ),
            {"player_id": 3, "element_type": 1, "team_code": 2},
        ],
        fixtures=[
            *(
                {"fixture_id": fixture_id, "team_h": home_club, "team_a": 3 - home_club}
                for fixture_id, home_club in home_club_by_fixture.items()
            ),
            {
                "fixture_id": 4,
                "gameweek": 2,
                "finished": False,
                "team_h_difficulty": 2,
                "team_a_difficulty": 5,
            },
        ],
        histories=[
            {
                "player_id": club,
                "fixture_id": fixture_id,
                "opponent_team": 3 - club,
                "was_home": home_club == club,
                "goals_scored": fixture_id * 10 ** (club - 1),
            }
            for fixture_id, home_club in home_club_by_fixture.items()
            for club in (1, 2)
        ],
    )
