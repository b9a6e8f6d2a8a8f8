"""Tests for forecasts and the player pool, using hand-built rows."""

import pytest

from formcast.operators.pool import (
    get_latest_forecasts,
    build_player_outlooks,
    build_player_pool,
)
from formcast.sources.schemas import FIXTURES, FORECASTS, PLAYERS
from tests.compare import to_sorted_tuples
from tests.rows import season_time, make_input_df


@pytest.fixture(scope="module")
def outlooks(spark):
    gameweek_by_fixture = {1: 6, 2: 7, 3: 7, 4: 11, 5: None}
    fixtures = [
        {"fixture_id": id_, "gameweek": gameweek, "finished": False}
        for id_, gameweek in gameweek_by_fixture.items()
    ]
    forecast_values = [
        (99, 1, None),
        (1, 2, 10.0),
        (1, 3, 10.0),
        (1, 4, 10.0),
        (2, 2, float("inf")),
        (3, 4, 5.0),
        (4, 5, 5.0),
    ]
    forecasts = [
        {
            "player_id": p,
            "fixture_id": f,
            "forecast_points": x,
            "issued_at": season_time(1),
        }
        for p, f, x in forecast_values
    ]
    forecasts += [
        {"player_id": 2, "fixture_id": 2, "forecast_points": 8.0},
        {"fixture_id": 6, "forecast_points": 8.0},
    ]
    fixtures.append({"fixture_id": 6, "finished": True})
    latest_forecasts_df = get_latest_forecasts(
        make_input_df(spark, FORECASTS, forecasts),
        make_input_df(spark, FIXTURES, fixtures),
    )
    return build_player_outlooks(
        latest_forecasts_df,
        make_input_df(spark, PLAYERS, [{"player_id": n} for n in (1, 2, 3, 4)]),
    )


@pytest.mark.parametrize(
    ("horizon", "discount", "expected"),
    [
        (5, 0.9, [(1, 1, 18.0), (2, 2, 0.0)]),
        (2**63 - 1, 1, [(1, 1, 30.0), (2, 3, 5.0), (3, 2, 0.0)]),
        (2, 0, [(1, 1, 0.0), (2, 2, 0.0)]),
        (1, 0.9, []),
    ],
)
def test_horizon_starts_at_first_forecast_gameweek_in_league(
    outlooks, horizon, discount, expected
):
    assert (
        to_sorted_tuples(
            build_player_pool(outlooks, horizon, discount),
            "pool_rank",
            "player_id",
            "predicted_points",
        )
        == expected
    )


def test_rejects_invalid_horizon_and_discount(outlooks):
    with pytest.raises(ValueError, match="horizon"):
        build_player_pool(outlooks, horizon=0)
    with pytest.raises(ValueError, match="discount"):
        build_player_pool(outlooks, discount=90)
