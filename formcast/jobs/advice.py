"""Jobs that answer squad requests, recommend transfers and build managers' team sheets.

Picks and calendars are read from ``picks_dir`` if provided, and otherwise from ``data_dir``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formcast.jobs.forecast import read_predictions
from formcast.operators import managers
from formcast.operators.pool import build_player_outlooks
from formcast.operators.requests import parse_requests
from formcast.operators.selection import (
    ANSWER_COLUMNS,
    answer_requests,
    fresh_squads,
    manager_transfers,
)
from formcast.operators.sheets import manager_sheets, squad_lines, transfer_moves
from formcast.session import checkpointed, run_concurrently
from formcast.sources.schemas import CALENDARS, MANAGER_KEY, PICKS, PLAYERS, REQUESTS
from formcast.sources.store import StoredTable
from formcast.sources.tables import is_partitioned, read_table, read_tables

ANSWERS = "squad_answers"
REQUEST_SHEETS = "request_sheets"
INVALID_REQUESTS = "quarantined_requests"
RECOMMENDATIONS = "transfer_recommendations"
RECOMMENDED_SHEETS = "manager_sheets"
RECOMMENDED_MOVES = "transfer_moves"
LEAGUE_SHEETS = "squad_sheets"
TEAM_SHEETS = "team_sheets"
INVALID_MANAGERS = "invalid_managers"

REQUEST_ANSWER_COLUMNS = ["request_id", "league_id", "mode", *ANSWER_COLUMNS]


def read_latest_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each manager's latest picks for the current gameweek, pruning gameweek partitions if there are any."""
    picks, calendars = read_tables(spark, data_dir, PICKS, CALENDARS)
    if is_partitioned(spark, data_dir, PICKS):
        picks = managers.prune_to_current_gameweeks(picks, calendars)
    return managers.get_current_fetches(picks, calendars)


def read_manager_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every manager in the directory's picks table."""
    return managers.build_manager_states(read_latest_picks(spark, data_dir)).drop(
        "fetched_at"
    )


def read_player_forecasts(
    spark: SparkSession, forecast_dir: str, data_dir: str
) -> DataFrame:
    """Return every listed player's upcoming predictions, used to build player pools."""
    return build_player_outlooks(
        read_predictions(spark, forecast_dir, data_dir),
        read_table(spark, data_dir, PLAYERS),
    )


def validate_requests(
    requests: DataFrame, states: DataFrame, output_dir: str
) -> DataFrame:
    """Parse requests and quarantine the invalid ones with a reason. Return all parsed requests, valid or not."""
    parsed = checkpointed(parse_requests(requests, states))
    invalid_requests = managers.filter_invalid(parsed).select(
        "request_id", "league_id", "mode", "reason"
    )
    StoredTable(requests.sparkSession, output_dir, INVALID_REQUESTS).insert_new(
        invalid_requests, ["request_id"]
    )
    return parsed.drop("reason")


def optimize(
    spark: SparkSession,
    request_dir: str,
    forecast_dir: str,
    data_dir: str,
    output_dir: str,
    picks_dir: str = "",
) -> DataFrame:
    """Compute the best squad or transfers for every request and overwrite the answers table.

    The job fails fast if forecasts are missing. Invalid or infeasible requests are only reported with a status.
    """
    answers = _build_answers(
        spark, request_dir, forecast_dir, data_dir, output_dir, picks_dir or data_dir
    )
    return StoredTable(spark, output_dir, ANSWERS).overwrite(
        answers.select(*REQUEST_ANSWER_COLUMNS)
    )


def request_sheets(
    spark: SparkSession,
    request_dir: str,
    forecast_dir: str,
    data_dir: str,
    output_dir: str,
    picks_dir: str = "",
) -> DataFrame:
    """Like ``optimize``, but write each answer as a squad sheet with one row per player."""
    answers = _build_answers(
        spark, request_dir, forecast_dir, data_dir, output_dir, picks_dir or data_dir
    )
    sheet_rows = squad_lines(answers, read_table(spark, data_dir, PLAYERS)).select(
        "request_id",
        "line",
        "league_id",
        "is_starter",
        "player_id",
        "position",
        "player_name",
        "price",
        "predicted_points",
        "tag",
        "total_predicted_points",
        "transfers_made",
        "hit_cost",
    )
    return StoredTable(spark, output_dir, REQUEST_SHEETS).overwrite(sheet_rows)


def recommend_transfers(
    states: DataFrame, pool: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the recommendations table with every manager's best transfers."""
    answers = manager_transfers(states, pool).select(*MANAGER_KEY, *ANSWER_COLUMNS)
    return StoredTable(states.sparkSession, output_dir, RECOMMENDATIONS).overwrite(
        answers
    )


def recommend_with_sheets(
    states: DataFrame, players: DataFrame, pool: DataFrame, output_dir: str
) -> DataFrame:
    """Like ``recommend_transfers``, but also overwrite the corresponding manager sheets and transfer moves tables."""
    spark = states.sparkSession
    answers = checkpointed(manager_transfers(states, pool))
    tables = {
        RECOMMENDATIONS: answers.select(*MANAGER_KEY, *ANSWER_COLUMNS),
        RECOMMENDED_SHEETS: manager_sheets(answers, players),
        RECOMMENDED_MOVES: transfer_moves(answers, players, MANAGER_KEY),
    }
    write_tasks = [
        partial(StoredTable(spark, output_dir, name).overwrite, df)
        for name, df in tables.items()
    ]
    return run_concurrently(spark, *write_tasks)[0]


def recommend_squads(players: DataFrame, pool: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the squad sheets table with each league's best squad built from scratch."""
    sheet_rows = squad_lines(fresh_squads(players, pool), players).select(
        "league_id",
        "line",
        "is_starter",
        "player_id",
        "player_name",
        "element_type",
        "team_id",
        "cost",
        "predicted_points",
        "tag",
        "total_predicted_points",
    )
    return StoredTable(players.sparkSession, output_dir, LEAGUE_SHEETS).overwrite(
        sheet_rows
    )


def show_teams(
    spark: SparkSession, data_dir: str, output_dir: str, picks_dir: str = ""
) -> DataFrame:
    """Overwrite and return the team sheets of all valid managers, writing invalid managers to a separate table."""
    states = checkpointed(read_manager_states(spark, picks_dir or data_dir))
    sheets = managers.build_team_sheets(states, read_table(spark, data_dir, PLAYERS))
    stored_sheets, _ = run_concurrently(
        spark,
        partial(StoredTable(spark, output_dir, TEAM_SHEETS).overwrite, sheets),
        partial(
            StoredTable(spark, output_dir, INVALID_MANAGERS).overwrite,
            managers.filter_invalid(states),
        ),
    )
    return stored_sheets


def _build_answers(
    spark: SparkSession,
    request_dir: str,
    forecast_dir: str,
    data_dir: str,
    output_dir: str,
    picks_dir: str,
) -> DataFrame:
    forecasts = read_player_forecasts(spark, forecast_dir, data_dir)
    parsed = validate_requests(
        read_table(spark, request_dir, REQUESTS),
        read_manager_states(spark, picks_dir),
        output_dir,
    )
    return answer_requests(parsed, forecasts)
