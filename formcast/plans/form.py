"""Queries on player and club form."""

from pyspark.sql import DataFrame, SparkSession

from formcast.jobs.ingest import build_facts_from_export
from formcast.operators import club_form
from formcast.operators.player_form import (
    PLAYER_FORM,
    PLAYER_VENUE_FORM,
    get_top_form_players,
)
from formcast.operators.rolling import compute_means_by_period
from formcast.sources.schemas import CLUB_KEY, PLAYER_KEY, PLAYER_MATCH_KEY


def rolling_means_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means of five key statistics over two, three and five gameweeks for each player-match."""
    statistics = ["total_points", "goals_scored", "assists", "minutes", "bps"]
    means_df = compute_means_by_period(
        build_facts_from_export(spark, data_dir),
        PLAYER_KEY,
        statistics,
        periods=[2, 3, 5],
    )
    return means_df.selectExpr(
        *PLAYER_MATCH_KEY,
        "period",
        "gameweek",
        *[f"mean_{name}" for name in statistics],
    )


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's five-gameweek rolling form at every match."""
    return PLAYER_FORM.add_to(build_facts_from_export(spark, data_dir)).selectExpr(
        *PLAYER_MATCH_KEY, "gameweek", *PLAYER_FORM.names
    )


def player_venue_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's five-gameweek rolling home or away form at every match."""
    form_df = PLAYER_VENUE_FORM.add_to(build_facts_from_export(spark, data_dir))
    return form_df.selectExpr(
        *PLAYER_MATCH_KEY, "gameweek", "was_home", *PLAYER_VENUE_FORM.names
    )


def top_form_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players in each league by current form."""
    return get_top_form_players(build_facts_from_export(spark, data_dir))


def team_gameweek_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goals and expected goals, for and against, by club, gameweek and venue."""
    return club_form.aggregate_club_totals(build_facts_from_export(spark, data_dir))


def team_position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goals and expected goals, for and against, by club, gameweek, venue and position."""
    return club_form.aggregate_club_totals(
        build_facts_from_export(spark, data_dir), by=["element_type"]
    )


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's five-gameweek rolling form."""
    return club_form.CLUB_FORM.by_gameweek(team_gameweek_stats(spark, data_dir))


def team_venue_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's five-gameweek rolling home or away form."""
    form = club_form.CLUB_VENUE_FORM
    return form.add_to(team_gameweek_stats(spark, data_dir)).selectExpr(
        *CLUB_KEY, "gameweek", "was_home", *form.names
    )


def team_position_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's five-gameweek rolling form by player position."""
    return club_form.CLUB_POSITION_FORM.by_gameweek(
        team_position_stats(spark, data_dir)
    )


def opponent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the opponent's form for each player-match: overall, at its venue and in the player's position."""
    facts_df = build_facts_from_export(spark, data_dir).select(
        "player_id", "fixture_id", *club_form.CLUB_FACT_COLUMNS
    )
    return club_form.with_match_day_form(facts_df).selectExpr(
        *PLAYER_MATCH_KEY,
        "gameweek",
        "opponent_team",
        "was_home",
        "element_type",
        *club_form.OPPONENT_FEATURES,
    )
