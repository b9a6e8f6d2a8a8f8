"""Queries on managers' picks."""

from pyspark.sql import DataFrame, SparkSession

from formcast.jobs import advice
from formcast.jobs.ingest import build_facts_from_export
from formcast.operators import managers, ownership, standings
from formcast.session import create_scratch_dir
from formcast.sources.schemas import CALENDARS, PICKS, PLAYER_SNAPSHOTS, PLAYERS
from formcast.sources.store import StoredTable
from formcast.sources.tables import read_table, read_tables


def current_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's current gameweek, if its calendar has one."""
    return managers.get_current_gameweeks(read_table(spark, data_dir, CALENDARS))


def ingest_current_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each manager's current squad to one row per pick, write the table and read it back."""
    latest_picks_df = advice.read_latest_picks(spark, data_dir)
    return StoredTable(spark, create_scratch_dir(spark), "current_picks").overwrite(
        managers.flatten_picks(latest_picks_df)
    )


def manager_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's current squad, captain and vice-captain, bank balance and estimated free transfers."""
    return advice.read_manager_states(spark, data_dir)


def show_manager_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid manager's current squad as a team sheet."""
    return advice.show_teams(spark, data_dir, create_scratch_dir(spark))


def audit_owned_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each manager's current squad against the game's rules."""
    return managers.audit_squads(
        manager_states(spark, data_dir), read_table(spark, data_dir, PLAYERS)
    )


def manager_gameweek_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual points scored by each manager's lineup in each gameweek."""
    picks_df = read_table(spark, data_dir, PICKS)
    return standings.gameweek_scores(
        ownership.gameweek_lineups(picks_df),
        build_facts_from_export(spark, data_dir),
        picks_df,
    )


def manager_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manager's cumulative season points and exact league rank after each gameweek."""
    return standings.standings(
        standings.season_totals(manager_gameweek_scores(spark, data_dir))
    )


def approx_rank_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the season points needed to reach each league's top 50%, 10% and 1% after each gameweek."""
    return standings.rank_cutoffs(
        standings.season_totals(manager_gameweek_scores(spark, data_dir))
    )


def player_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the managers who own, start and captain each player in each gameweek."""
    return ownership.ownership_by_gameweek(_load_lineups(spark, data_dir))


def manager_transfer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players each manager bought and sold from one gameweek to the next."""
    return ownership.transfer_history(_load_lineups(spark, data_dir))


def manager_purchase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when and at what price each manager bought each player, with the realized or current sale price."""
    picks_df, snapshots_df, players_df = read_tables(
        spark, data_dir, PICKS, PLAYER_SNAPSHOTS, PLAYERS
    )
    return ownership.with_sale_prices(
        ownership.ownership_spells(ownership.gameweek_lineups(picks_df)),
        snapshots_df,
        players_df,
    )


def approx_distinct_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct managers who have ever owned each player."""
    return ownership.distinct_owners(read_table(spark, data_dir, PICKS))


def approx_common_player_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player pairs that co-occur in at least 10% of a league's squads."""
    return ownership.common_pairs(_load_lineups(spark, data_dir))


def _load_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership.gameweek_lineups(read_table(spark, data_dir, PICKS))
