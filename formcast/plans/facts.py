"""Queries on the exported players, clubs, fixtures and histories."""

from pyspark.sql import DataFrame, SparkSession

from formcast.jobs import ingest
from formcast.operators import facts, fixtures, ratings
from formcast.session import create_scratch_dir
from formcast.sources.schemas import FIXTURES, HISTORIES, PLAYERS, TEAMS
from formcast.sources.tables import read_export, read_table, read_tables


def latest_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each match record, with decimal strings cast to numbers."""
    return facts.deduplicate_histories(read_table(spark, data_dir, HISTORIES))


def build_match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the player-match fact table, then read it back."""
    return ingest.build_facts(spark, data_dir, create_scratch_dir(spark))


def csv_tables_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table after round-tripping the four source tables through CSV."""
    csv_dir = create_scratch_dir(spark)
    ingest.export_csv(spark, data_dir, csv_dir)
    return ingest.build_facts_from_csv(spark, csv_dir)


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by the fact build and the forecast, by league and reason."""
    dimension_dfs = read_tables(spark, data_dir, PLAYERS, TEAMS, FIXTURES)
    return facts.audit_tables(read_export(spark, data_dir, HISTORIES), *dimension_dfs)


def moved_player_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize matches attributed to a player's current club but played for a different one."""
    return facts.summarize_moved_player_matches(
        ingest.build_facts_from_export(spark, data_dir)
    )


def club_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each club's attack and defence ratings, adjusted for opponent strength."""
    return ratings.fit_club_ratings(ingest.build_facts_from_export(spark, data_dir))


def upcoming_fixture_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one home row and one away row for each scheduled, unfinished fixture."""
    return fixtures.get_upcoming_sides(read_table(spark, data_dir, FIXTURES))


def fixture_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each club's next five gameweeks: opponents, difficulty, and blank and double gameweeks."""
    return fixtures.build_fixture_outlook(
        *read_tables(spark, data_dir, TEAMS, FIXTURES)
    )
