"""Filters and transformations for the fixtures table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    when,
)

from formcast.rules import DEFAULT_HORIZON
from formcast.sources.schemas import CLUB_KEY, FIXTURE_KEY


def filter_finished_fixtures(fixtures_df: DataFrame) -> DataFrame:
    """Return the fixtures that have been played."""
    return fixtures_df.filter("finished")


def filter_upcoming_fixtures(fixtures_df: DataFrame) -> DataFrame:
    """Return the unfinished fixtures that have an assigned gameweek."""
    return fixtures_df.filter("NOT finished AND gameweek IS NOT NULL")


def _select_by_venue(home_col: str, away_col: str) -> Column:
    return when(col("was_home"), col(home_col)).otherwise(col(away_col))


def fixture_difficulty() -> Column:
    """Return the home or away difficulty rating, depending on ``was_home``."""
    return _select_by_venue("team_h_difficulty", "team_a_difficulty")


def explode_fixture_sides(fixtures_df: DataFrame) -> DataFrame:
    """Explode each fixture into a home row and an away row in a single scan."""
    return fixtures_df.withColumn("was_home", explode(lit([True, False]))).select(
        *FIXTURE_KEY,
        "was_home",
        "gameweek",
        _select_by_venue("team_h", "team_a").alias("team_id"),
        _select_by_venue("team_a", "team_h").alias("opponent_team"),
        fixture_difficulty().alias("fixture_difficulty"),
    )


def get_upcoming_sides(fixtures_df: DataFrame) -> DataFrame:
    """Return a home row and an away row for each upcoming fixture."""
    return explode_fixture_sides(filter_upcoming_fixtures(fixtures_df))


def build_fixture_outlook(
    teams_df: DataFrame, fixtures_df: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Summarise each club's next ``horizon`` gameweeks, including blanks (no match) and doubles (several matches)."""
    last_gameweek = least(F.max("gameweek"), F.min("gameweek") + (horizon - 1))
    gameweek_ranges_df = (
        filter_upcoming_fixtures(fixtures_df)
        .groupBy("league_id")
        .agg(sequence(F.min("gameweek"), last_gameweek).alias("span"))
    )
    return (
        teams_df.join(gameweek_ranges_df, "league_id")
        .select(*CLUB_KEY, explode("span").alias("gameweek"))
        .join(get_upcoming_sides(fixtures_df), [*CLUB_KEY, "gameweek"], "left")
        .groupBy(*CLUB_KEY, "gameweek")
        .agg(
            count("fixture_id").alias("matches"),
            count_if("was_home").alias("home_matches"),
            sort_array(collect_list("opponent_team")).alias("opponents"),
            avg("fixture_difficulty").alias("mean_difficulty"),
        )
    )
