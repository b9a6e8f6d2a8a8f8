"""Build the player-match fact table and data quality reports on dropped or misattributed rows."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, max_by, when

from formcast.functions.numbers import sum_or_zero
from formcast.functions.text import parse_decimal
from formcast.operators.fixtures import filter_finished_fixtures
from formcast.operators.leagues import (
    repartition_by_league,
    build_hash_tables,
    probe_hash_table,
)
from formcast.operators.versions import keep_first_per_key, keep_latest_per_key
from formcast.sources import schemas
from formcast.sources.schemas import FIXTURE_KEY, PLAYER_KEY, PLAYER_MATCH_KEY

_CLUB_CODE_KEY = ["league_id", "team_code"]


def deduplicate_histories(histories: DataFrame) -> DataFrame:
    """Keep the most recently fetched row for each player and match, without merging values across versions."""
    return keep_latest_per_key(histories, PLAYER_MATCH_KEY, ["fetched_at"])


def filter_listed_players(df: DataFrame, players: DataFrame) -> DataFrame:
    """Keep the rows whose player is in ``players``."""
    return df.join(players, PLAYER_KEY, "left_semi")


def with_match_context(
    records: DataFrame, players: DataFrame, teams: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Join match records to their player, that player's current club, and their finished fixture.

    Records missing any of the three are dropped. Clubs are joined on ``team_code``, using the lowest id
    when a code is duplicated. Records must be deduplicated, which bounds the row count per league. They
    are shuffled once and stay partitioned by league for downstream windows and aggregations.
    """
    club_lookup = keep_first_per_key(
        repartition_by_league(
            teams.select(*_CLUB_CODE_KEY, *schemas.FACT_CLUB_COLUMNS)
        ),
        _CLUB_CODE_KEY,
        ["team_id"],
    )
    club_lookup = build_hash_tables(
        club_lookup, "clubs", "team_code", schemas.FACT_CLUB_COLUMNS
    )
    player_columns = [
        name for name in schemas.FACT_PLAYER_COLUMNS if name != "player_id"
    ]
    player_lookup = keep_first_per_key(
        repartition_by_league(players.select(*PLAYER_KEY, *player_columns)),
        PLAYER_KEY,
        ["team_code"],
    )
    player_lookup = build_hash_tables(
        player_lookup, "roster", "player_id", player_columns
    )
    fixture_lookup = repartition_by_league(
        filter_finished_fixtures(fixtures).select(
            *FIXTURE_KEY, *schemas.FACT_FIXTURE_COLUMNS
        )
    )
    fixture_lookup = keep_first_per_key(fixture_lookup, FIXTURE_KEY, ["team_h"])
    fixture_lookup = build_hash_tables(
        fixture_lookup, "played", "fixture_id", schemas.FACT_FIXTURE_COLUMNS
    )
    return (
        repartition_by_league(records)
        .join(
            player_lookup.join(club_lookup, "league_id").join(
                fixture_lookup, "league_id"
            ),
            "league_id",
        )
        .withColumn("player", probe_hash_table("roster", "player_id"))
        .withColumn("club", probe_hash_table("clubs", "player.team_code"))
        .withColumn("fixture", probe_hash_table("played", "fixture_id"))
        .filter("club IS NOT NULL AND fixture IS NOT NULL")
        .selectExpr(*records.columns, "player.*", "club.*", "fixture.*")
    )


def match_facts(
    records: DataFrame, players: DataFrame, teams: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Build one fact row per player and finished fixture from deduplicated match records.

    The player's current club, price and availability are applied to every past match, so a transferred
    player's history is attributed to the new club. ``summarize_moved_player_matches`` reports these cases.
    """
    return with_match_context(records, players, teams, fixtures).selectExpr(
        *schemas.FACTS.columns
    )


def summarize_moved_player_matches(facts: DataFrame) -> DataFrame:
    """Summarize, per player and former club, the matches misattributed to the player's current club."""
    played_for = when(col("was_home"), col("team_h")).otherwise(col("team_a"))
    return (
        facts.withColumn("played_for", played_for)
        .filter("played_for != team_id")
        .groupBy(*PLAYER_KEY, "played_for", "team_id")
        .agg(
            count("*").alias("matches"),
            F.min("gameweek").alias("first_gameweek"),
            F.max("gameweek").alias("last_gameweek"),
            sum_or_zero("goals_scored").alias("goals_scored"),
            sum_or_zero("total_points").alias("total_points"),
        )
    )


def audit_tables(
    exported_histories: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    fixtures: DataFrame,
) -> DataFrame:
    """Count the rows dropped by the fact build and the forecast, per league and reason.

    ``exported_histories`` is the raw export: not deduplicated, with decimals still stored as strings. A row
    may be counted under multiple reasons.
    """
    invalid_decimal_checks = [
        isnotnull(name) & parse_decimal(col(name)).isNull()
        for name in schemas.HISTORIES.text_decimals
    ]
    records = exported_histories.groupBy(*PLAYER_MATCH_KEY).agg(
        count("*").alias("fetches"),
        max_by(reduce(or_, invalid_decimal_checks), "fetched_at").alias("has_junk"),
    )
    club_codes = (
        teams.select(*_CLUB_CODE_KEY).distinct().withColumn("listed", lit(True))
    )
    player_flags = players.join(club_codes, _CLUB_CODE_KEY, "left").select(
        *PLAYER_KEY, isnotnull("listed").alias("has_club")
    )
    flagged_records = records.join(player_flags, PLAYER_KEY, "left").join(
        fixtures.select(*FIXTURE_KEY, "finished"), FIXTURE_KEY, "left"
    )

    unscheduled_flags = fixtures.selectExpr(
        "league_id", "NOT finished AND gameweek IS NULL AS unscheduled"
    )
    league_ids = players.select("league_id").union(teams.select("league_id"))
    return (
        flagged_records.unionByName(unscheduled_flags, allowMissingColumns=True)
        .unionByName(league_ids, allowMissingColumns=True)
        .groupBy("league_id")
        .agg(
            sum_or_zero("fetches").alias("history_rows"),
            sum_or_zero(col("fetches") - 1).alias("superseded_rows"),
            (count("fetches") - count("has_club")).alias("unknown_player"),
            count_if(~col("has_club")).alias("unknown_club"),
            (count("fetches") - count("finished")).alias("unknown_fixture"),
            count_if(~col("finished")).alias("unfinished_fixture"),
            count_if("has_junk").alias("junk_decimals"),
            count_if(col("has_club") & col("finished")).alias("fact_rows"),
            count_if("unscheduled").alias("unscheduled_fixtures"),
        )
    )
