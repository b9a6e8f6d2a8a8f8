"""Player form: rolling means of recent match statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from formcast.operators.rolling import RollingMeans
from formcast.sources.schemas import PLAYER_KEY

# The match statistics that make up a player's form.
PLAYER_STATISTICS = (
    "total_points",
    "bps",
    "influence",
    "creativity",
    "threat",
    "expected_goal_involvements",
    "expected_goals_conceded",
    "goals_scored",
    "assists",
    "clean_sheets",
    "goals_conceded",
    "own_goals",
    "penalties_saved",
    "penalties_missed",
    "yellow_cards",
    "red_cards",
)

PLAYER_FORM = RollingMeans(PLAYER_KEY, PLAYER_STATISTICS)
PLAYER_VENUE_FORM = RollingMeans(
    [*PLAYER_KEY, "was_home"], PLAYER_STATISTICS, suffix="home_away"
)


def get_top_form_players(facts_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each league's ``top_n`` players by mean points over their own last five gameweeks, lowest ID first on ties."""
    rolling_points = RollingMeans(PLAYER_KEY, ["total_points"])
    latest_form_df = rolling_points.at_present(
        facts_df, carry=["player_name", "team_id"]
    ).withColumnRenamed(rolling_points.names[0], "form")
    rank = row_number().over(
        Window.partitionBy("league_id").orderBy(desc("form"), "player_id")
    )
    top_players_df = latest_form_df.withColumn("form_rank", rank).filter(
        col("form_rank") <= top_n
    )
    return top_players_df.withColumn(
        "form_rank", col("form_rank").cast("bigint")
    ).select(
        "league_id",
        "form_rank",
        "player_id",
        "player_name",
        "team_id",
        "gameweek",
        "matches",
        "form",
    )
