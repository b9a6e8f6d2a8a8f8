"""Opponent-adjusted attack and defence ratings for clubs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform_values,
    when,
)

from formcast.sources.schemas import CLUB_KEY, FIXTURE_KEY


def aggregate_head_to_head(facts_df: DataFrame) -> DataFrame:
    """Aggregate match counts and goals per club and opponent, excluding matches with a null or negative score."""
    results_df = (
        facts_df.groupBy(*FIXTURE_KEY, "team_h", "team_a")
        .agg(
            F.max("team_h_score").alias("home_goals"),
            F.max("team_a_score").alias("away_goals"),
        )
        .filter("home_goals >= 0 AND away_goals >= 0")
    )
    sides_df = results_df.selectExpr(
        "league_id",
        """stack(2, team_h, team_a, home_goals, away_goals,
                    team_a, team_h, away_goals, home_goals) AS (team_id, opponent, goals_for, goals_against)""",
    )
    return sides_df.groupBy(*CLUB_KEY, "opponent").agg(
        count("*").alias("matches"),
        *[F.sum(name).alias(name) for name in ("goals_for", "goals_against")],
    )


def fit_club_ratings(facts_df: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit club ratings by iterative proportional fitting. Higher attack and lower defence ratings are better.

    Attack is goals scored divided by the opponents' summed defence, and defence is goals conceded divided by
    their summed attack, both with add-one smoothing. Facts are first aggregated to one row per league holding
    its clubs' head-to-head counts, so the iterations run as an array fold within that row and need no shuffle.
    """
    sum_cols = ["matches", "goals_for", "goals_against"]
    clubs_df = (
        aggregate_head_to_head(facts_df)
        .groupBy(*CLUB_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in sum_cols],
            sort_array(collect_list(struct("opponent", "matches"))).alias("met"),
        )
    )
    club_entry = struct("team_id", struct(*sum_cols, "met"))
    leagues_df = clubs_df.groupBy("league_id").agg(
        map_from_entries(collect_list(club_entry)).alias("clubs")
    )

    def compute_ratings(goals_field: str, opponent_ratings: Column) -> Column:
        def compute_club_rating(_: Column, club: Column) -> Column:
            expected_goals = aggregate(
                club["met"],
                lit(1.0),
                lambda acc, matchup: acc
                + matchup["matches"] * opponent_ratings[matchup["opponent"]],
            )
            return (club[goals_field] + 1) / expected_goals

        return transform_values("clubs", compute_club_rating)

    def to_ratings_struct(attack: Column, defence: Column) -> Column:
        return struct(attack.alias("attack"), defence.alias("defence"))

    def update_ratings(ratings: Column, step: Column) -> Column:
        attack_update = to_ratings_struct(
            compute_ratings("goals_for", ratings["defence"]), ratings["defence"]
        )
        defence_update = to_ratings_struct(
            ratings["attack"], compute_ratings("goals_against", ratings["attack"])
        )
        return when(step % 2 == 1, attack_update).otherwise(defence_update)

    initial_ratings = transform_values("clubs", lambda _, __: lit(1.0)).cast(
        "map<bigint,double>"
    )
    fitted_ratings = aggregate(
        sequence(lit(1), lit(2 * iterations)),
        to_ratings_struct(initial_ratings, initial_ratings),
        update_ratings,
    )
    return (
        leagues_df.withColumn("fitted", fitted_ratings)
        .select("league_id", "fitted", explode("clubs").alias("team_id", "club"))
        .selectExpr(
            *CLUB_KEY,
            *[f"club.{name}" for name in sum_cols],
            "fitted.attack[team_id] AS attack",
            "fitted.defence[team_id] AS defence",
        )
    )
