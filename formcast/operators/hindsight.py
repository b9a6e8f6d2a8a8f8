"""Looking back: how good forecasts were, and what perfect knowledge would have scored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, struct

from formcast.functions.numbers import finite_or_null
from formcast.operators.pool import with_pool_rank
from formcast.operators.selection import fresh_squads
from formcast.operators.versions import keep_latest_per_key
from formcast.session import checkpointed
from formcast.sources.schemas import GAMEWEEK_KEY, PLAYER_MATCH_KEY


def compute_forecast_errors(forecasts: DataFrame, facts: DataFrame) -> DataFrame:
    """Per league and position, compare the last forecast issued before kickoff with the points scored."""
    outcomes = facts.select(
        *PLAYER_MATCH_KEY, "element_type", "kickoff_time", "total_points"
    )
    in_time = forecasts.join(outcomes, PLAYER_MATCH_KEY).filter(
        "issued_at < kickoff_time"
    )
    miss = col("forecast_points") - col("total_points")
    return (
        # Keyed by a struct, this step does not lean on the join's partitioning, so a skewed join can be split.
        keep_latest_per_key(
            in_time.withColumn("match", struct(*PLAYER_MATCH_KEY)),
            ["match"],
            ["issued_at"],
        )
        .filter(finite_or_null(col("forecast_points")).isNotNull())
        .groupBy("league_id", "element_type")
        .agg(
            count("*").alias("matches"),
            avg("forecast_points").alias("mean_forecast"),
            avg("total_points").alias("mean_actual"),
            avg(F.abs(miss)).alias("mae"),
            sqrt(avg(miss * miss)).alias("rmse"),
        )
    )


def select_best_historical_squads(facts: DataFrame) -> DataFrame:
    """The best squad of every league and played gameweek, from real points and the prices of the time."""
    scorers = checkpointed(
        facts.groupBy(*GAMEWEEK_KEY, "player_id", "element_type", "team_id").agg(
            F.sum("total_points").cast("double").alias("predicted_points"),
            F.max("value").alias("cost"),
        )
    )
    return fresh_squads(
        scorers,
        with_pool_rank(scorers.filter("cost IS NOT NULL"), GAMEWEEK_KEY),
        pool_key=GAMEWEEK_KEY,
    )
