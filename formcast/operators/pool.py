"""The player pool: per-fixture forecasts aggregated into one discounted points total per player."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from formcast.functions.numbers import finite_or_null, round_points
from formcast.operators.fixtures import filter_upcoming_fixtures
from formcast.operators.skew import salted_join
from formcast.operators.versions import keep_latest_per_key
from formcast.rules import DEFAULT_DISCOUNT, DEFAULT_HORIZON
from formcast.session import get_num_task_slots
from formcast.sources.schemas import (
    FIXTURE_KEY,
    LEAGUE_KEY,
    PLAYER_KEY,
    PLAYER_MATCH_KEY,
)

REQUESTED_POOL_KEY = ["league_id", "planning"]
_POOL_COLUMNS = [
    "player_id",
    "player_name",
    "predicted_points",
    "cost",
    "element_type",
    "team_id",
]


def get_latest_forecasts(forecasts_df: DataFrame, fixtures_df: DataFrame) -> DataFrame:
    """Return a provider's latest forecast per player and upcoming fixture, as a predictions table.

    If the latest forecast is not finite, the points are null; there is no fallback to an older forecast.
    """
    schedule_df = filter_upcoming_fixtures(fixtures_df).select(*FIXTURE_KEY, "gameweek")
    return (
        keep_latest_per_key(forecasts_df, PLAYER_MATCH_KEY, ["issued_at"])
        .join(schedule_df, FIXTURE_KEY)
        .select(
            *PLAYER_MATCH_KEY,
            "gameweek",
            finite_or_null(col("forecast_points")).alias("predicted_points"),
            "issued_at",
        )
    )


def build_player_outlooks(
    predictions_df: DataFrame,
    players_df: DataFrame,
    pool_key: Sequence[str] = tuple(LEAGUE_KEY),
) -> DataFrame:
    """Build one row per player in ``players_df`` who has predictions, with price, position, club and ``outlook``.

    ``outlook`` is an array of the player's predictions for the rest of the season, sorted by gameweek.
    ``first_gameweek`` is the league's earliest predicted gameweek, including players not in ``players_df``. These rows
    are enough to build a pool for any horizon and discount. Add columns to ``pool_key`` for multiple pools per league.
    """
    player_key = [*pool_key, "player_id"]
    outlooks_df = predictions_df.groupBy(*player_key).agg(
        F.min("gameweek").alias("first_gameweek"),
        sort_array(collect_list(struct("gameweek", "predicted_points"))).alias(
            "outlook"
        ),
    )
    league_first_gameweek = F.min("first_gameweek").over(Window.partitionBy(*pool_key))
    player_details_df = players_df.selectExpr(
        *player_key,
        "player_name",
        "now_cost AS cost",
        "element_type",
        "team AS team_id",
    )
    return outlooks_df.withColumn("first_gameweek", league_first_gameweek).join(
        player_details_df, player_key
    )


def has_prediction_within(horizon: Column | int) -> Column:
    """Check whether a row's ``outlook`` has a prediction in the league's first ``horizon`` gameweeks."""
    return col("outlook")[0]["gameweek"] - col("first_gameweek") < horizon


def discounted_points(
    start_gameweek: Column, horizon: Column | int, discount: Column | float
) -> Column:
    """Sum the points in ``outlook`` over ``horizon`` gameweeks from ``start_gameweek``, discounted per gameweek."""

    def add_discounted(acc: Column, prediction: Column) -> Column:
        weeks_ahead = prediction["gameweek"] - start_gameweek
        discounted_value = when(
            (weeks_ahead >= 0) & (weeks_ahead < horizon),
            prediction["predicted_points"] * F.pow(discount, weeks_ahead),
        )
        return acc + coalesce(discounted_value, lit(0.0))

    return round_points(aggregate("outlook", lit(0.0), add_discounted))


def validate_planning_params(horizon: int, discount: float) -> None:
    """Raise ``ValueError`` unless ``horizon`` is positive and ``discount`` is in [0, 1]."""
    if horizon < 1 or not 0 <= discount <= 1:
        raise ValueError(
            f"Need a positive horizon and a discount from 0 to 1, not {horizon} and {discount}."
        )


def build_player_pool(
    outlooks_df: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    discount: float = DEFAULT_DISCOUNT,
    pool_key: Sequence[str] = tuple(LEAGUE_KEY),
) -> DataFrame:
    """Return each league's players with a prediction within the horizon, ranked by discounted points."""
    validate_planning_params(horizon, discount)
    return _build_ranked_pool(
        outlooks_df.withColumns(
            {"horizon": lit(horizon), "discount": lit(float(discount))}
        ),
        pool_key,
    )


def build_pool_grid(
    outlooks_df: DataFrame, horizons: Sequence[int], discounts: Sequence[float]
) -> DataFrame:
    """Build each league's pool for every combination of the given horizons and discounts."""
    grid_df = outlooks_df.withColumn(
        "horizon", explode(lit(list(horizons)).cast("array<bigint>"))
    )
    grid_df = grid_df.withColumn(
        "discount", explode(lit(list(discounts)).cast("array<double>"))
    )
    return _build_ranked_pool(grid_df, ["league_id", "horizon", "discount"])


def with_planning_key(requests_df: DataFrame) -> DataFrame:
    """Add ``planning``, a string join key combining the horizon and discount.

    Spark normalises floating-point join keys, after which it no longer recognises that the input is
    already partitioned by them.
    """
    return requests_df.withColumn("planning", concat_ws("/", "horizon", "discount"))


def build_requested_pools(outlooks_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Build one pool per requested combination of league, horizon and discount, keyed by ``REQUESTED_POOL_KEY``."""
    planning_params_df = with_planning_key(
        requests_df.select("league_id", "horizon", "discount").dropna()
    ).distinct()
    joined_df = salted_join(
        planning_params_df,
        outlooks_df,
        LEAGUE_KEY,
        ["planning"],
        "inner",
        rows_per_shard=1000,
    )
    return _build_ranked_pool(
        joined_df.repartition(
            get_num_task_slots(joined_df.sparkSession), *REQUESTED_POOL_KEY
        ),
        REQUESTED_POOL_KEY,
    )


def with_pool_rank(pool_df: DataFrame, pool_key: Sequence[str]) -> DataFrame:
    """Add ``pool_rank``, the 1-based rank within each pool, ordered by points descending and then player ID."""
    rank_window = Window.partitionBy(*pool_key).orderBy(
        desc("predicted_points"), "player_id"
    )
    return pool_df.withColumn(
        "pool_rank", row_number().over(rank_window).cast("bigint")
    )


def get_pareto_optimal_players(pool_df: DataFrame) -> DataFrame:
    """Return the players on the Pareto frontier of price and points within each league and position.

    Uses a running maximum by ascending price: a player qualifies if best at their price and better than all cheaper ones.
    """
    price_window = Window.partitionBy("league_id", "element_type").orderBy("cost")
    max_points = F.max("predicted_points")
    running_max_df = pool_df.withColumns(
        {
            "best_for_price": max_points.over(
                price_window.rangeBetween(Window.unboundedPreceding, 0)
            ),
            "best_for_less": max_points.over(
                price_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    frontier_df = running_max_df.filter(
        "predicted_points = best_for_price AND predicted_points IS DISTINCT FROM best_for_less"
    )
    return frontier_df.select(
        *PLAYER_KEY,
        "element_type",
        "player_name",
        "team_id",
        "cost",
        "predicted_points",
    )


def _build_ranked_pool(outlooks_df: DataFrame, pool_key: Sequence[str]) -> DataFrame:
    first_gameweek = col("first_gameweek")
    pool_df = (
        outlooks_df.filter(has_prediction_within(col("horizon")))
        .withColumn(
            "predicted_points",
            discounted_points(first_gameweek, col("horizon"), col("discount")),
        )
        .select(*pool_key, *_POOL_COLUMNS)
    )
    return with_pool_rank(pool_df, pool_key)
