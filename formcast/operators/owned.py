"""Transfer budgets, best lineups and single-swap recommendations for managers' existing squads."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    avg,
    col,
    count_if,
    expr,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from formcast.functions.numbers import array_sum, round_points
from formcast.functions.squads import (
    sorted_player_ids,
    best_lineup,
    sort_by_position,
    meets_position_quotas,
    lineup_points,
    pool_entry_struct,
    spending_limit,
)
from formcast.kernels.swaps import SWAP_COLUMNS, plan_swaps
from formcast.operators.managers import filter_valid, with_squad_details
from formcast.operators.pool import (
    discounted_points,
    build_player_pool,
    has_prediction_within,
)
from formcast.operators.skew import SALT_COLUMN, salt_join_inputs
from formcast.rules import DEFAULT_DISCOUNT, DEFAULT_HORIZON, STANDARD_RULES, Rules
from formcast.session import checkpoint_concurrently
from formcast.sources.schemas import LEAGUE_KEY, MANAGER_KEY, PLAYER_KEY, to_ddl


def compute_transfer_budgets(states_df: DataFrame, pool_df: DataFrame) -> DataFrame:
    """Compute each valid manager's budget. Owned players missing from the pool add nothing to the squad value."""
    valid_states_df = filter_valid(states_df).withColumn(
        "squad_ids", array_distinct("squad_ids")
    )
    return (
        with_squad_details(valid_states_df, pool_df, struct("player_id", "cost"))
        .withColumn("squad_value", array_sum(col("squad.cost")))
        .select(
            *MANAGER_KEY,
            size("squad_ids").cast("bigint").alias("owned_count"),
            sort_array(array_except("squad_ids", "squad.player_id")).alias(
                "missing_ids"
            ),
            "squad_value",
            "bank",
            spending_limit(col("bank"), col("squad_value")).alias("budget"),
            "free_transfers",
        )
    )


def get_complete_squads(
    states_df: DataFrame, pool_df: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the valid states whose players are distinct, are all in the pool and meet the position quotas.

    The players' pool entries are added as ``squad``, sorted by position and rank.
    """
    has_full_squad = (size("squad_ids") == rules.squad_size) & (
        size(array_distinct("squad_ids")) == rules.squad_size
    )
    squads_df = with_squad_details(
        filter_valid(states_df).filter(has_full_squad), pool_df, pool_entry_struct()
    )
    complete_squads_df = squads_df.filter(
        meets_position_quotas(col("squad.element_type"), rules)
    )
    return complete_squads_df.withColumn("squad", sort_by_position(col("squad")))


def select_best_lineups(
    states_df: DataFrame, pool_df: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Select the best starters, captain and vice-captain for each complete squad, without making transfers."""
    lineup = col("lineup")
    return (
        get_complete_squads(states_df, pool_df, rules)
        .withColumn("lineup", best_lineup(col("squad"), rules))
        .select(
            *MANAGER_KEY,
            sorted_player_ids(lineup).alias("xi_ids"),
            sort_array(array_except("squad_ids", "lineup.player_id")).alias(
                "bench_ids"
            ),
            lineup[0]["player_id"].alias("captain_id"),
            lineup[1]["player_id"].alias("vice_captain_id"),
            round_points(lineup_points(lineup)).alias("lineup_points"),
        )
    )


def build_swap_plan(
    states_df: DataFrame,
    outlooks_df: DataFrame,
    num_weeks: int,
    horizon: int = DEFAULT_HORIZON,
    discount: float = DEFAULT_DISCOUNT,
    rules: Rules = STANDARD_RULES,
    managers_per_shard: int = 10_000,
) -> DataFrame:
    """Find the swap that most improves each complete squad's lineup in each of the next ``num_weeks`` gameweeks.

    Each week scores the pool over the horizon starting that week, and carries over the previous week's squad
    and bank. A swap must keep the same position and respect the bank and the club cap. Each league's managers
    are salted into shards and the pool is replicated once per shard, so (sold, bought) player pairs are never
    materialised as rows.
    """
    states_df, outlooks_df = checkpoint_concurrently(
        states_df, outlooks_df.filter(has_prediction_within(horizon))
    )
    squads_df = get_complete_squads(
        states_df, build_player_pool(outlooks_df, horizon, discount), rules
    )
    managers_df = squads_df.select(
        *MANAGER_KEY, "bank", col("squad.player_id").alias("squad_ids")
    )
    start_gameweeks = expr(
        f"sequence(first_gameweek, first_gameweek + {num_weeks - 1})"
    )
    weekly_points = transform(
        start_gameweeks,
        lambda start_gameweek: discounted_points(start_gameweek, horizon, discount),
    )
    pool_df = outlooks_df.withColumn("weekly_points", weekly_points).drop(
        "outlook", "player_name"
    )
    managers_df, pool_df = salt_join_inputs(
        managers_df,
        pool_df,
        LEAGUE_KEY,
        ["entry_id"],
        managers_per_shard,
        sized_like=states_df,
    )

    def plan_shard(shard_managers: pa.Table, shard_pool: pa.Table) -> pa.Table:
        return plan_swaps(shard_managers, shard_pool, rules)

    cogrouped = managers_df.groupBy("league_id", SALT_COLUMN).cogroup(
        pool_df.groupBy("league_id", SALT_COLUMN)
    )
    return cogrouped.applyInArrow(plan_shard, to_ddl(SWAP_COLUMNS))


def aggregate_transfer_demand(swaps_df: DataFrame, pool_df: DataFrame) -> DataFrame:
    """Count the recommended buys and sells of each player, and compute the buyers' mean gain."""
    transfers_df = swaps_df.filter("bought_id IS NOT NULL").selectExpr(
        "league_id",
        "gain",
        "stack(2, bought_id, true, sold_id, false) AS (player_id, is_buy)",
    )
    demand_df = transfers_df.groupBy(*PLAYER_KEY).agg(
        count_if("is_buy").alias("buyers"),
        count_if(~col("is_buy")).alias("sellers"),
        avg(when(col("is_buy"), col("gain"))).alias("mean_buyer_gain"),
    )
    return demand_df.join(pool_df, PLAYER_KEY).selectExpr(
        *PLAYER_KEY,
        "player_name",
        "cost",
        "buyers",
        "sellers",
        "buyers - sellers AS net_transfers",
        "mean_buyer_gain",
    )
