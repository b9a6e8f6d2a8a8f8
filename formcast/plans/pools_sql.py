"""DuckDB SQL equivalents of the ``pools`` queries, run against views named after the tables."""

from formcast.plans.facts_sql import MATCH_FACTS_SQL
from formcast.plans.managers_sql import MANAGER_STATES_SQL

LATEST_FORECASTS_SQL = """
SELECT DISTINCT league_id, player_id, fixture_id, gameweek,
       CASE WHEN isfinite(forecast_points) THEN forecast_points END AS predicted_points, issued_at
FROM outside_forecasts JOIN fixtures USING (league_id, fixture_id)
WHERE NOT finished AND gameweek IS NOT NULL
QUALIFY issued_at = max(issued_at) OVER (PARTITION BY league_id, player_id, fixture_id)
"""


def pool_sql(horizon: int, discount: float) -> str:
    """Build the query for each league's player pool with the given horizon and discount factor."""
    return f"""
WITH ahead AS (
    SELECT *, gameweek - min(gameweek) OVER (PARTITION BY league_id) AS weeks FROM ({LATEST_FORECASTS_SQL})
), valued AS (
    SELECT league_id, player_id, round(coalesce(sum(predicted_points * pow({discount}::DOUBLE, weeks)), 0), 6) AS points
    FROM ahead WHERE weeks < {horizon} GROUP BY ALL
)
SELECT league_id, player_id, player_name, points AS predicted_points, now_cost AS cost, element_type, team AS team_id,
       row_number() OVER (PARTITION BY league_id ORDER BY points DESC, player_id) AS pool_rank
FROM valued JOIN players USING (league_id, player_id)
"""


PLAYER_POOL_SQL = pool_sql(5, 0.9)

POOL_SWEEP_SQL = " UNION ALL ".join(
    f"""SELECT league_id, {horizon}::BIGINT AS horizon, {discount_percent}::BIGINT AS discount_percent,
               player_id, predicted_points, pool_rank
        FROM ({pool_sql(horizon, discount_percent / 100)})"""
    for horizon in (1, 3, 5)
    for discount_percent in (80, 90, 100)
)

PARETO_OPTIMAL_PLAYERS_SQL = f"""
WITH pool AS ({PLAYER_POOL_SQL})
SELECT league_id, player_id, element_type, player_name, team_id, cost, predicted_points FROM pool p
WHERE NOT EXISTS (
    FROM pool o WHERE o.league_id = p.league_id AND o.element_type = p.element_type
    AND o.cost <= p.cost AND o.predicted_points >= p.predicted_points
    AND (o.cost < p.cost OR o.predicted_points > p.predicted_points)
)
"""

FORECAST_ACCURACY_SQL = f"""
SELECT f.league_id, element_type, count(*) AS matches, avg(forecast_points) AS mean_forecast,
       avg(total_points) AS mean_actual, avg(abs(forecast_points - total_points)) AS mae,
       sqrt(avg(pow(forecast_points - total_points, 2))) AS rmse
FROM ({MATCH_FACTS_SQL}) f
ASOF JOIN outside_forecasts o ON o.league_id = f.league_id AND o.player_id = f.player_id
     AND o.fixture_id = f.fixture_id AND f.kickoff_time > o.issued_at
WHERE isfinite(forecast_points) GROUP BY ALL
"""

TRANSFER_BUDGETS_SQL = f"""
WITH states AS (FROM ({MANAGER_STATES_SQL}) WHERE status = 'ok'), priced AS (
    SELECT league_id, entry_id, sum(cost) AS worth, list(player_id ORDER BY player_id) FILTER (cost IS NULL) AS missing
    FROM (SELECT league_id, entry_id, unnest(list_distinct(squad_ids)) AS player_id FROM states)
    LEFT JOIN ({PLAYER_POOL_SQL}) USING (league_id, player_id) GROUP BY ALL
)
SELECT league_id, entry_id, list_unique(squad_ids)::BIGINT AS owned_count, coalesce(missing, []) AS missing_ids,
       coalesce(worth, 0)::BIGINT AS squad_value, bank, squad_value + bank AS budget, free_transfers
FROM states LEFT JOIN priced USING (league_id, entry_id)
"""

_COMPLETE_SQUADS_SQL = f"""
WITH listed AS (
    SELECT league_id, entry_id, bank, unnest(list_distinct(squad_ids)) AS player_id
    FROM ({MANAGER_STATES_SQL}) WHERE status = 'ok' AND len(squad_ids) = 15
)
SELECT * FROM listed JOIN ({PLAYER_POOL_SQL}) USING (league_id, player_id)
QUALIFY list_sort(list(element_type) OVER (PARTITION BY league_id, entry_id))
        = [1, 1, 2, 2, 2, 2, 2, 3, 3, 3, 3, 3, 4, 4, 4]
"""

BEST_LINEUPS_SQL = f"""
WITH sure AS (
    SELECT *, row_number() OVER (PARTITION BY league_id, entry_id, element_type ORDER BY pool_rank)
              <= [1, 3, 2, 1][element_type] AS certain
    FROM ({_COMPLETE_SQUADS_SQL})
), placed AS (
    SELECT *, certain OR element_type > 1
              AND row_number() OVER (PARTITION BY league_id, entry_id, certain OR element_type = 1
                                     ORDER BY pool_rank) <= 4 AS starts
    FROM sure
)
SELECT league_id, entry_id, list(player_id ORDER BY player_id) FILTER (starts) AS xi_ids,
       list(player_id ORDER BY player_id) FILTER (NOT starts) AS bench_ids,
       (list(player_id ORDER BY pool_rank) FILTER (starts))[1] AS captain_id,
       (list(player_id ORDER BY pool_rank) FILTER (starts))[2] AS vice_captain_id,
       round(sum(predicted_points) FILTER (starts) + max(predicted_points), 6) AS lineup_points
FROM placed GROUP BY league_id, entry_id
"""

# Brute-force search: score every valid swap in every formation.
BEST_SWAPS_SQL = f"""
WITH owned AS ({_COMPLETE_SQUADS_SQL}), present AS ({BEST_LINEUPS_SQL}), squads AS (
    SELECT league_id, entry_id, bank, list(player_id) AS ids, list(team_id) AS clubs,
           list({{'kind': element_type, 'loss': -predicted_points, 'id': player_id}}) AS members
    FROM owned GROUP BY ALL
), tried AS (
    SELECT q.league_id, q.entry_id, s.player_id AS sold_id, b.player_id AS bought_id,
           q.bank + s.cost - b.cost AS left_over,
           [-m.loss FOR m IN list_sort(list_append(
               [k FOR k IN members IF k.id <> s.player_id],
               {{'kind': b.element_type, 'loss': -b.predicted_points, 'id': b.player_id}}))] AS p
    FROM squads q JOIN owned s USING (league_id, entry_id)
    JOIN ({PLAYER_POOL_SQL}) b ON b.league_id = q.league_id AND b.element_type = s.element_type
    WHERE left_over >= 0 AND NOT list_contains(ids, b.player_id)
      AND len([c FOR c IN clubs IF c = b.team_id]) - (s.team_id = b.team_id)::INT < 3
), scored AS (
    SELECT *, round(list_max(p) + p[1] + greatest({
        ", ".join(
            f"list_sum(p[3:{2 + defenders}]) + list_sum(p[8:{7 + midfielders}]) + list_sum(p[13:{22 - defenders - midfielders}])"
            for defenders in (3, 4, 5)
            for midfielders in (2, 3, 4, 5)
            if 1 <= 10 - defenders - midfielders <= 3
        )
    }), 6) AS points_after
    FROM tried
), best AS (
    SELECT league_id, entry_id, sold_id, bought_id, left_over, points_after,
           round(points_after - lineup_points, 6) AS won
    FROM scored JOIN present USING (league_id, entry_id) WHERE won > 0
    QUALIFY row_number() OVER (PARTITION BY league_id, entry_id ORDER BY won DESC, sold_id, bought_id) = 1
)
SELECT league_id, entry_id, sold_id, bought_id, coalesce(won, 0) AS gain,
       coalesce(points_after, lineup_points) AS lineup_points, coalesce(left_over, bank) AS bank_after
FROM present JOIN squads USING (league_id, entry_id) LEFT JOIN best USING (league_id, entry_id)
"""

TRANSFER_DEMAND_SQL = f"""
WITH moves AS (SELECT *, unnest([sold_id, bought_id]) AS player_id FROM ({BEST_SWAPS_SQL}))
SELECT league_id, player_id, player_name, cost, count(*) FILTER (player_id = bought_id) AS buyers,
       count(*) FILTER (player_id = sold_id) AS sellers, buyers - sellers AS net_transfers,
       avg(gain) FILTER (player_id = bought_id) AS mean_buyer_gain
FROM moves JOIN ({PLAYER_POOL_SQL}) USING (league_id, player_id) GROUP BY league_id, player_id, player_name, cost
"""
