"""DuckDB SQL equivalents of the ``managers`` queries, run against views named after the tables."""

from formcast.plans.facts_sql import MATCH_FACTS_SQL

CURRENT_GAMEWEEKS_SQL = """
SELECT league_id, [e.id FOR e IN events IF e.is_current][1] AS gameweek,
       if(gameweek IS NULL, 'no_current_gameweek', 'ok') AS status
FROM calendars
"""

LATEST_SQUADS_SQL = """
SELECT *, coalesce([p.element FOR p IN picks IF p.element IS NOT NULL], []) AS squad_ids,
       [p.element FOR p IN picks IF p.element IS NOT NULL AND p.is_captain][1] AS captain_id,
       [p.element FOR p IN picks IF p.element IS NOT NULL AND p.is_vice_captain][1] AS vice_captain_id
FROM manager_picks
QUALIFY row_number() OVER (PARTITION BY league_id, entry_id, gameweek ORDER BY fetched_at DESC) = 1
"""

_CURRENT_SQUADS_SQL = f"FROM ({LATEST_SQUADS_SQL}) SEMI JOIN ({CURRENT_GAMEWEEKS_SQL}) USING (league_id, gameweek)"

HOLDINGS_SQL = f"""
SELECT league_id, entry_id, gameweek, pick.element AS player_id, min(slot) <= 11 AS starts,
       bool_or(pick.element IS NOT DISTINCT FROM captain_id) AS is_captain
FROM (SELECT *, unnest(picks) AS pick, generate_subscripts(picks, 1) AS slot FROM ({LATEST_SQUADS_SQL}))
WHERE pick.element IS NOT NULL GROUP BY ALL
"""

CURRENT_PICKS_SQL = f"""
SELECT league_id, entry_id, slot, gameweek, pick.element AS player_id, coalesce(pick.is_captain, false) AS is_captain,
       coalesce(pick.is_vice_captain, false) AS is_vice_captain, entry_history.*
FROM (SELECT *, unnest(picks) AS pick, generate_subscripts(picks, 1) AS slot FROM ({_CURRENT_SQUADS_SQL}))
"""

_STATE_COLUMNS = """
    league_id, entry_id, gameweek, squad_ids, captain_id, vice_captain_id, entry_history.bank AS bank,
    if(entry_history.event_transfers = 0, 2, 1)::BIGINT AS free_transfers,
    if(captain_id IS NULL OR vice_captain_id IS NULL OR bank IS NULL, 'invalid_input', 'ok') AS status
"""

MANAGER_STATES_SQL = f"SELECT {_STATE_COLUMNS} FROM ({_CURRENT_SQUADS_SQL})"
ALL_GAMEWEEK_STATES_SQL = f"SELECT {_STATE_COLUMNS} FROM ({LATEST_SQUADS_SQL})"

_SQUAD_ENTRIES_SQL = f"""
SELECT s.*, player_name, element_type, team, now_cost
FROM (
    SELECT *, unnest(squad_ids) AS player_id, generate_subscripts(squad_ids, 1) AS place FROM ({MANAGER_STATES_SQL})
) s
LEFT JOIN players USING (league_id, player_id)
"""

TEAM_SHEETS_SQL = f"""
SELECT league_id, entry_id,
       row_number() OVER (PARTITION BY league_id, entry_id ORDER BY coalesce(element_type, 9), place) AS line,
       player_id,
       CASE element_type WHEN 1 THEN 'GK' WHEN 2 THEN 'DEF' WHEN 3 THEN 'MID' WHEN 4 THEN 'FWD'
            ELSE '???' END AS position,
       coalesce(player_name, 'ID:' || player_id) AS player_name, coalesce(now_cost, 0) / 10 AS price,
       player_id = captain_id AS is_captain, player_id = vice_captain_id AS is_vice_captain,
       bank / 10 AS bank_millions, free_transfers
FROM ({_SQUAD_ENTRIES_SQL}) WHERE status = 'ok'
"""

SQUAD_AUDIT_SQL = f"""
WITH known AS (
    SELECT league_id, entry_id, player_id, element_type, team, min(place) <= 11 AS starts
    FROM ({_SQUAD_ENTRIES_SQL}) WHERE team IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT league_id, entry_id, count(*) AS known, list_max(map_values(histogram(team))) AS largest_club,
           [{", ".join(f"count(*) FILTER (element_type = {element_type})" for element_type in range(1, 5))}] AS held,
           [{", ".join(f"count(*) FILTER (element_type = {element_type} AND starts)" for element_type in range(1, 5))}] AS xi
    FROM known GROUP BY league_id, entry_id
)
SELECT league_id, entry_id,
       len(squad_ids) = 15 AND list_unique(squad_ids) = 15 AS size_ok,
       coalesce(known, 0) = list_unique(squad_ids) AS known_ok,
       coalesce(held = [2, 5, 5, 3], false) AS quota_ok,
       coalesce(largest_club, 0) <= 3 AS club_cap_ok,
       coalesce(list_sum(xi) = 11 AND xi[1] = 1 AND xi[2] >= 3 AND xi[3] >= 2 AND xi[4] >= 1, false) AS lineup_ok,
       coalesce(captain_id <> vice_captain_id AND list_has_all(squad_ids[:11], [captain_id, vice_captain_id]), false)
           AS armband_ok,
       size_ok AND known_ok AND quota_ok AND club_cap_ok AND lineup_ok AND armband_ok AS is_legal
FROM ({MANAGER_STATES_SQL}) LEFT JOIN counted USING (league_id, entry_id)
"""

GAMEWEEK_SCORES_SQL = f"""
WITH earned AS (
    SELECT league_id, entry_id, gameweek, sum(total_points) FILTER (starts) AS xi,
           sum(total_points) FILTER (starts AND is_captain) AS captain, sum(total_points) FILTER (NOT starts) AS bench
    FROM ({HOLDINGS_SQL}) JOIN ({MATCH_FACTS_SQL}) USING (league_id, gameweek, player_id) GROUP BY ALL
)
SELECT league_id, entry_id, gameweek, coalesce(xi, 0)::BIGINT AS xi_points,
       coalesce(captain, 0)::BIGINT AS captain_points,
       coalesce(bench, 0)::BIGINT AS bench_points, coalesce(entry_history.event_transfers_cost, 0) AS hit_cost,
       xi_points + captain_points - hit_cost AS net_points
FROM ({LATEST_SQUADS_SQL}) LEFT JOIN earned USING (league_id, entry_id, gameweek)
"""

STANDINGS_SQL = f"""
WITH totals AS (
    SELECT league_id, gameweek, entry_id, net_points,
           (sum(net_points) OVER (PARTITION BY league_id, entry_id ORDER BY gameweek))::BIGINT AS season_points
    FROM ({GAMEWEEK_SCORES_SQL})
)
SELECT *, rank() OVER (PARTITION BY league_id, gameweek ORDER BY season_points DESC) AS league_rank,
       count(*) OVER (PARTITION BY league_id, gameweek) AS managers
FROM totals
"""

OWNERSHIP_SQL = f"""
WITH sizes AS (SELECT league_id, gameweek, count(*) AS squads FROM ({LATEST_SQUADS_SQL}) GROUP BY ALL)
SELECT league_id, gameweek, player_id, count(*) AS owners, count(*) FILTER (starts) AS starters,
       count(*) FILTER (is_captain) AS captains, count(*) / max(squads) AS owned_share
FROM ({HOLDINGS_SQL}) JOIN sizes USING (league_id, gameweek) GROUP BY ALL
"""

TRANSFER_HISTORY_SQL = f"""
WITH complete AS (
    SELECT league_id, entry_id, gameweek, list_sort(list_distinct(squad_ids)) AS ids
    FROM ({LATEST_SQUADS_SQL}) WHERE len(ids) = 15
)
SELECT n.league_id, n.entry_id, n.gameweek, [i FOR i IN n.ids IF NOT list_contains(o.ids, i)] AS bought_ids,
       [i FOR i IN o.ids IF NOT list_contains(n.ids, i)] AS sold_ids
FROM complete n JOIN complete o ON o.league_id = n.league_id AND o.entry_id = n.entry_id AND o.gameweek = n.gameweek - 1
WHERE n.ids <> o.ids
"""

PURCHASE_PRICES_SQL = f"""
WITH complete AS (
    SELECT league_id, entry_id, gameweek, list_distinct(squad_ids) AS ids,
           row_number() OVER season AS number, lead(gameweek) OVER season AS next_gameweek
    FROM ({LATEST_SQUADS_SQL}) WHERE len(ids) = 15
    WINDOW season AS (PARTITION BY league_id, entry_id ORDER BY gameweek)
), held AS (
    SELECT *, number - row_number() OVER (PARTITION BY league_id, entry_id, player_id ORDER BY number) AS spell
    FROM (SELECT *, unnest(ids) AS player_id FROM complete)
), spells AS (
    SELECT league_id, entry_id, player_id, min(gameweek) AS bought_gameweek, min(number) = 1 AS is_opening,
           last(next_gameweek ORDER BY number) AS sold_gameweek
    FROM held GROUP BY league_id, entry_id, player_id, spell
), priced AS (
    SELECT spells.*, arg_max(s.now_cost, gameweek) FILTER (gameweek <= bought_gameweek) AS purchase_price,
           arg_max(s.now_cost, gameweek) FILTER (gameweek <= sold_gameweek) AS price_when_sold
    FROM spells LEFT JOIN player_snapshots s USING (league_id, player_id) GROUP BY ALL
)
SELECT priced.* EXCLUDE (price_when_sold), if(sold_gameweek IS NULL, now_cost, price_when_sold) AS market_price,
       CASE WHEN market_price > purchase_price THEN purchase_price + (market_price - purchase_price) // 2
            WHEN market_price <= purchase_price THEN market_price END AS sale_price
FROM priced LEFT JOIN players USING (league_id, player_id)
"""
