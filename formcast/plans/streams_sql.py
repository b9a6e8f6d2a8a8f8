"""DuckDB SQL for the final output of streams with no batch equivalent, run against views named after the tables."""

from formcast.operators.player_form import PLAYER_FORM
from formcast.plans.form_sql import PLAYER_FORM_SQL
from formcast.plans.managers_sql import (
    CURRENT_GAMEWEEKS_SQL,
    GAMEWEEK_SCORES_SQL,
    ALL_GAMEWEEK_STATES_SQL,
)

CURRENT_FORM_SQL = f"""
SELECT league_id, player_id, gameweek,
       count(*) OVER (PARTITION BY league_id, player_id ORDER BY gameweek RANGE 4 PRECEDING) AS matches,
       {", ".join(PLAYER_FORM.names)}
FROM ({PLAYER_FORM_SQL})
QUALIFY row_number() OVER (PARTITION BY league_id, player_id ORDER BY gameweek DESC) = 1
"""

LIVE_SCORES_SQL = f"FROM ({GAMEWEEK_SCORES_SQL}) SEMI JOIN ({CURRENT_GAMEWEEKS_SQL}) USING (league_id, gameweek)"

FEED_LATENESS_SQL = """
WITH fetches AS (
    SELECT DISTINCT league_id, player_id, fixture_id, fetched_at, epoch_us(fetched_at) - epoch_us(kickoff_time) AS delay
    FROM player_histories
)
SELECT league_id, to_timestamp(floor(epoch_us(fetched_at) / 86400e6) * 86400) AS day_start, count(*) AS fetches,
       count(*) FILTER (delay > 72 * 3600e6) AS late_fetches, floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds
FROM fetches GROUP BY ALL
"""

LAST_KNOWN_STATES_SQL = f"""
FROM ({ALL_GAMEWEEK_STATES_SQL}) QUALIFY gameweek = max(gameweek) OVER (PARTITION BY league_id, entry_id)
"""

CURRENT_OWNERSHIP_SQL = f"""
SELECT league_id, player_id, count(DISTINCT entry_id) AS owners,
       count(DISTINCT entry_id) FILTER (player_id = captain_id) AS captains
FROM (SELECT *, unnest(squad_ids) AS player_id FROM ({LAST_KNOWN_STATES_SQL})) GROUP BY ALL
"""
