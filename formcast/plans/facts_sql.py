"""DuckDB SQL reference implementations of the ``facts`` queries, run against views named after the tables."""

from formcast.sources import schemas


def decimal_sql(text_expr: str) -> str:
    """Return a SQL expression that parses a decimal string as DOUBLE, or NULL if it is invalid."""
    return f"CASE WHEN regexp_full_match({text_expr}, ' *-?[0-9]+([.][0-9]+)? *') THEN CAST({text_expr} AS DOUBLE) END"


def facts_sql(
    histories_sql: str, players_sql: str, teams_sql: str, fixtures_sql: str
) -> str:
    """Return a query that joins four typed tables, each given as a subquery, into the fact table."""
    columns = [
        *[f"p.{name}" for name in ("league_id", *schemas.FACT_PLAYER_COLUMNS)],
        *[f"h.{name}" for name in (*schemas.FACT_MATCH_COLUMNS, "fixture_id")],
        *[f"t.{name}" for name in schemas.FACT_CLUB_COLUMNS],
        *[f"f.{name}" for name in schemas.FACT_FIXTURE_COLUMNS],
    ]
    return f"""
SELECT {", ".join(columns)}
FROM ({histories_sql}) h
JOIN ({players_sql}) p ON p.league_id = h.league_id AND p.player_id = h.player_id
JOIN ({teams_sql}) t ON t.league_id = p.league_id AND t.team_code = p.team_code
JOIN ({fixtures_sql}) f ON f.league_id = h.league_id AND f.fixture_id = h.fixture_id AND f.finished
QUALIFY t.team_id = min(t.team_id) OVER (PARTITION BY t.league_id, t.team_code)
"""


_HISTORY_DECIMALS = schemas.HISTORIES.text_decimals

LATEST_HISTORIES_SQL = f"""
SELECT DISTINCT * REPLACE ({", ".join(f"{decimal_sql(name)} AS {name}" for name in _HISTORY_DECIMALS)})
FROM player_histories
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY league_id, player_id, fixture_id)
"""

TYPED_PLAYERS_SQL = f"""
SELECT * EXCLUDE (news_added, transfers_in, transfers_out)
       REPLACE ({decimal_sql("selected_by_percent")} AS selected_by_percent)
FROM players
"""

MATCH_FACTS_SQL = facts_sql(
    LATEST_HISTORIES_SQL, TYPED_PLAYERS_SQL, "FROM teams", "FROM fixtures"
)

TABLE_AUDIT_SQL = f"""
WITH leagues AS (
    SELECT league_id FROM player_histories UNION SELECT league_id FROM players
    UNION SELECT league_id FROM teams UNION SELECT league_id FROM fixtures
), latest AS (
    SELECT DISTINCT * FROM player_histories
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY league_id, player_id, fixture_id)
)
SELECT league_id,
    (SELECT count(*) FROM player_histories WHERE league_id = l.league_id) AS history_rows,
    (SELECT count(*) FROM player_histories WHERE league_id = l.league_id)
        - (SELECT count(*) FROM latest WHERE league_id = l.league_id) AS superseded_rows,
    (SELECT count(*) FROM latest ANTI JOIN players USING (league_id, player_id)
     WHERE league_id = l.league_id) AS unknown_player,
    (SELECT count(*) FROM latest JOIN players USING (league_id, player_id) ANTI JOIN teams USING (league_id, team_code)
     WHERE league_id = l.league_id) AS unknown_club,
    (SELECT count(*) FROM latest ANTI JOIN fixtures USING (league_id, fixture_id)
     WHERE league_id = l.league_id) AS unknown_fixture,
    (SELECT count(*) FROM latest JOIN fixtures USING (league_id, fixture_id)
     WHERE league_id = l.league_id AND NOT finished) AS unfinished_fixture,
    (SELECT count(*) FROM latest WHERE league_id = l.league_id
     AND ({" OR ".join(f"{name} IS NOT NULL AND {decimal_sql(name)} IS NULL" for name in _HISTORY_DECIMALS)})
    ) AS junk_decimals,
    (SELECT count(*) FROM ({MATCH_FACTS_SQL}) WHERE league_id = l.league_id) AS fact_rows,
    (SELECT count(*) FROM fixtures WHERE league_id = l.league_id AND NOT finished AND gameweek IS NULL
    ) AS unscheduled_fixtures
FROM leagues l
"""

MOVED_PLAYER_MATCHES_SQL = f"""
SELECT league_id, player_id, if(was_home, team_h, team_a) AS played_for, team_id, count(*) AS matches,
       min(gameweek) AS first_gameweek, max(gameweek) AS last_gameweek,
       coalesce(sum(goals_scored), 0)::BIGINT AS goals_scored, sum(total_points)::BIGINT AS total_points
FROM ({MATCH_FACTS_SQL})
WHERE played_for <> team_id
GROUP BY league_id, player_id, played_for, team_id
"""

CLUB_RATINGS_SQL = f"""
WITH RECURSIVE results AS (
    SELECT league_id, fixture_id, team_h, team_a, max(team_h_score) AS home, max(team_a_score) AS away
    FROM ({MATCH_FACTS_SQL}) GROUP BY ALL HAVING home >= 0 AND away >= 0
), sides (league_id, team_id, opponent, scored, conceded) AS MATERIALIZED (
    SELECT league_id, team_h, team_a, home, away FROM results
    UNION ALL SELECT league_id, team_a, team_h, away, home FROM results
), steps (step, league_id, team_id, rating) AS (
    SELECT DISTINCT 0, league_id, team_id, 1::DOUBLE FROM sides
    UNION ALL
    SELECT step + 1, s.league_id, s.team_id, (sum(if(step % 2 = 0, scored, conceded)) + 1) / (1 + sum(rating))
    FROM sides s JOIN steps r ON r.league_id = s.league_id AND r.team_id = s.opponent
    WHERE step < 40 GROUP BY step, s.league_id, s.team_id
), final AS (
    SELECT league_id, team_id, max(rating) FILTER (step = 39) AS attack, max(rating) FILTER (step = 40) AS defence
    FROM steps GROUP BY ALL
)
SELECT league_id, team_id, count(*) AS matches, sum(scored)::BIGINT AS goals_for,
       sum(conceded)::BIGINT AS goals_against, attack, defence
FROM sides JOIN final USING (league_id, team_id) GROUP BY ALL
"""

UPCOMING_SIDES_SQL = """
SELECT league_id, fixture_id, true AS was_home, gameweek, team_h AS team_id, team_a AS opponent_team,
       team_h_difficulty AS fixture_difficulty
FROM fixtures WHERE NOT finished AND gameweek IS NOT NULL
UNION ALL
SELECT league_id, fixture_id, false, gameweek, team_a, team_h, team_a_difficulty
FROM fixtures WHERE NOT finished AND gameweek IS NOT NULL
"""

FIXTURE_OUTLOOK_SQL = f"""
WITH sides AS ({UPCOMING_SIDES_SQL}), weeks AS (
    SELECT league_id, unnest(generate_series(min(gameweek), least(min(gameweek) + 4, max(gameweek)))) AS gameweek
    FROM sides GROUP BY league_id
)
SELECT league_id, team_id, gameweek, count(fixture_id) AS matches, count(*) FILTER (was_home) AS home_matches,
       coalesce(list(opponent_team ORDER BY opponent_team) FILTER (fixture_id IS NOT NULL), []) AS opponents,
       avg(fixture_difficulty) AS mean_difficulty
FROM teams JOIN weeks USING (league_id) LEFT JOIN sides USING (league_id, team_id, gameweek)
GROUP BY league_id, team_id, gameweek
"""
