"""DuckDB SQL reference implementations of the ``form`` queries, run against views named after the tables."""

from formcast.operators.club_form import (
    CLUB_FORM,
    CLUB_POSITION_FORM,
    CLUB_VENUE_FORM,
    OPPONENT_FEATURES,
)
from formcast.operators.player_form import PLAYER_FORM, PLAYER_VENUE_FORM
from formcast.operators.rolling import RollingMeans
from formcast.plans.facts_sql import MATCH_FACTS_SQL

INCLUSIVE_WINDOW_FRAME = "4 PRECEDING AND CURRENT ROW"
POINT_IN_TIME_WINDOW_FRAME = "5 PRECEDING AND 1 PRECEDING"

# Aliases the opponent's form columns to their feature names. Expects the overall, venue and position form
# tables to be joined as oo, ov and op.
OPPONENT_COLUMNS = ", ".join(
    f"{source} AS {feature}"
    for source, feature in zip(
        [
            f"{alias}.{name}"
            for alias, form in (
                ("oo", CLUB_FORM),
                ("ov", CLUB_VENUE_FORM),
                ("op", CLUB_POSITION_FORM),
            )
            for name in form.names
        ],
        OPPONENT_FEATURES,
    )
)


def form_ctes_sql(facts_sql: str, window_frame: str = INCLUSIVE_WINDOW_FRAME) -> str:
    """Return a WITH clause that defines a CTE for each form table over the query ``facts_sql``."""

    def means_sql(form: RollingMeans) -> str:
        window = f"PARTITION BY {', '.join(form.groups)} ORDER BY gameweek RANGE BETWEEN {window_frame}"
        return ", ".join(
            f"avg({stat}) OVER ({window}) AS {name}"
            for stat, name in zip(form.statistics, form.names)
        )

    totals_sql = """
        team_code, coalesce(sum(goals_scored), 0)::BIGINT AS goals_scored,
        coalesce(sum(expected_goals), 0) AS expected_goals, max(goals_conceded) AS goals_conceded,
        max(expected_goals_conceded) AS expected_goals_conceded"""
    return f"""
WITH facts AS ({facts_sql}),
player_form AS (SELECT league_id, player_id, fixture_id, gameweek, {means_sql(PLAYER_FORM)} FROM facts),
player_venue_form AS (
    SELECT league_id, player_id, fixture_id, gameweek, was_home, {means_sql(PLAYER_VENUE_FORM)} FROM facts
),
club_totals AS (SELECT league_id, team_id, gameweek, was_home, {totals_sql} FROM facts GROUP BY ALL),
position_totals AS (SELECT league_id, team_id, gameweek, was_home, element_type, {totals_sql} FROM facts GROUP BY ALL),
club_form AS (
    SELECT DISTINCT ON (league_id, team_id, gameweek) league_id, team_id, gameweek, {means_sql(CLUB_FORM)} FROM club_totals
),
club_venue_form AS (SELECT league_id, team_id, gameweek, was_home, {means_sql(CLUB_VENUE_FORM)} FROM club_totals),
position_form AS (
    SELECT DISTINCT ON (league_id, team_id, element_type, gameweek)
           league_id, team_id, element_type, gameweek, {means_sql(CLUB_POSITION_FORM)}
    FROM position_totals
),
opponent_form AS (
    SELECT f.league_id, player_id, fixture_id, f.gameweek, opponent_team, f.was_home, f.element_type, {OPPONENT_COLUMNS}
    FROM facts f
    LEFT JOIN club_form oo ON oo.league_id = f.league_id AND oo.team_id = opponent_team AND oo.gameweek = f.gameweek
    LEFT JOIN club_venue_form ov ON ov.league_id = f.league_id AND ov.team_id = opponent_team
         AND ov.gameweek = f.gameweek AND ov.was_home <> f.was_home
    LEFT JOIN position_form op ON op.league_id = f.league_id AND op.team_id = opponent_team
         AND op.gameweek = f.gameweek AND op.element_type = f.element_type
)
"""


_FORM_CTES_SQL = form_ctes_sql(MATCH_FACTS_SQL)

PLAYER_FORM_SQL = f"{_FORM_CTES_SQL} FROM player_form"
PLAYER_VENUE_FORM_SQL = f"{_FORM_CTES_SQL} FROM player_venue_form"
CLUB_TOTALS_SQL = f"{_FORM_CTES_SQL} FROM club_totals"
POSITION_TOTALS_SQL = f"{_FORM_CTES_SQL} FROM position_totals"
CLUB_FORM_SQL = f"{_FORM_CTES_SQL} FROM club_form"
CLUB_VENUE_FORM_SQL = f"{_FORM_CTES_SQL} FROM club_venue_form"
POSITION_FORM_SQL = f"{_FORM_CTES_SQL} FROM position_form"
OPPONENT_FORM_SQL = f"{_FORM_CTES_SQL} FROM opponent_form"

MEANS_BY_PERIOD_SQL = f"""
WITH facts AS ({MATCH_FACTS_SQL})
SELECT f.league_id, f.player_id, f.fixture_id, period, f.gameweek,
       avg(e.total_points) AS mean_total_points, avg(e.goals_scored) AS mean_goals_scored,
       avg(e.assists) AS mean_assists, avg(e.minutes) AS mean_minutes, avg(e.bps) AS mean_bps
FROM (SELECT *, unnest([2, 3, 5]::BIGINT[]) AS period FROM facts) f
JOIN facts e ON e.league_id = f.league_id AND e.player_id = f.player_id
     AND e.gameweek > f.gameweek - period AND e.gameweek <= f.gameweek
GROUP BY ALL
"""

TOP_FORM_SQL = f"""
WITH recent AS (
    FROM ({MATCH_FACTS_SQL}) QUALIFY gameweek >= max(gameweek) OVER (PARTITION BY league_id, player_id) - 4
), present AS (
    SELECT league_id, player_id, player_name, team_id, max(gameweek) AS gameweek, count(*) AS matches,
           sum(total_points)::DOUBLE / count(*) AS form
    FROM recent GROUP BY ALL
)
SELECT league_id, row_number() OVER (PARTITION BY league_id ORDER BY form DESC, player_id) AS form_rank,
       * EXCLUDE (league_id)
FROM present QUALIFY form_rank <= 10
"""
