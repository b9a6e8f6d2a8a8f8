"""DuckDB SQL reference implementations of the ``features`` queries, run against views named after the tables."""

from formcast.operators.club_form import CLUB_FORM, CLUB_VENUE_FORM
from formcast.operators.features import FORM_FEATURES, MODEL_INPUTS
from formcast.operators.player_form import PLAYER_FORM, PLAYER_VENUE_FORM
from formcast.plans.facts_sql import (
    MATCH_FACTS_SQL,
    TYPED_PLAYERS_SQL,
    UPCOMING_SIDES_SQL,
)
from formcast.plans.feeds_sql import REFRESHED_FACTS_SQL
from formcast.plans.form_sql import (
    POINT_IN_TIME_WINDOW_FRAME,
    OPPONENT_COLUMNS,
    INCLUSIVE_WINDOW_FRAME,
    form_ctes_sql,
)

_FORM = ", ".join(FORM_FEATURES)
_INPUTS = ", ".join(MODEL_INPUTS)
_IDENTIFIERS = "league_id, player_id, fixture_id, team_id, gameweek, opponent_team"

_FACTS_FORM_JOIN_SQL = """
    facts
    JOIN player_form USING (league_id, player_id, fixture_id, gameweek)
    JOIN player_venue_form USING (league_id, player_id, fixture_id, gameweek, was_home)
    JOIN opponent_form USING (league_id, player_id, fixture_id, gameweek, opponent_team, was_home, element_type)
    JOIN club_form USING (league_id, team_id, gameweek)
    JOIN club_venue_form USING (league_id, team_id, gameweek, was_home)
"""


def _features_sql(facts_sql: str) -> str:
    return f"""{form_ctes_sql(facts_sql)}
SELECT league_id, player_id, fixture_id, team_id, gameweek, was_home, element_type, opponent_team, {_FORM}
FROM {_FACTS_FORM_JOIN_SQL}
"""


def _training_sql(window_frame: str) -> str:
    return f"""{form_ctes_sql(MATCH_FACTS_SQL, window_frame)}
SELECT {_IDENTIFIERS}, total_points, {_INPUTS}
FROM (SELECT *, if(was_home, team_h_difficulty, team_a_difficulty) AS fixture_difficulty FROM {_FACTS_FORM_JOIN_SQL})
WHERE coalesce({_FORM}) IS NOT NULL
"""


def _unpivot_features_sql(source_sql: str) -> str:
    cast_columns = ", ".join(f"{name}::DOUBLE" for name in MODEL_INPUTS)
    return f"SELECT *, unnest({MODEL_INPUTS}) AS feature, unnest([{cast_columns}]) AS reading FROM ({source_sql})"


def _correlations_sql(source_sql: str, suffix: str) -> str:
    return f"""
SELECT feature, count(reading) AS rows_{suffix}, nullif(corr(round(reading, 12), total_points), 'NaN') AS corr_{suffix}
FROM ({_unpivot_features_sql(source_sql)}) GROUP BY feature
"""


def _profile_sql(source_sql: str, dataset: str) -> str:
    return f"""
SELECT feature, '{dataset}' AS dataset, count(*) AS row_count, count(*) - count(reading) AS null_count,
       avg(reading) AS mean_value, stddev_pop(reading) AS std_value,
       min(reading) AS min_value, max(reading) AS max_value
FROM ({_unpivot_features_sql(source_sql)}) GROUP BY feature
"""


def _latest_sql(table: str, keys: str) -> str:
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY league_id, {keys} ORDER BY gameweek DESC) = 1)"


FEATURE_TABLE_SQL = _features_sql(MATCH_FACTS_SQL)
REFRESHED_FEATURES_SQL = _features_sql(REFRESHED_FACTS_SQL)
TRAINING_SET_SQL = _training_sql(INCLUSIVE_WINDOW_FRAME)
POINT_IN_TIME_TRAINING_SET_SQL = _training_sql(POINT_IN_TIME_WINDOW_FRAME)

LATEST_SNAPSHOT_SQL = f"""
SELECT league_id, player_id, was_home, fixture_id, element_type, {_FORM} FROM ({FEATURE_TABLE_SQL})
QUALIFY row_number() OVER (PARTITION BY league_id, player_id, was_home ORDER BY gameweek DESC, fixture_id DESC) = 1
"""

_PLAYER_FIXTURES_SQL = f"""
SELECT s.*, player_id, player_name, element_type, chance_of_playing_next_round, now_cost AS value, selected_by_percent
FROM ({TYPED_PLAYERS_SQL}) p JOIN ({UPCOMING_SIDES_SQL}) s ON s.league_id = p.league_id AND s.team_id = p.team
"""

SCORING_SET_SQL = f"""
SELECT {_IDENTIFIERS}, player_name, {_INPUTS}
FROM ({_PLAYER_FIXTURES_SQL})
LEFT JOIN (SELECT * EXCLUDE (fixture_id, element_type) FROM ({LATEST_SNAPSHOT_SQL}))
     USING (league_id, player_id, was_home)
"""

CURRENT_FORM_SCORING_SET_SQL = f"""{form_ctes_sql(MATCH_FACTS_SQL)}
SELECT {_IDENTIFIERS}, player_name, {_INPUTS} FROM (
    SELECT u.*, {", ".join([*PLAYER_FORM.names, *PLAYER_VENUE_FORM.names])},
           {", ".join(f"co.{name}" for name in CLUB_FORM.names)},
           {", ".join(f"cv.{name}" for name in CLUB_VENUE_FORM.names)}, {OPPONENT_COLUMNS}
    FROM ({_PLAYER_FIXTURES_SQL}) u
    LEFT JOIN {_latest_sql("player_form", "player_id")} po ON po.league_id = u.league_id AND po.player_id = u.player_id
    LEFT JOIN {_latest_sql("player_venue_form", "player_id, was_home")} pv
         ON pv.league_id = u.league_id AND pv.player_id = u.player_id AND pv.was_home = u.was_home
    LEFT JOIN {_latest_sql("club_form", "team_id")} co ON co.league_id = u.league_id AND co.team_id = u.team_id
    LEFT JOIN {_latest_sql("club_venue_form", "team_id, was_home")} cv
         ON cv.league_id = u.league_id AND cv.team_id = u.team_id AND cv.was_home = u.was_home
    LEFT JOIN {_latest_sql("club_form", "team_id")} oo ON oo.league_id = u.league_id AND oo.team_id = u.opponent_team
    LEFT JOIN {_latest_sql("club_venue_form", "team_id, was_home")} ov
         ON ov.league_id = u.league_id AND ov.team_id = u.opponent_team AND ov.was_home <> u.was_home
    LEFT JOIN {_latest_sql("position_form", "team_id, element_type")} op
         ON op.league_id = u.league_id AND op.team_id = u.opponent_team AND op.element_type = u.element_type
)
"""

LEAK_REPORT_SQL = f"""
FROM ({_correlations_sql(TRAINING_SET_SQL, "inclusive")})
JOIN ({_correlations_sql(POINT_IN_TIME_TRAINING_SET_SQL, "point_in_time")}) USING (feature)
"""

DRIFT_REPORT_SQL = f"{_profile_sql(TRAINING_SET_SQL, 'training')} UNION ALL {_profile_sql(SCORING_SET_SQL, 'scoring')}"
