"""DuckDB SQL reference implementations of the ``feeds`` queries, run against views named after the tables.

DuckDB also accepts ``NaN`` and trailing commas as valid JSON, so payloads containing them are tested separately.
"""

from formcast.plans.facts_sql import (
    LATEST_HISTORIES_SQL,
    TYPED_PLAYERS_SQL,
    decimal_sql,
    facts_sql,
)
from formcast.sources.feeds import (
    FIXTURES_FEED,
    PLAYERS_FEED,
    SUMMARY_FEED,
    TEAMS_FEED,
    Feed,
)

_VALIDATED_PAYLOADS_SQL = """
WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM feed_payloads),
located AS (SELECT *, if(feed = 'summary', document -> '$.history', document) AS items FROM parsed)
SELECT *, CASE
    WHEN feed NOT IN ('players', 'teams', 'fixtures', 'summary') THEN 'unknown_feed'
    WHEN body IS NULL OR regexp_full_match(body, '[[:space:]]*') THEN 'empty'
    WHEN document IS NULL THEN 'malformed'
    WHEN json_type(items) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(items, '$[*]')) THEN 'readable'
    ELSE 'wrong_shape' END AS status
FROM located
"""


def _field_sql(source_field: str, data_type: str) -> str:
    text_expr = f"(item ->> '$.{source_field}')"
    json_type = f"json_type(item, '$.{source_field}')"
    return {
        "bigint": f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text_expr} AS BIGINT) END",
        "boolean": f"CASE WHEN {json_type} = 'BOOLEAN' THEN {text_expr}::BOOLEAN END",
        "string": f"CASE WHEN {json_type} = 'VARCHAR' THEN {text_expr} END",
        "double": f"if({json_type} = 'VARCHAR', {decimal_sql(text_expr)}, TRY_CAST({text_expr} AS DOUBLE))",
        "timestamp": f"if(regexp_matches({text_expr}, 'T.*(Z|[+-][0-9:]+)$'), TRY_CAST({text_expr} AS TIMESTAMPTZ), NULL)",
    }[data_type]


def _table_sql(feed: Feed) -> str:
    field_exprs = [
        f"{_field_sql(source_field, feed.table.columns[name])} AS {name}"
        for name, source_field in feed.fields.items()
    ]
    return f"""
WITH counted AS (
    SELECT * FROM ({_VALIDATED_PAYLOADS_SQL}) WHERE status = 'readable' AND feed = '{feed.name}'
    QUALIFY feed = 'summary' OR row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, payload_id DESC) = 1
), listed AS (
    SELECT league_id, payload_id, fetched_at, unnest(items -> '$[*]') AS item,
           generate_subscripts(items -> '$[*]', 1) AS place
    FROM counted
), typed AS (SELECT league_id, payload_id, fetched_at, place, {", ".join(field_exprs)} FROM listed)
SELECT {", ".join(feed.table.columns)} FROM typed
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in feed.required)}
QUALIFY row_number() OVER (PARTITION BY {", ".join(feed.key)} ORDER BY fetched_at DESC, payload_id DESC, place DESC) = 1
"""


def _leagues_sql(feed: Feed) -> str:
    return f"SELECT league_id FROM ({_VALIDATED_PAYLOADS_SQL}) WHERE status = 'readable' AND feed = '{feed.name}'"


def _replace_snapshots_sql(stored_sql: str, feed: Feed) -> str:
    return f"FROM ({stored_sql}) WHERE league_id NOT IN ({_leagues_sql(feed)}) UNION ALL BY NAME FROM ({_table_sql(feed)})"


PAYLOAD_STATUS_SQL = f"""
SELECT payload_id, league_id, feed, status,
       CASE WHEN status = 'readable' THEN json_array_length(items)::BIGINT END AS records
FROM ({_VALIDATED_PAYLOADS_SQL})
"""

LANDED_PLAYERS_SQL = _table_sql(PLAYERS_FEED)
LANDED_TEAMS_SQL = _table_sql(TEAMS_FEED)
LANDED_FIXTURES_SQL = _table_sql(FIXTURES_FEED)
LANDED_RECORDS_SQL = _table_sql(SUMMARY_FEED)
LANDED_HISTORIES_SQL = f"FROM ({LANDED_RECORDS_SQL}) SEMI JOIN ({LANDED_PLAYERS_SQL}) USING (league_id, player_id)"
LANDED_FACTS_SQL = facts_sql(
    LANDED_HISTORIES_SQL, LANDED_PLAYERS_SQL, LANDED_TEAMS_SQL, LANDED_FIXTURES_SQL
)

UPSERTED_HISTORIES_SQL = f"""
WITH versions AS (
    SELECT *, false AS incoming FROM ({LATEST_HISTORIES_SQL})
    UNION ALL BY NAME SELECT *, true AS incoming FROM ({LANDED_HISTORIES_SQL})
)
SELECT * EXCLUDE (incoming), CASE
    WHEN incoming AND count(*) OVER (PARTITION BY league_id, player_id, fixture_id) = 1 THEN 'inserted'
    WHEN incoming AND count(*) OVER (PARTITION BY league_id, {", ".join(SUMMARY_FEED.fields)}) = 1 THEN 'updated'
    ELSE 'unchanged' END AS action
FROM versions
QUALIFY row_number() OVER (PARTITION BY league_id, player_id, fixture_id ORDER BY fetched_at DESC, incoming DESC) = 1
"""

PLAYER_CHANGES_SQL = f"""
SELECT league_id, player_id,
       CASE WHEN o.team IS NULL THEN 'added' WHEN n.team IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.team AS old_team, n.team AS new_team, o.now_cost AS old_cost, n.now_cost AS new_cost,
       o.chance_of_playing_next_round AS old_chance, n.chance_of_playing_next_round AS new_chance
FROM (FROM players WHERE league_id IN ({_leagues_sql(PLAYERS_FEED)})) o
FULL JOIN ({LANDED_PLAYERS_SQL}) n USING (league_id, player_id)
WHERE old_team IS DISTINCT FROM new_team OR old_cost <> new_cost OR old_chance IS DISTINCT FROM new_chance
"""

REFRESHED_FACTS_SQL = facts_sql(
    UPSERTED_HISTORIES_SQL,
    _replace_snapshots_sql(TYPED_PLAYERS_SQL, PLAYERS_FEED),
    _replace_snapshots_sql("FROM teams", TEAMS_FEED),
    _replace_snapshots_sql("FROM fixtures", FIXTURES_FEED),
)

FEED_FIELDS_SQL = f"""
WITH listed AS (
    SELECT league_id, feed, payload_id, fetched_at, unnest(items -> '$[*]') AS item,
           generate_subscripts(items -> '$[*]', 1) AS place
    FROM ({_VALIDATED_PAYLOADS_SQL}) WHERE status = 'readable'
), fields AS (
    SELECT * EXCLUDE (item), unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind,
           generate_subscripts(json_keys(item), 1) AS turn, count(*) OVER (PARTITION BY league_id, feed) AS total
    FROM listed
), last_values AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(kind) END AS json_type
    FROM fields QUALIFY row_number() OVER (PARTITION BY payload_id, place, field ORDER BY turn DESC) = 1
)
SELECT league_id, feed, field, json_type, count(*) AS records, count(DISTINCT payload_id) AS payloads,
       (total - sum(count(*)) OVER (PARTITION BY league_id, feed, field))::BIGINT AS absent_records,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM last_values GROUP BY league_id, feed, field, json_type, total
"""
