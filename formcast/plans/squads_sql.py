"""DuckDB SQL equivalent of request parsing. Squad selection has no SQL equivalent; tests enumerate squads instead."""

from formcast.plans.managers_sql import MANAGER_STATES_SQL

PARSED_REQUESTS_SQL = f"""
WITH filled AS (
    SELECT DISTINCT request_id, league_id, entry_id,
           CASE WHEN use_my_team THEN 'my_team' WHEN squad <> '' THEN 'typed' ELSE 'fresh' END AS mode,
           [CASE WHEN regexp_full_match(word, '[+-]?[0-9]+') THEN TRY_CAST(word AS BIGINT) END
            FOR word IN regexp_extract_all(squad, '[^[:space:]]+')] AS ids,
           coalesce(free_transfers, 1) AS free_transfers, coalesce(bank, 0) AS bank, coalesce(budget, 1000) AS budget,
           coalesce(horizon, 5) AS horizon, coalesce(discount, 0.9) AS discount
    FROM squad_requests
), accepted AS (
    SELECT request_id, NULL::BIGINT[] AS owned_ids, NULL::BIGINT AS free_transfers, NULL::BIGINT AS bank,
           budget, horizon, discount
    FROM filled WHERE mode = 'fresh'
    UNION ALL
    SELECT request_id, ids, free_transfers, bank, NULL, horizon, discount
    FROM filled WHERE mode = 'typed' AND len(ids) = 15 AND list_unique(ids) = 15 AND free_transfers >= 0
    UNION ALL
    SELECT request_id, squad_ids, s.free_transfers, s.bank, NULL, horizon, discount
    FROM filled JOIN ({MANAGER_STATES_SQL}) s USING (league_id, entry_id) WHERE mode = 'my_team' AND status = 'ok'
)
SELECT f.request_id, league_id, mode, if(a.request_id IS NULL, 'invalid_input', 'ok') AS status,
       a.* EXCLUDE (request_id)
FROM filled f LEFT JOIN accepted a ON a.request_id = f.request_id AND a.horizon > 0 AND a.discount BETWEEN 0 AND 1
"""
