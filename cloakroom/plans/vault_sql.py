"""DuckDB SQL equivalents of the queries in :mod:`cloakroom.plans.vault`."""

from cloakroom.plans.common_sql import RESOLVED_TOKENS
from cloakroom.plans.service_sql import CALL_ITEMS
from cloakroom.plans.vault import SUSPICIOUS_TOKEN_PATTERN

SUSPICIOUS_TOKENS = f"""
SELECT token, regexp_extract(token, '{SUSPICIOUS_TOKEN_PATTERN}') AS first_match,
       strpos(token, first_match)::INT AS match_at, count(*) AS vault_rows
FROM token_vault WHERE regexp_matches(token, '{SUSPICIOUS_TOKEN_PATTERN}') GROUP BY token
"""

CONFLICTS = """
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY tokengroup, original_value) AS tokens
    FROM (SELECT DISTINCT tokengroup, token, original_value FROM token_vault) WHERE COLUMNS(*) IS NOT NULL
)
SELECT tokengroup, token, count(*) AS value_count, max(tokens) AS max_tokens_per_value,
       CASE WHEN max(tokens) = 1 THEN 'many_values' WHEN count(*) = 1 THEN 'many_tokens' ELSE 'both' END AS conflict
FROM entries GROUP BY tokengroup, token HAVING count(*) > 1 OR max(tokens) > 1
"""

RESOLVED_CHAINS = f"""
WITH RECURSIVE {RESOLVED_TOKENS}, walks AS (
    SELECT domain, token, data, [token] AS visited FROM resolved
    UNION ALL
    SELECT w.domain, w.token, r.data, list_append(w.visited, r.token)
    FROM walks w JOIN resolved r ON r.domain = w.domain AND r.token = w.data WHERE NOT list_contains(w.visited, w.data)
)
SELECT domain AS tokengroup, token, list_contains(visited, data) AS in_loop,
       if(in_loop, NULL, data) AS final_value, if(in_loop, NULL, len(visited))::INT AS depth
FROM walks WHERE len(visited) > 1 OR in_loop
QUALIFY row_number() OVER (PARTITION BY domain, token ORDER BY len(visited) DESC) = 1
"""

MERGED_DICTIONARY = f"""
WITH {CALL_ITEMS}, recorded AS (
    SELECT tokengroup, token, original_value, max(load_date) AS recorded_at, count(*) AS loads
    FROM token_vault GROUP BY ALL
), answered AS (
    SELECT tokengroup, token, data AS original_value, max(sent_at) AS answered_at
    FROM items WHERE status = 'ok' GROUP BY ALL
)
SELECT tokengroup, token, original_value, greatest(recorded_at, answered_at) AS load_date,
       CASE WHEN loads IS NULL THEN 'inserted' WHEN answered_at > coalesce(recorded_at, '-infinity') THEN 'updated'
            ELSE 'unchanged' END AS action
FROM recorded FULL JOIN answered USING (tokengroup, token, original_value)
WHERE tokengroup IS NOT NULL AND token IS NOT NULL AND original_value IS NOT NULL
"""

REPAIRED_VAULT = """
WITH m AS (
    SELECT * FROM (SELECT DISTINCT * FROM master_tokens WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY token, tokengroup) = 1
)
SELECT v.* REPLACE (coalesce(m.issuer, v.issuer) AS issuer, coalesce(m.status, v.status) AS status,
                    coalesce(m.created_on, v.created_on) AS created_on),
       if(m.token IS NULL OR (m.issuer = v.issuer AND m.status = v.status AND m.created_on = v.created_on),
          'unchanged', 'updated') AS action
FROM token_vault v LEFT JOIN m ON m.token = v.token AND m.tokengroup = v.tokengroup
UNION ALL
SELECT *, TIMESTAMP '2026-01-01 02:00:00', 'reconcile', NULL, 'inserted'
FROM m ANTI JOIN token_vault USING (token, tokengroup)
"""

RETENTION_STATES = """
WITH RECURSIVE used AS (
    SELECT token FROM master_tokens UNION SELECT unnest([ssn, licence_no, account_no::TEXT]) FROM ident_history
), tokens AS (
    SELECT token, count(*) AS vault_rows,
           CASE WHEN token IN (FROM used) THEN 'used'
                WHEN bool_or(load_date IS NULL OR load_date >= '2025-10-01') THEN 'recent' END AS reason
    FROM token_vault WHERE token IS NOT NULL GROUP BY token
), needed AS (
    SELECT token FROM tokens WHERE reason IS NOT NULL
    UNION
    SELECT original_value FROM needed JOIN token_vault USING (token)
)
SELECT token, vault_rows, coalesce(reason, if(token IN (FROM needed), 'chained', 'retired')) AS state FROM tokens
"""
