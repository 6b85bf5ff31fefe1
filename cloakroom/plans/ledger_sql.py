"""DuckDB SQL equivalents of the queries in :mod:`cloakroom.plans.ledger`."""

from cloakroom.plans.common_sql import HISTORY_TOKENS

_RANKED_LEDGER_ENTRIES = """listings AS (
    SELECT *, row_number() OVER (PARTITION BY domain, token ORDER BY run_ts, run_id) AS nth,
           count(*) OVER (PARTITION BY domain, token) AS deliveries
    FROM (SELECT DISTINCT * FROM token_ledger) JOIN export_runs USING (run_id)
)"""

RUN_AUDIT = f"""
WITH {_RANKED_LEDGER_ENTRIES}, counted AS (
    SELECT run_id, run_ts, records, coalesce(listed, 0) AS ledger_rows, coalesce(again, 0) AS redelivered
    FROM export_runs
    FULL JOIN (SELECT run_id, count(*) AS listed FROM token_ledger GROUP BY run_id) USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS again FROM listings WHERE nth > 1 GROUP BY run_id) USING (run_id)
)
SELECT *,
       CASE WHEN run_ts IS NULL THEN 'unfinished'
            WHEN records <> ledger_rows THEN 'count_mismatch' ELSE 'ok' END AS verdict,
       run_id IN (SELECT run_id FROM export_runs ORDER BY run_ts DESC, run_id DESC LIMIT 1) AS is_last
FROM counted
"""

FIRST_DELIVERIES = f"WITH {_RANKED_LEDGER_ENTRIES} SELECT domain, token, run_id, run_ts, deliveries FROM listings WHERE nth = 1"

UNMATCHED_TOKENS = f"""
WITH {HISTORY_TOKENS}
SELECT DISTINCT domain, token, 'history_only' AS side FROM history_tokens ANTI JOIN token_ledger USING (domain, token)
UNION ALL
SELECT DISTINCT domain, token, 'ledger_only' FROM token_ledger ANTI JOIN history_tokens USING (domain, token)
"""

MISSED_ROWS = """
WITH windows AS (
    SELECT run_ts, coalesce(lag(run_ts) OVER (ORDER BY run_ts), '-infinity') AS opens
    FROM (SELECT run_ts FROM export_runs UNION SELECT TIMESTAMP '2026-01-01 02:00:00')
)
SELECT hist_id, party_id, if(updated_at IS NULL, 'no_time', 'late') AS reason,
       (SELECT min(run_ts) FROM windows WHERE run_ts >= updated_at) AS due_run_ts
FROM ident_history
WHERE (updated_at IS NULL OR updated_at <= (SELECT max(run_ts) FROM windows))
  AND NOT EXISTS (SELECT 1 FROM windows WHERE loaded_at <= run_ts AND updated_at BETWEEN opens AND run_ts)
"""
