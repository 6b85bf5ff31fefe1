"""DuckDB SQL reference queries for :mod:`cloakroom.plans.exports`."""

from cloakroom.plans.common_sql import (
    EXPORTABLE,
    INTAKE_VALUES,
    RESOLVED_TOKENS,
    stand_in_token,
    stand_in_value,
    unwritable,
)


def _round_robin_pairs_sql(relation: str) -> str:
    return f"""
WITH {EXPORTABLE}, ranked AS (
    SELECT domain, tokenised_data, actual_data, row_number() OVER (PARTITION BY domain ORDER BY min(hist_id)) AS turn
    FROM {relation} GROUP BY domain, tokenised_data, actual_data
)
SELECT domain, tokenised_data, actual_data, row_number() OVER (ORDER BY turn, domain) AS line_no FROM ranked
"""


NEW_PAIRS = _round_robin_pairs_sql("undelivered")

NEW_PAIRS_FROM_STAND_IN = _round_robin_pairs_sql(rf"""(
    SELECT *, token AS tokenised_data, {stand_in_value("token", "domain")} AS actual_data
    FROM history_tokens ANTI JOIN delivered USING (domain, token) WHERE regexp_full_match(token, '[^\x00-\x1F]+')
)""")

PAIRS_SINCE_LAST_RUN = f"""
WITH {EXPORTABLE}
SELECT domain, tokenised_data, actual_data, min(updated_at) AS first_updated_at
FROM undelivered
WHERE updated_at BETWEEN coalesce((SELECT max(run_ts) FROM export_runs), '-infinity') AND '2026-01-01 02:00:00'
GROUP BY ALL
"""

RECORDED_TOKENS = f"""
WITH {EXPORTABLE}
SELECT domain, token, count(*) OVER () AS trigger_records FROM undelivered GROUP BY domain, token
"""

SUCCESSIVE_RUNS = f"""
WITH {EXPORTABLE}, debuts AS (
    SELECT min(loaded_at) AS loaded_at FROM exportable GROUP BY domain, token
), runs AS (
    SELECT unnest(['2024-12-01', '2025-04-01', '2025-09-01', '2026-01-01', '2026-01-02'])::DATE + TIME '02:00' AS run_ts
), sizes AS (
    SELECT run_ts, (SELECT count(*) FROM debuts WHERE loaded_at <= run_ts) AS ledger_rows FROM runs
)
SELECT run_ts, strftime(run_ts, 'detoken_%Y%m%d.csv.tkn') AS filename,
       strftime(run_ts, 'trigger_%Y%m%d.end') AS trigger_name,
       ledger_rows - lag(ledger_rows, 1, 0) OVER (ORDER BY run_ts) AS records, ledger_rows
FROM sizes
"""

TOKEN_OUTCOMES = f"""
WITH {EXPORTABLE}, outcomes AS (
    SELECT DISTINCT domain, token,
           CASE WHEN d.token IS NOT NULL THEN 'delivered' WHEN data IS NULL THEN 'unresolved'
                WHEN {unwritable("token || data")} THEN 'unwritable' ELSE 'new' END AS outcome
    FROM history_tokens LEFT JOIN delivered d USING (domain, token) LEFT JOIN resolved USING (domain, token)
)
SELECT domain, (SELECT count(*) FROM token_ledger l WHERE l.domain = wanted.domain) AS ledger_rows,
       count(token) AS distinct_tokens, count(*) FILTER (outcome = 'delivered') AS delivered,
       count(*) FILTER (outcome = 'unresolved') AS unresolved, count(*) FILTER (outcome = 'unwritable') AS unwritable,
       count(*) FILTER (outcome = 'new') AS new_pairs
FROM (VALUES ('ssn'), ('licence_no')) wanted (domain) LEFT JOIN outcomes USING (domain) GROUP BY wanted.domain
"""

UNWRITABLE_PAIRS = f"""
WITH {EXPORTABLE}
SELECT domain, token, {unwritable("token")} AS in_token, {unwritable("data")} AS in_value, count(*) AS history_rows
FROM history_tokens JOIN resolved USING (domain, token) WHERE in_token OR in_value GROUP BY ALL
"""

PREVIOUSLY_EXPORTED_PAIRS = f"""
WITH {RESOLVED_TOKENS}
SELECT DISTINCT run_id, domain, token AS tokenised_data, data AS actual_data,
       strftime(run_ts, 'detoken_%Y%m%d.csv.tkn') AS filename
FROM token_ledger JOIN export_runs USING (run_id) JOIN resolved USING (domain, token)
WHERE NOT {unwritable("token || data")}
"""

TOKENS_AFTER_CYCLE = f"""
WITH {INTAKE_VALUES}
SELECT domain, {stand_in_token("data", "domain")} AS token, count(*) AS row_count, NOT {unwritable("data")} AS in_vault
FROM intake_values WHERE data IS NOT NULL GROUP BY domain, data
"""
