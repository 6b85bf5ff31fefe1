"""DuckDB SQL equivalents of the queries in :mod:`cloakroom.plans.reconciliation`."""

_COLUMNS = ("token", "tokengroup", "issuer", "status", "created_on", "revision")
_COLUMN_LIST = ", ".join(_COLUMNS)

_MISMATCHED_COLUMNS = "concat_ws(',', {})".format(
    ", ".join(
        f"if(m.{column} IS DISTINCT FROM v.{column}, '{column}', NULL)"
        for column in _COLUMNS[1:5]
    )
)
_COLUMN_COMPARISONS = "unnest({}) AS column_name, unnest([{}]) AS agrees".format(
    list(_COLUMNS),
    ", ".join(f"m.{column} IS NOT DISTINCT FROM v.{column}" for column in _COLUMNS),
)
_REPORT_LINE = " || ',' || ".join(
    rf"coalesce(regexp_replace({column}::VARCHAR, '[/,\r\n]', '/\0', 'g'), '')"
    for column in _COLUMNS
)


def _build_base_ctes(master_filter: str, vault_filter: str) -> str:
    return f"""m AS (
    SELECT DISTINCT * FROM master_tokens WHERE {master_filter}
), v AS (
    SELECT DISTINCT {_COLUMN_LIST} FROM token_vault WHERE {vault_filter}
), tally AS (
    SELECT token, count(*) FILTER (in_master) AS master_rows, count(*) FILTER (NOT in_master) AS vault_rows
    FROM (SELECT token, true AS in_master FROM m UNION ALL SELECT token, false FROM v) GROUP BY token
), compared AS (
    SELECT token FROM tally WHERE master_rows = 1 AND vault_rows = 1
)"""


_BASE_CTES = _build_base_ctes("COLUMNS(*) IS NOT NULL", "true")

SUMMARY = f"""
WITH {_BASE_CTES}
SELECT (SELECT count(*) FROM m) AS master_rows, (SELECT count(*) FROM v) AS vault_rows,
       (SELECT count(*) FROM m ANTI JOIN v USING (token)) AS master_only,
       (SELECT count(*) FROM v ANTI JOIN m USING (token)) AS vault_only,
       (SELECT count(*) FROM compared) AS compared_tokens,
       (SELECT count(*) FROM tally WHERE master_rows * vault_rows > 1) AS ambiguous_tokens,
       (SELECT count(*) FROM compared JOIN m USING (token) JOIN v USING (token) WHERE {_MISMATCHED_COLUMNS} <> '') AS mismatches
"""

COMPARABILITY = f"""
WITH {_BASE_CTES}
SELECT (SELECT count(*) FROM master_tokens) AS master_raw_rows, (SELECT count(*) FROM token_vault) AS vault_raw_rows,
       coalesce(sum(master_rows), 0)::BIGINT AS master_common_rows,
       coalesce(sum(vault_rows), 0)::BIGINT AS vault_common_rows,
       count(*) FILTER (master_rows > 1) AS master_repeated, count(*) FILTER (vault_rows > 1) AS vault_repeated,
       CASE WHEN master_common_rows <> vault_common_rows THEN 'row_count_mismatch'
            WHEN master_repeated + vault_repeated > 0 THEN 'repeated_keys' ELSE 'ok' END AS status
FROM tally WHERE master_rows > 0 AND vault_rows > 0
"""

COLUMN_STATS = f"""
WITH {_BASE_CTES}, cells AS (SELECT {_COLUMN_COMPARISONS} FROM compared JOIN m USING (token) JOIN v USING (token))
SELECT column_name, count(*) FILTER (agrees) AS "matched", count(*) FILTER (NOT agrees) AS unmatched
FROM (SELECT unnest({list(_COLUMNS)}) AS column_name) LEFT JOIN cells USING (column_name) GROUP BY column_name
"""

MISMATCHES = f"""
WITH {_BASE_CTES}
SELECT token, {", ".join(f"v.{column} AS vault_{column}" for column in _COLUMNS[1:])},
       {", ".join(f"m.{column} AS master_{column}" for column in _COLUMNS[1:])}, {_MISMATCHED_COLUMNS} AS differing
FROM compared JOIN m USING (token) JOIN v USING (token) WHERE differing <> ''
"""

COMMON_ROWS = f"""
WITH {_BASE_CTES}
SELECT 'master' AS side, * FROM m SEMI JOIN v USING (token)
UNION ALL
SELECT 'vault', * FROM v SEMI JOIN m USING (token)
"""

OUTCOMES_WITH_NULLS_KEPT = f"""
WITH {_build_base_ctes("token IS NOT NULL", "token IS NOT NULL")},
equal AS (SELECT token FROM compared JOIN m USING (token) JOIN v USING (token) WHERE {_MISMATCHED_COLUMNS} = '')
SELECT *, CASE WHEN vault_rows = 0 THEN 'master_only' WHEN master_rows = 0 THEN 'vault_only'
               WHEN master_rows * vault_rows > 1 THEN 'ambiguous'
               WHEN token IN (SELECT token FROM equal) THEN 'equal' ELSE 'different' END AS outcome
FROM tally
"""

ORPHAN_REPORT_LINES = f"""
WITH {_BASE_CTES}, orphans AS (
    SELECT 'master_only' AS side, token, {_REPORT_LINE} AS line FROM m ANTI JOIN v USING (token)
    UNION ALL
    SELECT 'vault_only', token, {_REPORT_LINE} FROM v ANTI JOIN m USING (token)
)
SELECT side, row_number() OVER (PARTITION BY side ORDER BY token NULLS LAST, line) AS line_no, line FROM orphans
"""

SOURCE_SHARES = f"""
WITH {_BASE_CTES}, loads AS (
    SELECT source, token, token IN (SELECT token FROM m) AS in_master, count(*) OVER (PARTITION BY token) AS sources
    FROM (SELECT DISTINCT source, token FROM token_vault WHERE source IS NOT NULL)
)
SELECT source, count(token) AS vault_tokens, count(*) FILTER (in_master) AS shared, vault_tokens - shared AS vault_only,
       (SELECT count(DISTINCT token) FROM m) - shared AS master_only,
       count(*) FILTER (in_master AND sources = 1) AS sole_source
FROM loads GROUP BY source
"""

POOLED_ORPHANS = """
WITH uses AS (
    SELECT token, count(DISTINCT hist_id) AS history_rows, count(DISTINCT party_id) AS party_count
    FROM (SELECT hist_id, party_id, unnest([ssn, licence_no, account_no::VARCHAR]) AS token FROM ident_history)
    WHERE token IS NOT NULL GROUP BY token
)
SELECT token, 'history_only' AS side, history_rows, party_count FROM uses ANTI JOIN token_vault USING (token)
UNION ALL
SELECT DISTINCT token, 'vault_only', 0, 0 FROM token_vault ANTI JOIN uses USING (token) WHERE token IS NOT NULL
"""

TRIMMED_ORPHAN_MATCHES = f"""
WITH {_BASE_CTES}
SELECT a.token AS master_token, b.token AS vault_token, (length(a.token) - length(b.token))::INT AS extra_spaces
FROM tally a JOIN tally b ON rtrim(a.token, ' ') = rtrim(b.token, ' ') WHERE a.vault_rows = 0 AND b.master_rows = 0
"""

MONTHLY_PROGRESS = f"""
WITH {_BASE_CTES}, arrivals AS (
    SELECT coalesce(in_master, 'infinity') AS in_master, coalesce(in_vault, 'infinity') AS in_vault
    FROM (SELECT token, date_trunc('month', min(created_on))::DATE AS in_master FROM m GROUP BY token)
    FULL JOIN (SELECT token, date_trunc('month', min(load_date))::DATE AS in_vault
               FROM token_vault WHERE token IS NOT NULL GROUP BY token) USING (token)
), months AS (
    SELECT DISTINCT unnest([in_master, in_vault]) AS batch_month FROM arrivals
)
SELECT batch_month, count(*) FILTER (in_master = batch_month AND in_vault = batch_month) AS matched_at_once,
       count(*) FILTER (in_master <> in_vault AND greatest(in_master, in_vault) = batch_month) AS promoted,
       count(*) FILTER (in_vault > batch_month) AS pending_master,
       count(*) FILTER (in_master > batch_month) AS pending_vault
FROM months JOIN arrivals ON least(in_master, in_vault) <= batch_month WHERE isfinite(batch_month) GROUP BY batch_month
"""

MONTHLY_COLUMN_STATS = f"""
WITH m AS (
    SELECT * FROM (SELECT DISTINCT * FROM master_tokens WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY token) = 1
), v AS (
    SELECT * FROM (SELECT DISTINCT date_trunc('month', load_date)::DATE AS batch_month, {_COLUMN_LIST}
                   FROM token_vault WHERE load_date IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY batch_month, token) = 1
), stats AS (
    SELECT batch_month, column_name, count(*) FILTER (agrees) AS "matched", count(*) FILTER (NOT agrees) AS unmatched
    FROM (SELECT batch_month, {_COLUMN_COMPARISONS} FROM m JOIN v USING (token)) GROUP BY ALL
)
SELECT *, (sum("matched") OVER so_far)::BIGINT AS total_matched, (sum(unmatched) OVER so_far)::BIGINT AS total_unmatched
FROM stats WINDOW so_far AS (PARTITION BY column_name ORDER BY batch_month)
"""

PROMOTED_ORPHAN_COMPARISONS = f"""
WITH arrivals AS (
    SELECT {_COLUMN_LIST}, 'master' AS side, date_trunc('month', created_on)::DATE AS month
    FROM master_tokens WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT {_COLUMN_LIST}, 'vault', date_trunc('month', load_date)::DATE FROM token_vault WHERE load_date IS NOT NULL
), firsts AS (
    SELECT token, min(month) FILTER (side = 'master') AS master_month, min(month) FILTER (side = 'vault') AS vault_month
    FROM arrivals GROUP BY token HAVING count(DISTINCT side) = 2
), by_then AS (
    SELECT DISTINCT {_COLUMN_LIST}, side FROM arrivals JOIN firsts USING (token)
    WHERE month <= greatest(master_month, vault_month)
), compared AS (
    SELECT token, count(*) > 1 AS ambiguous, nullif(min({_MISMATCHED_COLUMNS}), '') AS names
    FROM by_then AS m JOIN by_then AS v USING (token) WHERE m.side = 'master' AND v.side = 'vault' GROUP BY token
)
SELECT token, greatest(master_month, vault_month) AS paired_month,
       CASE WHEN master_month < vault_month THEN 'master' WHEN vault_month < master_month THEN 'vault'
            ELSE 'none' END AS waited,
       CASE WHEN ambiguous THEN 'ambiguous' WHEN names IS NULL THEN 'equal' ELSE 'different' END AS outcome,
       if(ambiguous, NULL, names) AS differing
FROM firsts JOIN compared USING (token)
"""
