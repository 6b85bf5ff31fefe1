"""DuckDB SQL reference queries for :mod:`cloakroom.plans.history`."""

from cloakroom.plans.common_sql import (
    HISTORY_TOKENS,
    TOKENS_BY_VALUE,
    RESOLVED_TOKENS,
    cleaned_by_domain,
    stand_in_token,
    stand_in_value,
)

HISTORY_WITH_VAULT_VALUES = f"""
WITH {RESOLVED_TOKENS}
SELECT hist_id, ssn, licence_no, account_no,
       s.data AS ssn_detoken, l.data AS licence_no_detoken, a.data AS account_no_detoken
FROM ident_history
LEFT JOIN resolved s ON s.domain = 'ssn' AND s.token = ssn
LEFT JOIN resolved l ON l.domain = 'licence_no' AND l.token = licence_no
LEFT JOIN resolved a ON a.domain = 'account_no' AND a.token = account_no::VARCHAR
"""

HISTORY_WITH_STAND_IN_VALUES = rf"""
SELECT hist_id, ssn, licence_no,
       if(regexp_full_match(ssn, '[^\x00-\x1F]+'), {stand_in_value("ssn", "'ssn'")}, NULL) AS ssn_detoken,
       if(regexp_full_match(licence_no, '[^\x00-\x1F]+'), {stand_in_value("licence_no", "'licence_no'")}, NULL)
           AS licence_no_detoken
FROM ident_history
"""

MONTHLY_COVERAGE = f"""
WITH {HISTORY_TOKENS}, {RESOLVED_TOKENS}
SELECT domain, date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS row_count, count(token) AS token_rows,
       count(data) AS clear_rows, count(DISTINCT token) FILTER (data IS NULL) AS unresolved_tokens,
       count(token) = count(data) AS complete
FROM history_cells LEFT JOIN resolved USING (domain, token) GROUP BY ALL
"""

RETOKENIZED_HISTORY = f"""
WITH {HISTORY_TOKENS}, {RESOLVED_TOKENS}, moved AS (
    SELECT hist_id, party_id, domain, token, {stand_in_token(cleaned_by_domain("data"), "domain")} AS successor
    FROM history_cells LEFT JOIN resolved USING (domain, token)
)
SELECT hist_id, party_id, min(successor) FILTER (domain = 'ssn') AS ssn,
       min(successor) FILTER (domain = 'licence_no') AS licence_no, (count(token) - count(successor))::INT AS lost
FROM moved GROUP BY ALL
"""

UNTOKENIZED_FIELDS = f"""
WITH {HISTORY_TOKENS}, {TOKENS_BY_VALUE}, suspects AS (
    SELECT hist_id, domain, party_id, {cleaned_by_domain("h.token")} AS data
    FROM history_tokens h ANTI JOIN token_vault v ON v.tokengroup = h.domain AND v.token = h.token
)
SELECT hist_id, domain, party_id, token FROM suspects JOIN known USING (domain, data) WHERE token IS NOT NULL
"""

FIRST_ROWS = """
SELECT hist_id, party_id, updated_at, ssn, licence_no, count(*) OVER (PARTITION BY ssn, licence_no) AS row_count
FROM ident_history
QUALIFY row_number() OVER (PARTITION BY ssn, licence_no ORDER BY updated_at NULLS FIRST, hist_id) = 1
"""

PAGE = """
SELECT row_number() OVER (ORDER BY updated_at NULLS FIRST, party_id, hist_id) AS row_no,
       hist_id, party_id, updated_at, ssn, licence_no
FROM ident_history QUALIFY row_no BETWEEN 501 AND 100500
"""

FREQUENT_TOKENS = f"""
WITH {HISTORY_TOKENS}
SELECT domain, token, count(*) AS row_estimate, (sum(count(*)) OVER (PARTITION BY domain))::BIGINT AS domain_rows
FROM history_tokens GROUP BY domain, token QUALIFY row_estimate * 2000 >= domain_rows
"""
