"""DuckDB SQL equivalents of the queries in :mod:`cloakroom.plans.intake`."""

from cloakroom.plans.common_sql import (
    CLEAN_LICENCE,
    CLEAN_SSN,
    INTAKE_VALUES,
    TOKENS_BY_VALUE,
    RESOLVED_TOKENS,
    stand_in_token,
    stripped,
)

CLEANED_IDENTIFIERS = f"""
SELECT record_id, {CLEAN_SSN} AS ssn, {CLEAN_LICENCE} AS licence_no, nullif({stripped("full_name")}, '') AS full_name
FROM party_intake
"""

CLEANING_COLLISIONS = f"""
WITH {INTAKE_VALUES}
SELECT domain, data AS cleaned, count(DISTINCT spelling) AS spellings, count(DISTINCT record_id) AS record_count,
       bool_or(domain = 'licence_no' AND length(spelling) > 20) AS truncated
FROM (SELECT *, {stripped("raw")} AS spelling FROM intake_values WHERE data IS NOT NULL)
GROUP BY ALL HAVING spellings > 1
"""

RECORDS_WITH_STAND_IN_TOKENS = f"""
SELECT * REPLACE ({stand_in_token(CLEAN_SSN, "'ssn'")} AS ssn,
                  {stand_in_token(CLEAN_LICENCE, "'licence_no'")} AS licence_no)
FROM party_intake
"""

RECORDS_WITH_VAULT_TOKENS = f"""
WITH {TOKENS_BY_VALUE}
SELECT i.* REPLACE (s.token AS ssn, l.token AS licence_no),
       (i.ssn IS NOT NULL AND s.token IS NULL)::INT + (i.licence_no IS NOT NULL AND l.token IS NULL)::INT AS unresolved
FROM (SELECT * REPLACE ({CLEAN_SSN} AS ssn, {CLEAN_LICENCE} AS licence_no) FROM party_intake) i
LEFT JOIN known s ON s.domain = 'ssn' AND s.data = i.ssn
LEFT JOIN known l ON l.domain = 'licence_no' AND l.data = i.licence_no
"""

ROUND_TRIP_FUNNEL = f"""
WITH {INTAKE_VALUES}, {TOKENS_BY_VALUE}, {RESOLVED_TOKENS}
SELECT coalesce(source, 'unknown') AS source, domain, count(*) AS row_count, count(raw) AS raw_values,
       count(v.data) AS cleaned_values, count(known.token) AS tokenized, count(resolved.data) AS came_back
FROM intake_values v LEFT JOIN known USING (domain, data) LEFT JOIN resolved USING (domain, token)
GROUP BY ALL
"""

MATCHED_PARTIES = f"""
WITH records AS (SELECT DISTINCT * FROM ({RECORDS_WITH_VAULT_TOKENS})),
by_ssn AS (SELECT ssn, list(DISTINCT party_id) AS holders FROM ident_history GROUP BY ssn),
by_licence AS (SELECT licence_no, list(DISTINCT party_id) AS holders FROM ident_history GROUP BY licence_no)
SELECT record_id, coalesce(len(s.holders), 0) AS ssn_parties, coalesce(len(l.holders), 0) AS licence_parties,
       CASE WHEN len(s.holders) = 1 THEN s.holders[1] WHEN len(l.holders) = 1 THEN l.holders[1] END AS matched_party_id,
       matched_party_id = party_id AS agrees
FROM records LEFT JOIN by_ssn s USING (ssn) LEFT JOIN by_licence l USING (licence_no)
"""

# DuckDB has no regex lookbehind, so each recursive step consumes the next match and continues with the remaining text.
_NEXT_SSN_PATTERN = "(?s)^(|.*?[^0-9])([0-9]{9}|[0-9]{3}-[0-9]{2}-[0-9]{4})(|[^0-9].*)$"

REMARKS_WITH_STAND_IN_TOKENS = f"""
WITH RECURSIVE steps AS (
    SELECT record_id, '' AS done, remarks AS rest, 0 AS replaced FROM party_intake
    UNION ALL
    SELECT record_id, done || found.before || {stand_in_token("replace(found.mention, '-', '')", "'ssn'")},
           found.after, replaced + 1
    FROM (SELECT *, regexp_extract(rest, '{_NEXT_SSN_PATTERN}', ['before', 'mention', 'after']) AS found FROM steps)
    WHERE found.mention <> ''
)
SELECT record_id, done || rest AS remarks, replaced FROM steps
WHERE rest IS NULL OR NOT regexp_matches(rest, '{_NEXT_SSN_PATTERN}')
"""
