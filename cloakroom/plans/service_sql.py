"""DuckDB SQL equivalents of the queries in :mod:`cloakroom.plans.service`."""


def _parse_objects_sql(body: str) -> str:
    """Build SQL to parse a body into a list of JSON objects, or null. DuckDB needs control characters in strings escaped."""
    segments = rf"""regexp_extract_all({body}, '(?s)"(?:[^"\\]|\\[^\x00-\x1F])*"|.')"""
    escaped_char = r"if(unicode(c) < 32, printf('\u%04x', unicode(c)), c)"
    escaped_string = f"array_to_string([{escaped_char} FOR c IN regexp_extract_all(piece, '(?s).')], '')"
    escaped_json = f"""array_to_string([if(piece LIKE '"%', {escaped_string}, piece) FOR piece IN {segments}], '')"""
    array = f"[if(json_type(parsed) = 'ARRAY', parsed -> '$[*]', NULL) FOR parsed IN [try_cast({escaped_json} AS JSON)]]"
    return f"[items FOR items IN {array} IF len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)][1]"


CALL_ITEMS = f"""parsed AS MATERIALIZED (
    SELECT *, {_parse_objects_sql("request_body")} AS asked, {_parse_objects_sql("response_body")} AS replies FROM service_calls
), calls AS (
    SELECT *, coalesce(http_status = 200 AND len(asked) = len(replies), false) AS usable FROM parsed
), items AS (
    SELECT call_id, item_no::INT AS item_no, direction, item ->> 'tokengroup' AS tokengroup,
           if(direction = 'tokenize', item, reply) ->> 'data' AS data,
           if(direction = 'tokenize', reply, item) ->> 'token' AS token,
           reply ->> 'status' AS status, usable, sent_at
    FROM (SELECT call_id, direction, usable, sent_at, generate_subscripts(asked, 1) AS item_no,
                 unnest(asked) AS item, unnest(if(usable, replies, NULL)) AS reply FROM calls)
)"""

PAIRED_ITEMS = (
    f"WITH {CALL_ITEMS} SELECT * EXCLUDE (usable, sent_at) FROM items WHERE usable"
)

BATCH_OUTCOMES = f"""
WITH {CALL_ITEMS}
SELECT batch_id, count(*) OVER (PARTITION BY batch_id) AS call_count, call_id AS last_call_id,
       coalesce(bool_or(http_status = 401) OVER (attempts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)
           AS refreshed,
       CASE WHEN usable THEN if(call_count = 1, 'answered', 'answered_on_retry')
            WHEN http_status = 200 THEN 'bad_response' WHEN http_status = 401 THEN 'unauthorized'
            WHEN http_status IS NULL THEN 'timeout' ELSE 'http_error' END AS outcome
FROM calls WINDOW attempts AS (PARTITION BY batch_id ORDER BY attempt, call_id)
QUALIFY row_number() OVER attempts = call_count
"""

UNRESOLVED_VALUES = f"""
WITH {CALL_ITEMS}
SELECT direction, tokengroup, if(direction = 'tokenize', data, token) AS request_value,
       count(DISTINCT call_id) AS call_count, max(sent_at) AS last_sent_at
FROM items WHERE request_value IS NOT NULL AND tokengroup IS NOT NULL
GROUP BY ALL HAVING count(*) FILTER (status = 'ok' AND data IS NOT NULL AND token IS NOT NULL) = 0
"""
