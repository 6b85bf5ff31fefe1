"""DuckDB SQL reference queries for :mod:`cloakroom.plans.feeds`."""

from cloakroom.plans.common_sql import (
    TOKENS_BY_VALUE,
    cleaned,
    stand_in_token,
    stripped,
    unwritable,
)

_WINDOWS_1252 = [
    ord(bytes([byte]).decode("cp1252", "ignore") or chr(byte)) for byte in range(256)
]

_DECODED = f"""unframed AS (
    SELECT file_id, line_no,
           bool_or(try(decode(raw_line)) IS NULL) OVER file AS used_fallback,
           regexp_replace(hex(raw_line), if(line_no = min(line_no) OVER file, '^EFBBBF|0D$', '0D$'), '', 'g') AS digits
    FROM feed_lines WINDOW file AS (PARTITION BY file_id)
), decoded AS (
    SELECT file_id, line_no,
           if(used_fallback,
              coalesce(array_to_string([chr({_WINDOWS_1252}[('0x' || pair)::INT + 1])
                                        FOR pair IN regexp_extract_all(digits, '..')], ''), ''),
              try(decode(unhex(digits)))) AS line,
           used_fallback
    FROM unframed
)"""

FEED_ROWS = f"""{_DECODED}, feed_rows AS (
    SELECT *, len(fields)::INT AS field_count,
           first(len(fields)) OVER (PARTITION BY file_id ORDER BY line_no)::INT AS width
    FROM (SELECT file_id, line_no, string_split(line, delimiter) AS fields
          FROM decoded JOIN feed_specs USING (file_id) WHERE line <> '')
), shapes AS (
    SELECT file_id, count(*) AS rows_in, min(width) AS width, max(field_count) > min(width) AS too_wide
    FROM feed_rows GROUP BY file_id
), entries AS (
    SELECT file_id, rule_no::INT AS rule_no, col_position[rule_no] AS col_position, tokengroup[rule_no] AS tokengroup,
           tokentemplate[rule_no] AS tokentemplate, dtype[rule_no] AS dtype
    FROM (SELECT *, generate_subscripts(list_zip(col_position, tokengroup, tokentemplate, dtype), 1) AS rule_no
          FROM feed_specs)
), rules AS (
    SELECT entries.*, width,
           CASE WHEN col_position IS NULL OR tokengroup IS NULL OR tokentemplate IS NULL OR dtype IS NULL
                THEN 'incomplete'
                WHEN row_number() OVER (PARTITION BY file_id, col_position ORDER BY rule_no) > 1 THEN 'repeated'
                WHEN width IS NULL THEN 'no_rows'
                WHEN col_position NOT BETWEEN 1 AND width THEN 'out_of_range'
                ELSE 'ok' END AS verdict
    FROM entries LEFT JOIN shapes USING (file_id)
), good_cells AS (
    SELECT file_id, line_no, col_position, fields[col_position] AS field, tokengroup, tokentemplate, dtype,
           if(dtype IS NOT NULL, {cleaned("fields[col_position]", "dtype")}, NULL) AS data
    FROM (SELECT *, unnest(generate_series(1, width)) AS col_position FROM feed_rows)
    LEFT JOIN rules USING (file_id, col_position)
    WHERE file_id NOT IN (SELECT file_id FROM shapes WHERE too_wide
                          UNION SELECT file_id FROM rules WHERE verdict <> 'ok')
)"""

FEED_ENCODINGS = """
SELECT *, CASE WHEN invalid_lines > 0 THEN 'windows-1252'
               WHEN non_ascii_lines > 0 THEN 'utf-8' ELSE 'ascii' END AS encoding
FROM (SELECT file_id, count(*) AS line_count, sum(octet_length(raw_line))::BIGINT AS byte_count,
             count(*) FILTER (regexp_matches(hex(raw_line), '^(..)*[89A-F]')) AS non_ascii_lines,
             count(*) FILTER (try(decode(raw_line)) IS NULL) AS invalid_lines
      FROM feed_lines GROUP BY file_id)
"""

DECODED_LINES = f"WITH {_DECODED} SELECT * FROM decoded"

RULE_VALIDATION_RESULTS = f"WITH {FEED_ROWS} SELECT file_id, rule_no, col_position, tokengroup, width, verdict FROM rules"

MALFORMED_LINES = f"""
WITH {FEED_ROWS}
SELECT file_id, line_no, field_count, width,
       CASE WHEN field_count > width THEN 'too_wide'
            WHEN {unwritable("array_to_string(fields, '')")} THEN 'control_character'
            WHEN field_count < width THEN 'short' END AS problem
FROM feed_rows WHERE problem IS NOT NULL
"""

BLANK_COLUMNS = f"""
WITH {FEED_ROWS}, cells AS (
    SELECT file_id, col_position, coalesce(fields[col_position], '') AS field
    FROM feed_rows JOIN (SELECT DISTINCT file_id, col_position FROM rules) USING (file_id)
    WHERE col_position BETWEEN 1 AND width
)
SELECT file_id, col_position, count(*) AS row_count, count(*) FILTER (field = '') AS null_fields,
       count(*) FILTER (field <> '' AND {stripped("field")} = '') AS blank_fields,
       bool_and({stripped("field")} = '') AS all_blank
FROM cells GROUP BY ALL
"""

DISTINCT_REQUESTS = f"""
WITH {FEED_ROWS}
SELECT tokengroup, tokentemplate, data, count(*) AS occurrences, count(DISTINCT file_id) AS file_count
FROM good_cells WHERE data IS NOT NULL GROUP BY ALL
"""

LEAKING_COLUMNS = rf"""
WITH {FEED_ROWS}, uncovered AS (
    SELECT file_id, line_no, position, regexp_replace(translate(field, '<>', '__'), '[0-9]+', '<\0>', 'g') AS bracketed
    FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS position FROM feed_rows)
    JOIN feed_specs USING (file_id) WHERE NOT list_contains(col_position, position)
), numbers AS (
    SELECT *, translate(unnest(regexp_extract_all(bracketed, '<\d{{9}}>|<\d{{3}}>-<\d{{2}}>-<\d{{4}}>')), '<->', '')
              AS number
    FROM uncovered
)
SELECT file_id, position::INT AS col_position, count(DISTINCT line_no) AS leaking_rows,
       count(DISTINCT number) AS distinct_values, min(line_no) AS first_line_no
FROM numbers WHERE number IN (SELECT original_value FROM token_vault WHERE tokengroup = 'ssn') GROUP BY ALL
"""


def _tokenized_lines_sql(token_expr: str) -> str:
    return f"""
WITH {FEED_ROWS}, {TOKENS_BY_VALUE}, outputs AS (
    SELECT file_id, line_no, col_position, coalesce(if(dtype IS NULL, field, {token_expr}), '') AS output
    FROM (SELECT *, tokengroup AS domain FROM good_cells) LEFT JOIN known USING (domain, data)
)
SELECT file_id, line_no, string_agg(output, chr(1) ORDER BY col_position) AS line
FROM outputs GROUP BY ALL HAVING NOT bool_or({unwritable("output")})
"""


LINES_WITH_STAND_IN_TOKENS = _tokenized_lines_sql(stand_in_token("data", "domain"))
LINES_WITH_VAULT_TOKENS = _tokenized_lines_sql("token")
