"""SQL expressions and CTEs shared by the reference queries."""


def stripped(value: str) -> str:
    whitespace = r"[\t-\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    return f"regexp_replace({value}, '^{whitespace}|{whitespace}$', '', 'g')"


def cleaned(value: str, dtype: str) -> str:
    return f"""CASE {dtype}
        WHEN 'int' THEN nullif(replace(replace({stripped(value)}, '-', ''), '.0', ''), '')
        WHEN 'str' THEN rpad(nullif({stripped(value)}, ''), 20, ' ')
        ELSE nullif({stripped(value)}, '') END"""


def cleaned_by_domain(value: str) -> str:
    return cleaned(value, "if(domain = 'ssn', 'int', 'str')")


def _reverse_code_points(value: str) -> str:
    """Build SQL that reverses a string by code point, since DuckDB's built-in ``reverse`` works on graphemes."""
    return f"array_to_string(list_reverse(regexp_extract_all({value}, '(?s).')), '')"


def _digit_permutation(group: str) -> str:
    return f"if({group} = 'ssn', '7391508264', '4820617395')"


def stand_in_token(value: str, group: str) -> str:
    return f"translate({_reverse_code_points(value)}, '0123456789', {_digit_permutation(group)})"


def stand_in_value(token: str, group: str) -> str:
    return f"translate({_reverse_code_points(token)}, {_digit_permutation(group)}, '0123456789')"


def unwritable(text: str) -> str:
    return rf"regexp_matches({text}, '[\x01\r\n]')"


CLEAN_SSN = cleaned("ssn", "'int'")
CLEAN_LICENCE = cleaned("licence_no", "'str'")

INTAKE_VALUES = f"""intake_values AS (
    SELECT *, 'ssn' AS domain, ssn AS raw, {CLEAN_SSN} AS data FROM party_intake
    UNION ALL
    SELECT *, 'licence_no', licence_no, {CLEAN_LICENCE} FROM party_intake
)"""

HISTORY_TOKENS = """history_cells AS (
    SELECT *, 'ssn' AS domain, ssn AS token FROM ident_history
    UNION ALL
    SELECT *, 'licence_no', licence_no FROM ident_history
), history_tokens AS (
    SELECT * FROM history_cells WHERE token IS NOT NULL
)"""

RESOLVED_TOKENS = """resolved AS (
    SELECT tokengroup AS domain, token, min(original_value) AS data
    FROM token_vault WHERE tokengroup IS NOT NULL AND token IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT original_value) = 1
)"""

TOKENS_BY_VALUE = """known AS (
    SELECT tokengroup AS domain, original_value AS data, min(token) AS token FROM token_vault GROUP BY ALL
)"""

DELIVERED_TOKENS = """delivered AS (
    SELECT DISTINCT domain, token FROM token_ledger WHERE run_id IN (SELECT run_id FROM export_runs)
)"""

EXPORTABLE = f"""{HISTORY_TOKENS}, {RESOLVED_TOKENS}, {DELIVERED_TOKENS}, exportable AS (
    SELECT *, token AS tokenised_data, data AS actual_data
    FROM history_tokens JOIN resolved USING (domain, token)
    WHERE NOT {unwritable("token || data")}
), undelivered AS (
    SELECT * FROM exportable ANTI JOIN delivered USING (domain, token)
)"""
