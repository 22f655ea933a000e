"""DuckDB expressions for parsing and rounding values, shared by the other ``*_sql`` modules."""

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]"
_NUMBER_PATTERN = r"(?i)[ \t-\r]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)[ \t-\r]*"
_DATE_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def upper(expr: str) -> str:
    """Build SQL to uppercase ``expr``, expanding sharp s since DuckDB maps letters one-to-one."""
    return f"upper(replace({expr}, chr(223), 'SS'))"


def parse_number_sql(expr: str) -> str:
    trimmed = rf"regexp_replace({expr}, '^[ \t-\r+]+|[ \t-\r]+$', '', 'g')"
    is_number = f"regexp_full_match({expr}, '{_NUMBER_PATTERN}')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({trimmed} AS DOUBLE) + 0 END"


def parse_date_sql(expr: str) -> str:
    is_date = (
        f"regexp_full_match({expr}, '{_DATE_PATTERN}') AND {expr} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_date} THEN TRY_CAST(left({expr}, 10) AS DATE) END"


def error_rate_sql(rejected: str, extracted: str) -> str:
    rate = f"coalesce(CAST({rejected} AS DOUBLE) / nullif({extracted}, 0), 0)"
    return f"CAST(printf('%.4f', {rate}) AS DECIMAL(8,4))"


def safe_divide_sql(dividend: str, divisor: str) -> str:
    return f"CAST({dividend} AS DOUBLE) / nullif(CAST({divisor} AS DOUBLE), 0)"
