"""DuckDB SQL equivalents of the record queries."""

from reportflow.queries.scalar_sql import (
    parse_date_sql,
    parse_number_sql,
    safe_divide_sql,
    error_rate_sql,
    strip_sql,
    upper,
)

# Row-level validation error codes. Requires the parsed_volume and parsed_date columns.
ROW_ERRORS = f"""nullif(concat_ws(';',
    CASE WHEN coalesce({strip_sql("field_name")}, '') = '' THEN 'missing_field_name' END,
    CASE WHEN coalesce({strip_sql("operator")}, '') = '' THEN 'missing_operator' END,
    CASE WHEN parsed_volume IS NULL THEN 'invalid_volume' END,
    CASE WHEN parsed_volume < 0 THEN 'negative_volume' END,
    CASE WHEN parsed_date IS NULL THEN 'invalid_production_date' END,
    CASE WHEN year(parsed_date) NOT BETWEEN 1900 AND 2100 THEN 'invalid_production_year' END
), '')"""

_VALIDATION = f"""
batches AS (
    SELECT batch_id, source_name,
           [c FOR c IN ['field_name', 'operator', 'production_date', 'volume_m3']
            IF NOT list_contains(column_names, c)] AS lacking
    FROM record_batches
),
parsed AS (
    SELECT *, {parse_number_sql("volume_m3")} AS parsed_volume, {parse_date_sql("production_date")} AS parsed_date,
           batch_id IN (SELECT batch_id FROM batches WHERE len(lacking) > 0) AS lacks_columns,
           count(*) OVER same_key AS copy_count, min(row_id) OVER same_key AS first_row_id
    FROM incoming
    WINDOW same_key AS (PARTITION BY batch_id, field_name, operator, production_date)
),
row_checked AS (
    SELECT *, if(lacks_columns, 'missing_required_columns', {ROW_ERRORS}) AS row_errors FROM parsed
),
checked AS (
    SELECT *, if(copy_count > 1 AND NOT lacks_columns,
                 concat_ws(';', row_errors, 'duplicate_record'), row_errors) AS validation_errors,
           TRY_CAST(CAST(parsed_volume AS VARCHAR) AS DECIMAL(15,2)) AS stored_volume,
           CASE WHEN length(field_name) > 200 THEN 'field_name_too_long'
                WHEN length(operator) > 200 THEN 'operator_too_long'
                WHEN stored_volume IS NULL THEN 'volume_overflow' END AS violation
    FROM row_checked
),
loadable AS (
    SELECT row_id, source_name, field_name, operator, parsed_date AS production_date,
           stored_volume AS volume_m3, submitted_at
    FROM checked WHERE validation_errors IS NULL AND violation IS NULL
),
codes AS (
    SELECT *, unnest(string_split(validation_errors, ';')) AS issue_type,
           generate_subscripts(string_split(validation_errors, ';'), 1) AS code_no
    FROM checked
),
summaries AS (
    SELECT b.batch_id, b.source_name, lacking, count(row_id) AS rows_extracted,
           count(row_id) - count(validation_errors) AS rows_valid,
           count(validation_errors) AS rows_rejected,
           {error_rate_sql("count(validation_errors)", "count(row_id)")} AS error_rate
    FROM batches b LEFT JOIN checked USING (batch_id) GROUP BY ALL
)"""

WITH_CHECKED = f"WITH incoming AS (SELECT * FROM raw_records), {_VALIDATION}"

VALIDATE_RECORDS = f"""{WITH_CHECKED}
SELECT row_id, batch_id, validation_errors IS NULL AS is_valid, validation_errors FROM checked
"""

# Regex pattern and replacement that convert each non-ISO date format to ISO.
_REWRITES = {
    "yyyy/MM/dd": (r"^(\d{4})/(\d\d)/(\d\d)$", r"\1-\2-\3"),
    "MM/dd/yyyy": (r"^(\d\d)/(\d\d)/(\d{4})$", r"\3-\1-\2"),
    "dd/MM/yyyy": (r"^(\d\d)/(\d\d)/(\d{4})$", r"\3-\2-\1"),
    "FYyyyy": (r"^FY(\d{4})$", r"\1-01-01"),
}
_READINGS = {"iso": parse_date_sql("production_date")} | {
    fmt: parse_date_sql(
        f"regexp_replace(production_date, '{pattern}', '{replacement}')"
    )
    for fmt, (pattern, replacement) in _REWRITES.items()
}
_FIRST_FORMAT = " ".join(
    f"WHEN ({sql}) IS NOT NULL THEN '{fmt}'" for fmt, sql in _READINGS.items()
)
_FIRST_READING = f"coalesce({', '.join(_READINGS.values())})"

VALIDATE_WITH_DATE_FORMATS = f"""{WITH_CHECKED.replace(_READINGS["iso"], _FIRST_READING)}
SELECT row_id, batch_id, CASE {_FIRST_FORMAT} END AS date_format, parsed_date,
       validation_errors IS NULL AS is_valid, validation_errors
FROM checked
"""

PARSE_RECORD_VALUES = (
    f"{WITH_CHECKED} SELECT row_id, parsed_volume, parsed_date FROM parsed"
)

VALID_RECORDS = f"""{WITH_CHECKED}
SELECT row_id, batch_id, source_name, field_name, operator, parsed_date AS production_date,
       parsed_volume AS volume_m3, note
FROM checked WHERE validation_errors IS NULL
"""

VALIDATION_SUMMARY = f"""{WITH_CHECKED}
SELECT * EXCLUDE (lacking), nullif(array_to_string(lacking, ';'), '') AS missing_columns
FROM summaries
"""

ERRORS_BY_TYPE = f"""{WITH_CHECKED}
SELECT batch_id, issue_type, count(*) AS error_count
FROM codes JOIN batches USING (batch_id) WHERE len(lacking) = 0 GROUP BY ALL
UNION ALL
SELECT batch_id, 'missing_required_columns', len(lacking) FROM batches WHERE len(lacking) > 0
"""

DUPLICATE_KEY_GROUPS = f"""{WITH_CHECKED}
SELECT first_row_id, batch_id, field_name, operator, production_date, count(*) AS row_count,
       max(row_id) AS last_row_id, count(DISTINCT parsed_volume) AS distinct_volumes,
       count(DISTINCT parsed_volume) > 1 AS is_conflict
FROM parsed WHERE copy_count > 1 GROUP BY ALL
"""

REJECTED_PREVIEW = f"""{WITH_CHECKED}
SELECT batch_id,
       CAST(row_number() OVER (PARTITION BY batch_id ORDER BY row_id) AS INTEGER) AS preview_rank,
       row_id, source_name, field_name, operator, production_date, volume_m3, validation_errors
FROM checked WHERE validation_errors IS NOT NULL QUALIFY preview_rank <= 5
"""

CONFORM_SCHEMA = f"""{WITH_CHECKED}
SELECT row_id, parsed_date AS production_date, stored_volume AS volume_m3, 'AB' AS province,
       violation
FROM checked WHERE validation_errors IS NULL
"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT source_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER ({strip_sql(name)} = '') AS blank_count,
           count(DISTINCT {name}) AS distinct_count,
           CAST(max(length({name})) AS INTEGER) AS max_length
    FROM raw_records GROUP BY source_name
    """ for name in ("field_name", "operator", "production_date", "volume_m3", "note"))

_OPERATOR_KEY = f"coalesce({upper(strip_sql('operator'))}, '')"

OPERATOR_QUALITY_SCORECARD = f"""{WITH_CHECKED},
operators AS (
    SELECT {_OPERATOR_KEY} AS operator_key, count(*) AS row_count,
           count(DISTINCT batch_id) AS batch_count, count(validation_errors) AS rejected_count
    FROM checked GROUP BY 1
),
faults AS (
    SELECT {_OPERATOR_KEY} AS operator_key, issue_type, count(*) AS n FROM codes GROUP BY 1, 2
)
SELECT operators.*, {safe_divide_sql("rejected_count", "row_count")} AS rejected_share,
       issue_type AS top_issue
FROM operators LEFT JOIN faults USING (operator_key)
QUALIFY row_number() OVER (PARTITION BY operator_key ORDER BY n DESC, issue_type) = 1
"""

CUSTOM_SOURCE_REFRESH = f"""
WITH incoming AS (
    SELECT * REPLACE ({upper(strip_sql("field_name"))} AS field_name,
                      {strip_sql("operator")} AS operator)
    FROM raw_records
), {_VALIDATION}
SELECT batch_id, source_name, 'success' AS status, rows_extracted, rows_valid AS rows_loaded,
       rows_rejected, error_rate,
       (SELECT count(*) FROM codes WHERE codes.batch_id = summaries.batch_id) AS issue_rows
FROM summaries
"""

STREAM_RECORD_CHECKS = f"""{WITH_CHECKED}
SELECT row_id, batch_id, if(row_errors IS NULL, 'accepted', 'quarantine') AS destination,
       row_errors AS validation_errors
FROM checked
"""

STREAM_DUPLICATE_KEYS = f"""{WITH_CHECKED}
SELECT row_id, batch_id, first_row_id, copy_count FROM parsed WHERE copy_count > 1
"""

STREAM_DAILY_ERROR_RATE = f"""{WITH_CHECKED}
SELECT source_name, CAST(submitted_at AS DATE) AS submitted_day, count(*) AS rows_received,
       count(row_errors) AS rows_rejected, {safe_divide_sql("count(row_errors)", "count(*)")} AS error_rate
FROM checked GROUP BY ALL
"""

STREAM_YEARLY_TOTALS = f"""{WITH_CHECKED},
latest AS (
    SELECT * FROM checked WHERE row_errors IS NULL AND violation IS NULL
    QUALIFY row_number() OVER (PARTITION BY source_name, field_name, operator, parsed_date
                               ORDER BY submitted_at DESC NULLS LAST, row_id DESC) = 1
)
SELECT source_name, CAST(year(parsed_date) AS INTEGER) AS production_year, count(*) AS key_count,
       CAST(sum(stored_volume) AS DECIMAL(25,2)) AS total_volume_m3
FROM latest GROUP BY ALL
"""
