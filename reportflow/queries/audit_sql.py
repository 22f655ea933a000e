"""DuckDB reference SQL for the audit queries."""

from reportflow.queries.records_sql import WITH_CHECKED
from reportflow.queries.scalar_sql import parse_number_sql, safe_divide_sql, strip_sql

_ISSUE_COUNT = "(SELECT count(*) FROM quality_issues i WHERE i.run_id = r.run_id)"

ISSUE_LOG_APPEND = f"""{WITH_CHECKED},
new_runs AS (
    SELECT batch_id, (SELECT coalesce(max(run_id), 0) FROM etl_runs)
                     + row_number() OVER (ORDER BY batch_id) AS run_id
    FROM (SELECT DISTINCT batch_id FROM raw_records)
)
SELECT (SELECT coalesce(max(issue_id), 0) FROM quality_issues)
       + row_number() OVER (ORDER BY row_id, code_no) AS issue_id,
       run_id, source_name, CAST(row_id AS VARCHAR) AS row_identifier, issue_type,
       CAST(to_json(struct_pack(source_name, field_name, operator, production_date, volume_m3,
                                note, validation_errors)) AS VARCHAR) AS issue_detail
FROM codes JOIN new_runs USING (batch_id)
"""

_WITH_CALLS = """
WITH calls AS (
    SELECT DISTINCT * FROM run_events
    WHERE (event_type = 'start' AND source_name IS NOT NULL)
       OR (event_type = 'finish' AND status IS NOT NULL)
),
starts AS (
    SELECT * FROM calls WHERE event_type = 'start'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at, event_id) = 1
),
finishes AS (
    SELECT * FROM calls WHERE event_type = 'finish'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) = 1
)"""

RUN_LOG_MERGE = f"""{_WITH_CALLS},
started AS (
    SELECT * FROM etl_runs
    UNION ALL
    SELECT run_id, source_name, event_at, NULL, 'running', 0, 0, 0, CAST(0 AS DECIMAL(8,4)), NULL
    FROM starts ANTI JOIN etl_runs USING (run_id)
)
SELECT * FROM started ANTI JOIN finishes USING (run_id)
UNION ALL
SELECT run_id, s.source_name, started_at, event_at, f.status, coalesce(f.rows_extracted, 0),
       coalesce(f.rows_loaded, 0), coalesce(f.rows_rejected, 0),
       CAST(coalesce(f.error_rate, 0) AS DECIMAL(8,4)), f.error_message
FROM started s JOIN finishes f USING (run_id)
"""

STREAM_RUN_STATUS = f"""{_WITH_CALLS}
SELECT run_id, s.source_name, s.event_at AS started_at, f.event_at AS finished_at,
       coalesce(f.status, 'running') AS status,
       epoch_us(f.event_at) - epoch_us(s.event_at) AS duration_us, event_count
FROM (SELECT run_id, count(*) AS event_count FROM calls GROUP BY ALL)
LEFT JOIN starts s USING (run_id) LEFT JOIN finishes f USING (run_id)
"""

STREAM_ISSUE_ALERTS = """
SELECT source_name, issue_type, window_start, count(*) AS issue_count,
       max(created_at) AS last_issue_at
FROM (SELECT *, CAST(created_at AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
      FROM quality_issues WHERE created_at IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 10
"""

CASCADE_DELETE = """
WITH purged AS (SELECT run_id FROM etl_runs WHERE started_at < TIMESTAMP '2024-01-01')
SELECT 'runs' AS log_name, run_id AS entry_id, run_id, source_name
FROM etl_runs ANTI JOIN purged USING (run_id)
UNION ALL
SELECT 'issues', issue_id, run_id, source_name FROM quality_issues ANTI JOIN purged USING (run_id)
"""

CLOSE_ABANDONED_RUNS = f"""
SELECT run_id, source_name, started_at, TIMESTAMP '2026-01-01' AS finished_at, 'failed' AS status,
       'abandoned' AS error_message, {_ISSUE_COUNT} AS issue_count
FROM etl_runs r
WHERE r.status = 'running' AND (started_at IS NULL OR started_at < TIMESTAMP '2025-12-31')
"""

CLUSTERED_AUDIT_LOOKUP = f"""
WITH counted AS (SELECT run_id, source_name, status, {_ISSUE_COUNT} AS issue_count FROM etl_runs r)
SELECT 'source' AS lookup_name, * FROM counted WHERE source_name = 'natural_gas'
UNION ALL
SELECT 'status', * FROM counted WHERE status = 'failed'
"""

LATEST_RUNS = """
SELECT * EXCLUDE (run_id, started_at, finished_at, rows_extracted, error_message), finished_at
FROM etl_runs ORDER BY started_at DESC NULLS FIRST, run_id DESC LIMIT 10
"""

_SUCCESS_SUMS = ", ".join(
    f"CAST(coalesce(sum({name}) FILTER (status = 'success'), 0) AS BIGINT) AS {name}"
    for name in ("rows_extracted", "rows_loaded", "rows_rejected")
)

AUDIT_SUMMARY = f"""
WITH years AS (
    SELECT source_name, CAST(year(started_at) AS INTEGER) AS run_year, count(*) AS run_count,
           count(*) FILTER (status = 'success') AS success_count,
           count(*) FILTER (status = 'failed') AS failed_count,
           count(*) FILTER (status = 'running') AS running_count, {_SUCCESS_SUMS},
           avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6)
               FILTER (status = 'success' AND finished_at >= started_at) AS mean_seconds
    FROM etl_runs GROUP BY 1, 2
)
SELECT * EXCLUDE (mean_seconds),
       coalesce({safe_divide_sql("rows_rejected", "rows_extracted")}, 0) AS pooled_error_rate, mean_seconds
FROM years
"""

SOURCE_FRESHNESS = """
WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY source_name
                                 ORDER BY started_at DESC NULLS LAST, run_id DESC) AS age,
           count(*) OVER (PARTITION BY source_name) AS run_count
    FROM etl_runs
),
successes AS (
    SELECT * FROM aged WHERE status = 'success'
    QUALIFY age = min(age) OVER (PARTITION BY source_name)
)
SELECT source_name, l.run_id AS last_run_id, l.status AS last_status,
       s.run_id AS last_success_run_id, s.started_at AS last_success_at,
       coalesce(s.age - 1, l.run_count) AS runs_since_success,
       coalesce(s.started_at < TIMESTAMP '2025-12-01', true) AS is_overdue
FROM aged l LEFT JOIN successes s USING (source_name) WHERE l.age = 1
"""

FAILURE_STREAKS = """
WITH history AS (
    SELECT *, row_number() OVER by_start AS place,
           row_number() OVER by_start - row_number() OVER (
               PARTITION BY source_name, status ORDER BY started_at, run_id) AS island
    FROM etl_runs WHERE started_at IS NOT NULL AND status IN ('success', 'failed')
    WINDOW by_start AS (PARTITION BY source_name ORDER BY started_at, run_id)
),
streaks AS (
    SELECT arg_min(run_id, place) AS first_run_id, source_name, min(started_at) AS first_failed_at,
           arg_max(run_id, place) AS last_run_id, count(*) AS failed_runs, max(place) + 1 AS place
    FROM history WHERE status = 'failed' GROUP BY source_name, island
)
SELECT streaks.* EXCLUDE (place), run_id AS recovery_run_id, finished_at AS recovered_at
FROM streaks LEFT JOIN history USING (source_name, place)
"""

_PATTERN = """regexp_replace(
    regexp_replace(split_part(error_message, chr(10), 1), '''[^'']*''', '?', 'g'),
    '[0-9]+', '#', 'g')"""

FAILURE_CAUSES = f"""
SELECT coalesce(nullif({strip_sql(_PATTERN)}, ''), '(none)') AS cause, count(*) AS run_count,
       count(DISTINCT source_name) AS source_count, min(started_at) AS first_seen,
       max(started_at) AS last_seen, min(run_id) AS example_run_id
FROM etl_runs WHERE status = 'failed' GROUP BY 1
"""

ERROR_RATE_SPIKES = """
SELECT run_id, source_name, error_rate, CAST(count(*) OVER baseline AS INTEGER) AS baseline_runs,
       avg(CAST(error_rate AS DOUBLE)) OVER baseline AS baseline_rate
FROM etl_runs WHERE status = 'success' AND started_at IS NOT NULL AND error_rate IS NOT NULL
WINDOW baseline AS (PARTITION BY source_name ORDER BY started_at, run_id
                    ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_runs >= 3
    AND error_rate * baseline_runs - sum(error_rate) OVER baseline > 0.1 * baseline_runs
"""

RUN_ISSUE_RECONCILIATION = """
WITH logged AS (
    SELECT r.run_id, r.source_name, rows_extracted, rows_loaded, rows_rejected,
           count(DISTINCT row_identifier) AS rejected_logged, count(issue_id) AS issue_rows,
           count(row_identifier)
           > count(DISTINCT (row_identifier, issue_type)) FILTER (row_identifier IS NOT NULL)
               AS has_repeat
    FROM etl_runs r LEFT JOIN quality_issues USING (run_id) WHERE status = 'success' GROUP BY ALL
)
SELECT run_id, source_name, rows_rejected, rejected_logged, issue_rows,
       concat_ws(';',
           CASE WHEN rows_extracted + rows_loaded + rows_rejected IS NULL THEN 'null_counter' END,
           CASE WHEN rows_extracted <> rows_loaded + rows_rejected THEN 'unbalanced' END,
           CASE WHEN rows_rejected <> rejected_logged THEN 'issue_mismatch' END,
           CASE WHEN has_repeat THEN 'repeated_issue' END) AS problems
FROM logged WHERE problems <> ''
"""

ORPHAN_ISSUES = """
SELECT issue_id, run_id, source_name, issue_type FROM quality_issues
WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM etl_runs)
"""

_JSON_STRINGS = ", ".join(
    f"CASE WHEN json_type(detail, '$.{key}') = 'VARCHAR' THEN detail ->> '$.{key}' END AS {key}"
    for key in ("field_name", "operator", "production_date", "validation_errors")
)

_WITH_RECOVERED = f"""
WITH details AS (
    SELECT *, CASE WHEN json_valid(issue_detail) THEN issue_detail END AS detail FROM quality_issues
),
recovered AS (
    SELECT *, coalesce(json_type(detail) = 'OBJECT', false) AS is_parsed, {_JSON_STRINGS},
           {parse_number_sql("(detail ->> '$.volume_m3')")} AS volume_m3
    FROM details
)"""

ISSUE_DETAIL_RECORDS = f"""{_WITH_RECOVERED}
SELECT issue_id, is_parsed, field_name, operator, production_date, volume_m3, validation_errors
FROM recovered
"""

RECURRING_ISSUES = f"""{_WITH_RECOVERED}
SELECT source_name, issue_type, field_name, operator, production_date,
       count(DISTINCT run_id) AS run_count, count(*) AS issue_count,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM recovered WHERE run_id IS NOT NULL AND is_parsed GROUP BY ALL HAVING run_count >= 3
"""

ISSUE_REVIEW_SAMPLE = """
SELECT issue_type,
       CAST(row_number() OVER (same_type ORDER BY sha256('review:' || issue_id)) AS INTEGER)
           AS sample_rank,
       issue_id, run_id, source_name, count(*) OVER same_type AS type_size
FROM quality_issues WINDOW same_type AS (PARTITION BY issue_type) QUALIFY sample_rank <= 50
"""
