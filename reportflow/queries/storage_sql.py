"""DuckDB SQL for the expected results of the storage queries."""

from reportflow.queries.records_sql import WITH_CHECKED

CREATE_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name,
           (SELECT string_agg(column_name, ',') FROM (DESCRIBE {table})) AS column_names,
           count(*) AS row_count, max({id_column}) AS max_id
    FROM {table}
    """
    for table, id_column in (
        ("oil_production", "id"),
        ("gas_production", "id"),
        ("etl_runs", "run_id"),
        ("quality_issues", "issue_id"),
    )
)

FULL_REFRESH = f"""{WITH_CHECKED}
SELECT row_number() OVER (ORDER BY row_id) AS id, field_name, operator, production_date, volume_m3,
       'AB' AS province
FROM loadable WHERE source_name = 'crude_oil'
"""

DATABASE_REFRESH = f"""{WITH_CHECKED}
SELECT CAST(year(production_date) AS INTEGER) AS production_year, count(*) AS row_count,
       CAST(sum(volume_m3) AS DECIMAL(25,2)) AS total_volume_m3
FROM loadable WHERE source_name = 'natural_gas' GROUP BY ALL
"""

PRODUCTION_UPSERT = f"""{WITH_CHECKED},
winners AS (
    SELECT * FROM loadable WHERE source_name = 'crude_oil'
    QUALIFY row_number() OVER (PARTITION BY field_name, operator, production_date
                               ORDER BY submitted_at DESC NULLS LAST, row_id DESC) = 1
)
SELECT id, field_name, operator, production_date, coalesce(w.volume_m3, o.volume_m3) AS volume_m3,
       province,
       if(row_id IS NOT NULL AND w.volume_m3 IS DISTINCT FROM o.volume_m3, 'updated', 'kept')
           AS action
FROM oil_production o LEFT JOIN winners w USING (field_name, operator, production_date)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM oil_production) + row_number() OVER (ORDER BY row_id),
       field_name, operator, production_date, volume_m3, 'AB', 'inserted'
FROM winners ANTI JOIN oil_production USING (field_name, operator, production_date)
"""

REFRESH_DIFF = f"""{WITH_CHECKED},
old_side AS (
    SELECT struct_pack(field_name, operator, production_date) AS k, count(*) AS n,
           CAST(sum(volume_m3) AS DECIMAL(25,2)) AS volume
    FROM gas_production GROUP BY ALL
),
new_side AS (
    SELECT struct_pack(field_name, operator, production_date) AS k, count(*) AS n,
           CAST(sum(volume_m3) AS DECIMAL(25,2)) AS volume
    FROM loadable WHERE source_name = 'natural_gas' GROUP BY ALL
)
SELECT unnest(coalesce(a.k, b.k)),
       CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       coalesce(a.n, 0) AS old_rows, coalesce(b.n, 0) AS new_rows,
       a.volume AS old_volume_m3, b.volume AS new_volume_m3
FROM old_side a FULL JOIN new_side b ON a.k IS NOT DISTINCT FROM b.k
WHERE a.n IS DISTINCT FROM b.n OR a.volume IS DISTINCT FROM b.volume
"""

CLUSTERED_PRODUCTION_LOOKUP = """
SELECT 'category' AS lookup_name, id, field_name, operator, production_date, volume_m3
FROM oil_production WHERE field_name = 'LIGHT SWEET'
UNION ALL
SELECT 'date', id, field_name, operator, production_date, volume_m3
FROM oil_production WHERE production_date BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
"""

_PRODUCTION_OUTCOME = """
    if(greatest(length(field_name), length(operator)) > 200 OR length(province) > 10,
       'too_long', 'loaded'), id, concat(field_name, operator, province)"""

DATABASE_MIGRATION = f"""
WITH runs AS (
    SELECT 'etl_runs' AS table_name,
           if(length(source_name) > 100 OR length(status) > 20, 'too_long', 'loaded') AS outcome,
           run_id AS id, concat(source_name, status, error_message) AS texts
    FROM etl_runs
), everything AS (
    FROM runs
    UNION ALL SELECT 'oil_production', {_PRODUCTION_OUTCOME} FROM oil_production
    UNION ALL SELECT 'gas_production', {_PRODUCTION_OUTCOME} FROM gas_production
    UNION ALL SELECT 'quality_issues',
        CASE WHEN greatest(length(source_name), length(row_identifier), length(issue_type)) > 100
             THEN 'too_long'
             WHEN run_id IS NOT NULL
                  AND run_id NOT IN (SELECT id FROM runs WHERE outcome = 'loaded')
             THEN 'orphan' ELSE 'loaded' END,
        issue_id, concat(source_name, row_identifier, issue_type, issue_detail)
    FROM quality_issues
)
SELECT table_name, outcome, count(*) AS row_count, max(id) AS max_id,
       CAST(sum(length(texts)) AS BIGINT) AS text_length
FROM everything GROUP BY ALL
"""
