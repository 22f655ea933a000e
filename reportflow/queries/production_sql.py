"""DuckDB reference SQL for the production queries."""

from reportflow.queries.records_sql import ROW_ERRORS
from reportflow.queries.scalar_sql import safe_divide_sql

_TOTAL = "CAST(sum(volume_m3) AS DECIMAL(25,2))"

_WITH = """
WITH RECURSIVE production AS (
    SELECT *, CAST(year(production_date) AS INTEGER) AS production_year
    FROM (SELECT 'crude_oil' AS source_name, * FROM oil_production
          UNION ALL SELECT 'natural_gas', * FROM gas_production)
),
points AS (
    SELECT source_name, operator, field_name, production_year, volume_m3, id FROM production
    WHERE operator IS NOT NULL AND field_name IS NOT NULL AND volume_m3 >= 0
      AND production_year BETWEEN 1900 AND 2100
    QUALIFY id = max(id) OVER (PARTITION BY source_name, operator, field_name, production_year)
),
successors AS (
    SELECT old_name, new_name FROM operator_aliases WHERE new_name <> old_name
    QUALIFY row_number() OVER (PARTITION BY old_name
                               ORDER BY changed_on DESC NULLS LAST, new_name) = 1
),
resolved(old_name, current_name, hops) AS (
    SELECT old_name, new_name, 1 FROM successors
    WHERE new_name NOT IN (SELECT old_name FROM successors)
    UNION ALL
    SELECT s.old_name, current_name, hops + 1
    FROM successors s JOIN resolved r ON s.new_name = r.old_name
)"""

_BY_YEAR = (
    f"{_WITH} SELECT production_year, {_TOTAL} AS total_volume_m3 FROM production"
)

OIL_PRODUCTION_BY_YEAR = f"""{_BY_YEAR}
WHERE source_name = 'crude_oil' GROUP BY ALL ORDER BY 1 NULLS LAST
"""

GAS_PRODUCTION_BY_YEAR = f"""{_BY_YEAR}
WHERE source_name = 'natural_gas' GROUP BY ALL ORDER BY 1 NULLS LAST
"""

_LEVELS = " UNION ALL ".join(
    f"""
    SELECT '{level}' AS level_name, source_name, CAST({year} AS INTEGER) AS production_year,
           CAST({member} AS VARCHAR) AS member, count(*) AS row_count,
           count(DISTINCT operator) AS operator_count, {_TOTAL} AS total_volume_m3
    FROM production GROUP BY 1, 2, 3, 4
    """
    for level, year, member in (
        ("source", "NULL", "NULL"),
        ("year", "production_year", "NULL"),
        ("province", "production_year", "province"),
        ("category", "production_year", "field_name"),
    )
)

_SHARE = safe_divide_sql("total_volume_m3", "sum(total_volume_m3) OVER whole_year")

PRODUCTION_OVERVIEW = f"""{_WITH}
SELECT *, CASE WHEN level_name IN ('province', 'category') THEN {_SHARE} END AS share_of_year
FROM ({_LEVELS})
WINDOW whole_year AS (PARTITION BY level_name, source_name, production_year)
"""

TOP_OPERATORS_BY_YEAR = f"""{_WITH},
operators AS (
    SELECT source_name, production_year, operator, {_TOTAL} AS total_volume_m3 FROM production
    WHERE operator IS NOT NULL AND production_date IS NOT NULL AND volume_m3 IS NOT NULL
    GROUP BY ALL
)
SELECT source_name, production_year,
       CAST(row_number() OVER (whole_year ORDER BY total_volume_m3 DESC, operator) AS INTEGER)
           AS operator_rank,
       operator, total_volume_m3, {_SHARE} AS share_of_year
FROM operators WINDOW whole_year AS (PARTITION BY source_name, production_year)
QUALIFY operator_rank <= 10
"""

GAS_OIL_RATIO = f"""{_WITH}
SELECT operator, production_year,
       CAST(sum(volume_m3) FILTER (source_name = 'crude_oil') AS DECIMAL(25,2)) AS oil_volume_m3,
       CAST(sum(volume_m3) FILTER (source_name = 'natural_gas') AS DECIMAL(25,2)) AS gas_volume_m3,
       {safe_divide_sql("gas_volume_m3", "oil_volume_m3")} AS gas_oil_ratio
FROM production WHERE operator IS NOT NULL AND production_date IS NOT NULL GROUP BY 1, 2
"""

PRODUCTION_TRENDS = f"""{_WITH}
SELECT p.* EXCLUDE (id), CAST(p.volume_m3 - e.volume_m3 AS DECIMAL(16,2)) AS change_m3,
       {safe_divide_sql("p.volume_m3 - e.volume_m3", "e.volume_m3")} AS change_ratio,
       avg(CAST(p.volume_m3 AS DOUBLE)) OVER (
           PARTITION BY p.source_name, p.operator, p.field_name ORDER BY p.production_year
           RANGE 2 PRECEDING) AS mean_3y
FROM points p LEFT JOIN points e
  ON e.source_name = p.source_name AND e.operator = p.operator AND e.field_name = p.field_name
 AND e.production_year = p.production_year - 1
"""

CUMULATIVE_PRODUCTION = f"""{_WITH},
yearly AS (
    SELECT *, CAST(CAST(volume_m3 AS DECIMAL(25,2))
                   * (make_date(production_year + 1, 1, 1) - make_date(production_year, 1, 1))
                   AS DECIMAL(19,2)) AS year_volume_m3
    FROM points
)
SELECT source_name, operator, field_name, production_year, year_volume_m3,
       CAST(sum(year_volume_m3) OVER so_far AS DECIMAL(29,2)) AS cumulative_m3,
       arg_max(production_year, (volume_m3, -production_year)) OVER so_far AS peak_year
FROM yearly
WINDOW so_far AS (PARTITION BY source_name, operator, field_name ORDER BY production_year)
"""

FILL_MISSING_YEARS = f"""{_WITH},
steps AS (
    SELECT source_name, operator, field_name, production_year AS previous_year,
           lead(production_year) OVER series AS next_year, CAST(volume_m3 AS DOUBLE) AS rate,
           CAST(lead(volume_m3) OVER series - volume_m3 AS DOUBLE) AS rise
    FROM points
    WINDOW series AS (PARTITION BY source_name, operator, field_name ORDER BY production_year)
)
SELECT source_name, operator, field_name, CAST(gap AS INTEGER) AS production_year, previous_year,
       next_year,
       rate + rise * (gap - previous_year) / (next_year - previous_year) AS estimated_volume_m3
FROM (SELECT *, unnest(range(previous_year + 1, next_year)) AS gap FROM steps)
"""

UNIT_SLIP_OUTLIERS = f"""{_WITH},
compared AS (
    SELECT *, median(CAST(volume_m3 AS DECIMAL(25,3))) OVER series AS middle
    FROM points WHERE volume_m3 > 0
    WINDOW series AS (PARTITION BY source_name, operator, field_name)
    QUALIFY count(*) OVER series >= 5
)
SELECT source_name, id, operator, field_name, production_year, volume_m3,
       CAST(middle AS DOUBLE) AS median_m3, if(volume_m3 > middle, 'high', 'low') AS direction
FROM compared WHERE volume_m3 >= 100 * middle OR 100 * volume_m3 <= middle
"""

DECLINE_CURVE_FIT = f"""{_WITH}
SELECT source_name, operator, field_name, count(*) AS point_count,
       max(production_year) AS last_year,
       exp(regr_slope(ln(volume_m3), production_year)) AS yearly_factor,
       exp(regr_intercept(ln(volume_m3), production_year)
           + regr_slope(ln(volume_m3), production_year) * (max(production_year) + 1))
           AS next_volume_m3
FROM points WHERE volume_m3 > 0 GROUP BY ALL HAVING count(*) >= 5
"""

STORED_TABLE_VALIDATION = f"""{_WITH},
typed AS (
    SELECT *, volume_m3 AS parsed_volume, production_date AS parsed_date,
           count(*) OVER (PARTITION BY source_name, field_name, operator, production_date) AS copies
    FROM production
)
SELECT source_name, id,
       concat_ws(';', {ROW_ERRORS}, CASE WHEN copies > 1 THEN 'duplicate_record' END)
           AS validation_errors
FROM typed WHERE validation_errors <> ''
"""

OPERATOR_ALIAS_RESOLUTION = f"""{_WITH}
SELECT old_name, current_name, hops, hops IS NULL AS in_loop
FROM successors LEFT JOIN resolved USING (old_name)
"""

PRODUCTION_BY_CURRENT_OPERATOR = f"""{_WITH}
SELECT source_name, coalesce(current_name, operator) AS current_operator, production_year,
       count(DISTINCT operator) AS name_count, count(*) AS row_count, {_TOTAL} AS total_volume_m3
FROM production LEFT JOIN resolved ON old_name = operator
WHERE operator IS NOT NULL AND production_date IS NOT NULL GROUP BY ALL
"""
