"""DuckDB SQL equivalents of the sheet queries."""

from reportflow.queries.scalar_sql import parse_number_sql, strip_sql, upper

_PRODUCTION_SPECS = """
specs(spec_name, source_name, title_marker, stop_prefix, unit_factor, aliases) AS (VALUES
    ('oil', 'crude_oil', 'Table S4.1', 'number of wells placed on production', 1e3, []),
    ('gas', 'natural_gas', 'Table S5.1', 'number of new wells placed on production', 1e6,
     [{'label': 'Gasa', 'replacement': 'Gas'}])
)"""

_CLEAN_LABEL = strip_sql("replace(replace(cells[1].text, chr(8195), ''), chr(160), '')")

_RESHAPING = f"""
lines AS (
    SELECT *, array_to_string([coalesce(c.text, 'nan') FOR c IN cells], ' ') AS line
    FROM sheet_rows
),
titled AS (
    SELECT s.doc_id, s.publisher, s.published_at, specs.*,
           (SELECT min(row_idx) FROM lines r
            WHERE r.doc_id = s.doc_id AND contains(line, title_marker)) AS title_row
    FROM sheets s JOIN specs ON specs.source_name = s.source_name
),
located AS (
    SELECT *,
           (SELECT min(row_idx) FROM sheet_rows r
            WHERE r.doc_id = t.doc_id AND row_idx >= title_row + 3
              AND starts_with(lower({strip_sql("cells[1].text")}), stop_prefix)) AS stop_row
    FROM titled t
),
header_cells AS (
    SELECT spec_name, doc_id, generate_subscripts(cells, 1) - 1 AS col_idx, unnest(cells) AS cell
    FROM located JOIN sheet_rows USING (doc_id) WHERE row_idx = title_row + 1
),
header_integers AS (
    SELECT *, CASE WHEN isfinite(cell.num) THEN trunc(cell.num)
                   WHEN cell.num IS NULL
                        AND regexp_full_match({strip_sql("cell.text")}, '[+-]?[0-9]+')
                   THEN CAST({strip_sql("cell.text")} AS DOUBLE) END AS value
    FROM header_cells
),
header_starts AS (
    SELECT *, min(col_idx) FILTER (value BETWEEN 1900 AND 2100)
              OVER (PARTITION BY spec_name, doc_id) AS first_col
    FROM header_integers
),
years AS (
    SELECT spec_name, doc_id, CAST(col_idx AS INTEGER) AS col_idx,
           TRY_CAST(value AS INTEGER) AS production_year
    FROM header_starts
    QUALIFY value BETWEEN 1900 AND 2100
        AND count(*) FILTER (value IS NULL AND col_idx > first_col)
            OVER (PARTITION BY spec_name, doc_id ORDER BY col_idx) = 0
),
cleaned AS (
    SELECT located.*, row_idx, cells, cells[1].text AS raw_label, {_CLEAN_LABEL} AS label
    FROM located JOIN sheet_rows USING (doc_id)
    WHERE row_idx >= title_row + 3 AND (stop_row IS NULL OR row_idx < stop_row)
),
aliased AS (
    SELECT *, coalesce([a.replacement FOR a IN aliases
                        IF a.label = cleaned.label AND a.replacement IS NOT NULL][1], label) AS name
    FROM cleaned
),
labels AS (SELECT *, {upper("name")} AS field_name FROM aliased WHERE name <> ''),
crossed AS (
    SELECT * EXCLUDE (cells), cells[col_idx + 1] AS cell
    FROM labels JOIN years USING (spec_name, doc_id)
),
scaled AS (
    SELECT *, nullif(coalesce(cell.num, {parse_number_sql("cell.text")}) * unit_factor, 'NaN') AS product
    FROM crossed
),
table_cells AS (
    SELECT *, make_date(production_year, 1, 1) AS production_date,
           CAST(printf('%.2f', product) AS DOUBLE) + 0 AS volume
    FROM scaled
),
numbered AS (
    SELECT *,
           count(volume) OVER (PARTITION BY spec_name, doc_id ORDER BY row_idx, col_idx) - 1
               AS row_id,
           row_number() OVER (PARTITION BY spec_name, doc_id, field_name, production_year, volume
                              ORDER BY row_idx, col_idx) AS copy_no
    FROM table_cells
),
records AS (SELECT * FROM numbered WHERE volume >= 0 AND copy_no = 1),
figures AS (
    SELECT source_name, publisher, published_at, doc_id, field_name, production_year,
           production_date, TRY_CAST(printf('%.2f', volume) AS DECIMAL(15,2)) AS volume_m3
    FROM records
    QUALIFY count(*) OVER (PARTITION BY doc_id, field_name, production_year) = 1
        AND length(field_name) <= 200 AND volume < 1e13
),
published AS (SELECT * FROM figures WHERE publisher IS NOT NULL AND published_at IS NOT NULL)"""

_WITH = f"WITH {_PRODUCTION_SPECS}, {_RESHAPING}"

_REPORT = f"""{_WITH}
SELECT doc_id, row_id, field_name, 'AER Summary' AS operator, production_date, volume AS volume_m3
FROM records"""

OIL_REPORT = f"{_REPORT} WHERE source_name = 'crude_oil'"

GAS_REPORT = f"{_REPORT} WHERE source_name = 'natural_gas'"

REPORTS_BY_SPEC = f"""WITH specs AS (SELECT * FROM report_specs), {_RESHAPING}
SELECT spec_name, doc_id, row_id, field_name, production_date, volume AS volume_m3 FROM records
"""

REPORT_STATUS = f"""{_WITH}
SELECT doc_id, source_name, title_row, stop_row,
       CASE WHEN title_row IS NULL THEN 'no_title'
            WHEN doc_id NOT IN (SELECT doc_id FROM years) THEN 'no_years'
            WHEN doc_id NOT IN (SELECT doc_id FROM table_cells WHERE volume IS NOT NULL)
            THEN 'no_records'
            ELSE 'ok' END AS status
FROM located
"""

YEAR_COLUMNS = f"{_WITH} SELECT doc_id, col_idx, production_year FROM years"

SECTION_LABELS = f"{_WITH} SELECT doc_id, row_idx, raw_label, field_name FROM labels"

DROPPED_CELLS = f"""{_WITH}
SELECT doc_id, row_idx, col_idx, field_name, production_year, cell.text AS cell_text,
       CASE WHEN cell.text IS NULL AND cell.num IS NULL THEN 'empty'
            WHEN volume IS NULL THEN 'not_numeric'
            WHEN volume < 0 THEN 'negative'
            ELSE 'repeat' END AS reason
FROM table_cells ANTI JOIN records USING (doc_id, row_idx, col_idx)
"""

YEARLY_TOTALS_FROM_SHEETS = f"""{_WITH}
SELECT source_name, production_year, count(DISTINCT doc_id) AS sheet_count,
       count(*) AS figure_count, CAST(sum(volume_m3) AS DECIMAL(25,2)) AS total_volume_m3
FROM figures GROUP BY ALL
"""

LATEST_EDITION_FIGURES = f"""{_WITH}
SELECT source_name, publisher, field_name, production_date, volume_m3, doc_id,
       count(*) OVER figure AS edition_count
FROM published
WINDOW figure AS (PARTITION BY source_name, publisher, field_name, production_date)
QUALIFY row_number() OVER (figure ORDER BY published_at DESC, doc_id DESC) = 1
"""

NET_YEARLY_TOTALS = f"""{_WITH}
SELECT source_name, CAST(year(production_date) AS INTEGER) AS production_year,
       count(DISTINCT publisher) AS publisher_count, count(*) AS figure_count,
       CAST(sum(volume_m3) AS DECIMAL(25,2)) AS total_volume_m3
FROM (
    SELECT * FROM published WHERE field_name <> 'TOTAL'
    QUALIFY rank() OVER (PARTITION BY source_name, publisher, production_date
                         ORDER BY published_at DESC, doc_id DESC) = 1
) GROUP BY ALL
"""

OVERTAKEN_EDITIONS = """
SELECT s.doc_id, source_name, publisher, s.published_at, s.delivered_at,
       n.doc_id AS newer_doc_id, n.published_at AS newer_published_at
FROM sheets s JOIN sheets n USING (source_name, publisher)
WHERE n.published_at > s.published_at AND (n.delivered_at, n.doc_id) < (s.delivered_at, s.doc_id)
QUALIFY row_number() OVER (PARTITION BY s.doc_id ORDER BY n.published_at DESC, n.doc_id DESC) = 1
"""

EDITION_REVISIONS = f"""{_WITH},
successions AS (
    SELECT doc_id, lag(doc_id) OVER (PARTITION BY source_name, publisher
                                     ORDER BY published_at, doc_id) AS previous_doc_id
    FROM (SELECT DISTINCT source_name, publisher, published_at, doc_id FROM published)
    QUALIFY previous_doc_id IS NOT NULL
),
newer AS (
    SELECT s.*, field_name, production_date, volume_m3 AS new_volume_m3
    FROM successions s JOIN published p ON p.doc_id = s.doc_id
),
older AS (
    SELECT s.*, field_name, production_date, volume_m3 AS old_volume_m3
    FROM successions s JOIN published p ON p.doc_id = s.previous_doc_id
)
SELECT doc_id, field_name, production_date, previous_doc_id,
       CASE WHEN old_volume_m3 IS NULL THEN 'added'
            WHEN new_volume_m3 IS NULL THEN 'removed' ELSE 'revised' END AS change_type,
       old_volume_m3, new_volume_m3
FROM newer FULL JOIN older USING (doc_id, previous_doc_id, field_name, production_date)
WHERE old_volume_m3 IS DISTINCT FROM new_volume_m3
"""

FIGURE_HISTORY = f"""{_WITH},
changes AS (
    SELECT * FROM published
    QUALIFY volume_m3 IS DISTINCT FROM lag(volume_m3) OVER (
        PARTITION BY source_name, publisher, field_name, production_date
        ORDER BY published_at, doc_id)
)
SELECT source_name, publisher, field_name, production_date,
       CAST(row_number() OVER history AS INTEGER) AS version_no, volume_m3, doc_id,
       published_at AS valid_from, lead(published_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY source_name, publisher, field_name, production_date
                   ORDER BY published_at, doc_id)
"""

SUBTOTAL_RECONCILIATION = f"""{_WITH},
compared AS (
    SELECT t.doc_id, t.production_year, t.volume_m3 AS stated_total_m3,
           count(c.doc_id) AS category_count,
           CAST(coalesce(sum(c.volume_m3), 0) AS DECIMAL(25,2)) AS category_sum_m3
    FROM figures t LEFT JOIN figures c
      ON c.doc_id = t.doc_id AND c.production_year = t.production_year AND c.field_name <> 'TOTAL'
    WHERE t.field_name = 'TOTAL' GROUP BY ALL
)
SELECT *, CAST(stated_total_m3 - category_sum_m3 AS DECIMAL(26,2)) AS difference_m3,
       abs(stated_total_m3 - category_sum_m3) * 100 > stated_total_m3 AS is_mismatch
FROM compared
"""

FOOTNOTE_ALIAS_CANDIDATES = f"""{_WITH},
counts AS (SELECT source_name, field_name, count(DISTINCT doc_id) AS n FROM labels GROUP BY ALL)
SELECT l.source_name, l.field_name AS label, b.field_name AS base_label,
       l.n AS label_sheets, b.n AS base_sheets
FROM counts l JOIN counts b
  ON b.source_name = l.source_name AND b.field_name = left(l.field_name, -1)
WHERE regexp_matches(l.field_name, '[A-Z]$') AND b.n > l.n
"""
