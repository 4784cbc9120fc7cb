"""Reference SQL (DuckDB) of jobs over report cells and the delivery manifest."""

from sheetfold.plans.sql_common import trim_sql

_T = trim_sql("text")
_INT = "'^([+-]?[0-9]+)(\\.0)?$'"

CELL_YEARS_SQL = f"""
SELECT workbook, sheet, row_idx, col_idx,
       coalesce(TRY_CAST(NULLIF(regexp_extract(t, {_INT}, 1), '') AS INTEGER) BETWEEN 1900 AND 2100, false) AS is_year,
       coalesce(TRY_CAST(NULLIF(regexp_extract(t, {_INT}, 1), '') AS INTEGER),
                CASE WHEN regexp_matches(t, '^[0-9]{{4}}') THEN CAST(substr(t, 1, 4) AS INTEGER) END) AS header_year
FROM (SELECT *, {_T} AS t FROM report_cells WHERE text IS NOT NULL)
"""

CELL_MONTHS_SQL = f"""
SELECT workbook, sheet, row_idx, col_idx,
       CASE {_T} WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3 WHEN 'Apr' THEN 4 WHEN 'May' THEN 5
                 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8 WHEN 'Sep' THEN 9 WHEN 'Oct' THEN 10
                 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END AS month
FROM report_cells WHERE text IS NOT NULL
"""

DELIVERY_AUDIT_SQL = """
WITH m AS (SELECT workbook, sheet, stream, CAST(count(*) AS BIGINT) AS copies, min(received_at) AS first_received_at,
                  min(release_month) AS rm FROM sheet_manifest GROUP BY workbook, sheet, stream),
s AS (SELECT DISTINCT workbook, sheet FROM report_cells)
SELECT m.workbook, m.sheet, m.stream, copies, first_received_at,
       CAST(floor((epoch(first_received_at) - epoch(strptime(rm || '-01', '%Y-%m-%d'))) / 86400) AS INTEGER) AS lag_days,
       EXISTS (SELECT 1 FROM s WHERE s.workbook = m.workbook AND (m.sheet IS NULL OR s.sheet = m.sheet)) AS has_cells
FROM m
"""

MANIFEST_CELLS_SQL = """
WITH e AS (SELECT DISTINCT workbook, sheet, stream FROM sheet_manifest),
s AS (SELECT DISTINCT e.stream, c.workbook, c.sheet FROM e JOIN (SELECT DISTINCT workbook, sheet FROM report_cells) c
      ON c.workbook = e.workbook AND (e.sheet IS NULL OR e.sheet = c.sheet))
SELECT s.stream, c.workbook, c.sheet, c.row_idx, c.col_idx, c.text FROM report_cells c JOIN s USING (workbook, sheet)
"""
