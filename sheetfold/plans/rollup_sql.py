"""Reference SQL (DuckDB) of the rollup jobs over the six fact tables."""

from sheetfold.plans.sql_common import label_sql, parsed_value_sql, trim_sql, value_sql

_TAGGED = f"""
  SELECT 'hc' AS stream, year, {value_sql('value')} AS value, false AS total_flag FROM hc_facts
  UNION ALL SELECT 'imp', year, {value_sql('value')}, coalesce(total_flag, false) FROM imp_facts
  UNION ALL SELECT 'tfw', year, {value_sql('value')}, coalesce(total_flag, false) FROM tfw_facts
  UNION ALL SELECT 'pr', year, {value_sql('value')}, coalesce(total_flag, false) FROM pr_facts
  UNION ALL SELECT 'asylum', year, {value_sql('value')}, coalesce(total_flag, false) FROM asylum_facts
  UNION ALL SELECT 'study', year, {value_sql('value')}, coalesce(total_flag, false) FROM study_facts
"""

CONFORMED_FACTS_SQL = f"SELECT stream, year, CAST(value AS BIGINT) AS value, total_flag FROM ({_TAGGED})"

_TOTALS = f"""
  SELECT stream, year, CAST(sum(value) AS BIGINT) AS value
  FROM ({_TAGGED}) t WHERE NOT total_flag AND year IS NOT NULL GROUP BY stream, year
"""

STREAM_YEAR_TOTALS_SQL = _TOTALS

ROLLUP_SUMMARY_SQL = f"""
SELECT CAST(count(DISTINCT stream) AS BIGINT) AS streams, min(year) AS first_year, max(year) AS last_year,
       CAST(sum(value) AS BIGINT) AS grand_total
FROM ({_TOTALS})
"""

STREAM_RANKING_SQL = f"""
SELECT stream, total, CAST(row_number() OVER (ORDER BY total DESC, stream) AS INTEGER) AS rank
FROM (SELECT stream, CAST(sum(value) AS BIGINT) AS total FROM ({_TOTALS}) GROUP BY stream)
"""

COMBINED_ROLLUP_SQL = f"""
SELECT stream, year, value, CAST(row_number() OVER (ORDER BY stream, year) AS INTEGER) AS rank FROM ({_TOTALS})
"""

UNIONED_FACTS_SQL = """
SELECT 'hc' AS stream, country_citizenship, NULL AS province_territory, NULL AS category_1, NULL AS category_2,
       NULL AS category_3, NULL AS claim_office_type, NULL AS study_level, NULL::BOOLEAN AS total_flag,
       year_month, year, month, value FROM hc_facts
UNION ALL SELECT 'imp', NULL, province_territory, category_1, category_2, category_3, NULL, NULL, total_flag,
       NULL, year, NULL, value FROM imp_facts
UNION ALL SELECT 'tfw', NULL, province_territory, category_1, category_2, NULL, NULL, NULL, total_flag,
       NULL, year, NULL, value FROM tfw_facts
UNION ALL SELECT 'pr', NULL, province_territory, category_1, category_2, category_3, NULL, NULL, total_flag,
       year_month, year, month, value FROM pr_facts
UNION ALL SELECT 'asylum', NULL, province_territory, NULL, NULL, NULL, claim_office_type, NULL, total_flag,
       year_month, year, month, value FROM asylum_facts
UNION ALL SELECT 'study', NULL, province_territory, NULL, NULL, NULL, NULL, study_level, total_flag,
       year_month, year, month, value FROM study_facts
"""

DETAIL_PR_FACTS_SQL = "SELECT * FROM pr_facts WHERE NOT coalesce(total_flag, false)"

PARSED_PR_FACTS_SQL = f"""
SELECT province_territory, category_1, category_2, category_3, total_flag, year_month, year, month,
       {parsed_value_sql('value')} AS value, {parsed_value_sql('value')} IS NULL AS bad_value
FROM pr_facts
"""

PERIODS_SQL = """
SELECT year_month, CAST(split_part(year_month, '-', 1) AS INTEGER) AS year,
       CAST(split_part(year_month, '-', 2) AS INTEGER) AS month
FROM (SELECT year_month FROM hc_facts UNION SELECT year_month FROM pr_facts
      UNION SELECT year_month FROM asylum_facts UNION SELECT year_month FROM study_facts)
WHERE year_month IS NOT NULL
"""

_HIER = f"""
  SELECT 'pr' AS stream, province_territory, category_1, category_2, category_3, total_flag, year,
         {value_sql('value')} AS value FROM pr_facts
  UNION ALL SELECT 'imp', province_territory, category_1, category_2, category_3, total_flag, year,
         {value_sql('value')} FROM imp_facts
  UNION ALL SELECT 'tfw', province_territory, category_1, category_2, NULL, total_flag, year,
         {value_sql('value')} FROM tfw_facts
"""

PUBLISHED_SUBTOTALS_SQL = f"""
SELECT stream, province_territory, category_1, category_2, category_3, year, CAST(sum(value) AS BIGINT) AS value
FROM ({_HIER}) WHERE coalesce(total_flag, false)
GROUP BY stream, province_territory, category_1, category_2, category_3, year
"""

NOT_STATED_RELABELLED_SQL = """
SELECT stream, province_territory,
       CASE WHEN lower(province_territory) LIKE '%not stated%' THEN 'Not stated' ELSE category_1 END AS category_1,
       category_2, category_3, total_flag, year, value
FROM (SELECT 'pr' AS stream, province_territory, category_1, category_2, category_3, total_flag, year, value FROM pr_facts
      UNION ALL SELECT 'imp', province_territory, category_1, category_2, category_3, total_flag, year, value FROM imp_facts
      UNION ALL SELECT 'tfw', province_territory, category_1, category_2, NULL, total_flag, year, value FROM tfw_facts)
"""

LONG_GRAPH_INPUT_SQL = """
SELECT 'pr' AS stream, year, value FROM pr_facts UNION ALL SELECT 'imp', year, value FROM imp_facts
UNION ALL SELECT 'tfw', year, value FROM tfw_facts UNION ALL SELECT 'asylum', year, value FROM asylum_facts
UNION ALL SELECT 'study', year, value FROM study_facts
"""

SOURCE_ROW_COUNTS_SQL = """
SELECT 'hc' AS stream, true AS present, CAST(count(*) AS BIGINT) AS rows FROM hc_facts
UNION ALL SELECT 'imp', true, count(*) FROM imp_facts UNION ALL SELECT 'tfw', true, count(*) FROM tfw_facts
UNION ALL SELECT 'pr', true, count(*) FROM pr_facts UNION ALL SELECT 'asylum', true, count(*) FROM asylum_facts
UNION ALL SELECT 'study', true, count(*) FROM study_facts
"""

NORMALIZED_PR_LABELS_SQL = f"""
SELECT {label_sql('province_territory')} AS province_territory, {label_sql('category_1')} AS category_1,
       {label_sql('category_2')} AS category_2, {label_sql('category_3')} AS category_3,
       total_flag, year_month, value FROM pr_facts
"""

NONZERO_PR_FACTS_SQL = f"""
SELECT province_territory, category_1, category_2, category_3, total_flag, year_month, year, month,
       {value_sql('value')} AS value FROM pr_facts WHERE {value_sql('value')} <> 0
"""

FILLED_PROVINCE_SQL = f"""
SELECT 'asylum' AS stream, coalesce({label_sql('province_territory')}, 'Province/Territory not stated') AS province_territory,
       claim_office_type AS label, total_flag, year_month, value FROM asylum_facts
UNION ALL
SELECT 'study', coalesce({label_sql('province_territory')}, 'Province/Territory not stated'),
       study_level, total_flag, year_month, value FROM study_facts
"""

__all__ = ["trim_sql"]


def _comparable(col: str) -> str:
    return trim_sql(f"regexp_replace({trim_sql(col)}, '(\\s*-\\s*|\\s+)Total$', '', 'i')")


SUBTOTAL_GAPS_SQL = f"""
WITH h AS ({_HIER}),
pub AS (
  SELECT stream, province_territory, category_1, category_2, category_3, year, CAST(sum(value) AS BIGINT) AS published,
         {_comparable('province_territory')} AS k0, {_comparable('category_1')} AS k1,
         {_comparable('category_2')} AS k2, {_comparable('category_3')} AS k3
  FROM h WHERE coalesce(total_flag, false)
  GROUP BY stream, province_territory, category_1, category_2, category_3, year),
pubk AS (
  SELECT *, CASE WHEN lower(k0) = 'total' AND k1 IS NULL AND k2 IS NULL AND k3 IS NULL THEN -1
                 WHEN k3 IS NOT NULL THEN 3 WHEN k2 IS NOT NULL THEN 2 WHEN k1 IS NOT NULL THEN 1
                 WHEN k0 IS NOT NULL THEN 0 ELSE -1 END AS lvl
  FROM pub),
det AS (
  SELECT stream, year, value, {_comparable('province_territory')} AS k0, {_comparable('category_1')} AS k1,
         {_comparable('category_2')} AS k2, {_comparable('category_3')} AS k3
  FROM h WHERE NOT coalesce(total_flag, false))
SELECT p.stream, p.province_territory, p.category_1, p.category_2, p.category_3, p.year, p.published,
       CAST(coalesce((SELECT sum(d.value) FROM det d
                      WHERE d.stream = p.stream AND d.year IS NOT DISTINCT FROM p.year
                        AND (p.lvl < 0 OR d.k0 IS NOT DISTINCT FROM p.k0)
                        AND (p.lvl < 1 OR d.k1 IS NOT DISTINCT FROM p.k1)
                        AND (p.lvl < 2 OR d.k2 IS NOT DISTINCT FROM p.k2)
                        AND (p.lvl < 3 OR d.k3 IS NOT DISTINCT FROM p.k3)), 0) AS BIGINT) AS recomputed,
       CAST(p.published - coalesce((SELECT sum(d.value) FROM det d
                      WHERE d.stream = p.stream AND d.year IS NOT DISTINCT FROM p.year
                        AND (p.lvl < 0 OR d.k0 IS NOT DISTINCT FROM p.k0)
                        AND (p.lvl < 1 OR d.k1 IS NOT DISTINCT FROM p.k1)
                        AND (p.lvl < 2 OR d.k2 IS NOT DISTINCT FROM p.k2)
                        AND (p.lvl < 3 OR d.k3 IS NOT DISTINCT FROM p.k3)), 0) AS BIGINT) AS gap
FROM pubk p
"""

_BY_PROVINCE = " UNION ALL ".join(
    f"""SELECT '{s}' AS stream, year, {value_sql('value')} AS value, {label_sql('province_territory')} AS label
    FROM {s}_facts WHERE NOT coalesce(total_flag, false) AND year IS NOT NULL""" for s in ("pr", "imp", "tfw", "asylum", "study"))

PROVINCE_TRENDS_SQL = f"""
WITH sums AS (
  SELECT stream, CASE WHEN label IS NULL OR lower(label) LIKE '%not stated%' THEN 'Not stated' ELSE label END AS province,
         year, CAST(sum(value) AS BIGINT) AS value
  FROM ({_BY_PROVINCE}) GROUP BY ALL),
whole AS (SELECT stream, year, CAST(sum(value) AS BIGINT) AS total FROM sums GROUP BY ALL)
SELECT s.stream, s.province, s.year, s.value, CASE WHEN total <> 0 THEN s.value / total END AS share,
       p.value AS previous, s.value - p.value AS change
FROM sums s JOIN whole USING (stream, year)
LEFT JOIN sums p ON p.stream = s.stream AND p.province = s.province AND p.year = s.year - 1
"""

_BY_MONTH = " UNION ALL ".join(
    f"""SELECT '{s}' AS stream, {province} AS label, year * 12 + month - 1 AS mon, {value_sql('value')} AS value
    FROM {s}_facts WHERE {details} AND month BETWEEN 1 AND 12"""
    for s, province, details in (("hc", "''", "true"), *((s, label_sql("province_territory"), "NOT coalesce(total_flag, false)") for s in ("pr", "asylum", "study"))))

YEAR_TO_DATE_SQL = f"""
WITH sums AS (
  SELECT stream, CASE WHEN stream = 'hc' THEN NULL WHEN label IS NULL OR lower(label) LIKE '%not stated%' THEN 'Not stated' ELSE label END AS province,
         mon, sum(value) AS value
  FROM ({_BY_MONTH}) GROUP BY ALL),
months AS (SELECT DISTINCT stream, mon FROM sums),
grid AS (SELECT * FROM (SELECT DISTINCT stream, province FROM sums) JOIN months USING (stream)),
spans AS (
  SELECT g.stream, g.province, g.mon, len, back,
         (SELECT count(*) FROM months m WHERE m.stream = g.stream AND m.mon BETWEEN g.mon - back - len + 1 AND g.mon - back) AS found,
         (SELECT coalesce(sum(s.value), 0) FROM sums s WHERE s.stream = g.stream AND s.province IS NOT DISTINCT FROM g.province
            AND s.mon BETWEEN g.mon - back - len + 1 AND g.mon - back) AS total
  FROM grid g, LATERAL (VALUES ('value', 1, 0), ('now', g.mon % 12 + 1, 0), ('before', g.mon % 12 + 1, 12), ('year', 12, 0)) AS x(name, len, back)),
named AS (
  SELECT stream, province, mon, CASE WHEN back = 12 THEN 'before' ELSE 'now' END AS side, len, CASE WHEN found = len THEN CAST(total AS BIGINT) END AS total FROM spans)
SELECT stream, province, CAST(mon // 12 AS INTEGER) AS year, CAST(mon % 12 + 1 AS INTEGER) AS month,
       max(total) FILTER (side = 'now' AND len = 1) AS value,
       max(total) FILTER (side = 'now' AND len = mon % 12 + 1) AS year_to_date,
       max(total) FILTER (side = 'before') AS previous_to_date,
       max(total) FILTER (side = 'now' AND len = mon % 12 + 1) - max(total) FILTER (side = 'before') AS change,
       max(total) FILTER (side = 'now' AND len = 12) AS last_12_months
FROM named GROUP BY ALL
"""
