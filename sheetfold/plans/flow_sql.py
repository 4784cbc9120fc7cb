"""Reference SQL (DuckDB) of the flow-graph jobs, stated from the fact tables."""

from sheetfold.plans.sql_common import label_sql, value_sql


def _base(graph: str, root: str, table: str, levels: list) -> str:
    labs = [label_sql(c) for c in levels] + ["NULL"] * (3 - len(levels))
    return (f"SELECT '{graph}' AS graph, '{root}' AS root, {label_sql('province_territory')} AS prov, year, "
            f"{value_sql('value')} AS value, coalesce(total_flag, false) AS flag, "
            f"{labs[0]} AS l1, {labs[1]} AS l2, {labs[2]} AS l3 FROM {table}")


_BASE = " UNION ALL ".join([
    _base("pr", "PR", "pr_facts", ["category_1", "category_2", "category_3"]),
    _base("imp", "IMP", "imp_facts", ["category_1", "category_2", "category_3"]),
    _base("tfw", "TFW", "tfw_facts", ["category_1", "category_2"]),
    _base("asylum", "Asylum", "asylum_facts", ["claim_office_type"]),
    _base("study", "Study", "study_facts", ["study_level"]),
])

_CTE = f"""
WITH base AS ({_BASE}),
det AS (SELECT * FROM base WHERE NOT flag),
prep AS (
  SELECT graph, root,
         CASE WHEN graph IN ('asylum', 'study') THEN coalesce(prov, 'Province/Territory not stated') ELSE prov END AS prov,
         year, value,
         CASE WHEN graph IN ('pr', 'imp', 'tfw') AND lower(prov) LIKE '%not stated%' THEN 'Not stated' ELSE l1 END AS l1,
         l2, l3
  FROM det WHERE value <> 0),
edges AS (
  SELECT graph, prov AS province_territory, year, level, source, target, CAST(sum(value) AS BIGINT) AS value
  FROM (SELECT graph, prov, year, value, 1 AS level, root AS source, l1 AS target FROM prep
        UNION ALL SELECT graph, prov, year, value, 2, l1, l2 FROM prep
        UNION ALL SELECT graph, prov, year, value, 3, l2, l3 FROM prep)
  WHERE prov IS NOT NULL AND source IS NOT NULL AND target IS NOT NULL
  GROUP BY graph, prov, year, level, source, target),
nodes AS (
  SELECT graph, level, label, CAST(row_number() OVER (PARTITION BY graph ORDER BY level, label) - 1 AS INTEGER) AS node_id
  FROM (SELECT DISTINCT graph, 0 AS level, root AS label FROM prep
        UNION SELECT DISTINCT graph, 1, l1 FROM prep WHERE l1 IS NOT NULL
        UNION SELECT DISTINCT graph, 2, l2 FROM prep WHERE l2 IS NOT NULL
        UNION SELECT DISTINCT graph, 3, l3 FROM prep WHERE l3 IS NOT NULL)),
ids AS (SELECT graph, label, max(node_id) AS label_id FROM nodes GROUP BY graph, label),
ordered AS (
  SELECT e.*, s.label_id AS source_id, t.label_id AS target_id,
         CAST(row_number() OVER (PARTITION BY e.graph ORDER BY e.year, e.province_territory, s.label_id, t.label_id, e.level)
              AS BIGINT) AS edge_order
  FROM edges e JOIN ids s ON s.graph = e.graph AND s.label = e.source
  JOIN ids t ON t.graph = e.graph AND t.label = e.target),
sliced AS (
  SELECT graph, province_slice, year_slice, source, target, CAST(sum(value) AS BIGINT) AS value,
         min(edge_order) AS first_order, max(edge_order) AS last_order
  FROM (SELECT graph, province_territory AS province_slice, CAST(year AS VARCHAR) AS year_slice, source, target, value, edge_order FROM ordered
        UNION ALL SELECT graph, province_territory, 'ALL', source, target, value, edge_order FROM ordered
        UNION ALL SELECT graph, 'ALL', CAST(year AS VARCHAR), source, target, value, edge_order FROM ordered
        UNION ALL SELECT graph, 'ALL', 'ALL', source, target, value, edge_order FROM ordered)
  GROUP BY graph, province_slice, year_slice, source, target),
nodevals AS (
  SELECT graph, province_slice, year_slice, node, CAST(sum(inv) AS BIGINT) AS inflow, CAST(sum(outv) AS BIGINT) AS outflow,
         CASE WHEN max(has_out) = 1 THEN CAST(sum(outv) AS BIGINT) ELSE CAST(sum(inv) AS BIGINT) END AS value
  FROM (SELECT graph, province_slice, year_slice, source AS node, 0 AS inv, value AS outv, 1 AS has_out FROM sliced
        UNION ALL SELECT graph, province_slice, year_slice, target, value, 0, 0 FROM sliced)
  GROUP BY graph, province_slice, year_slice, node)
"""

FLOW_NODES_SQL = _CTE + "SELECT graph, level, label, node_id FROM nodes"

FLOW_EDGES_SQL = _CTE + "SELECT graph, province_territory, year, level, source, target, value FROM edges"

ORDERED_EDGES_SQL = _CTE + """
SELECT graph, province_territory, year, level, source, target, source_id, target_id, edge_order FROM ordered"""

EXPORTED_LINKS_SQL = _CTE + """
SELECT graph, edge_order AS position, source, target, value, province_territory, CAST(year AS VARCHAR) AS year FROM ordered"""

FLOW_GRAPH_EDGES_SQL = _CTE + """
SELECT graph, province_territory, year, source, target, level, value, edge_order FROM ordered"""

CATEGORY_COLOURS_SQL = f"""
WITH base AS ({_BASE}),
tot AS (SELECT graph, l1 AS label, CAST(sum(value) AS BIGINT) AS total FROM base WHERE NOT flag AND l1 IS NOT NULL
        GROUP BY graph, l1),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY graph ORDER BY total DESC, label) AS INTEGER) AS rank FROM tot)
SELECT graph, label, total, rank,
       list_extract(['#e74c3c', '#3498db', '#2ecc71', '#f39c12', '#9b59b6', '#1abc9c', '#e67e22', '#34495e',
                     '#e91e63', '#00bcd4'], (rank - 1) % 10 + 1) AS colour
FROM ranked
"""

FACETS_SQL = _CTE + """
SELECT graph, facet, value, CAST(row_number() OVER (PARTITION BY graph, facet ORDER BY k, value) AS INTEGER) AS position
FROM (SELECT DISTINCT graph, 'province' AS facet, province_territory AS value, 0 AS k FROM edges
      UNION SELECT DISTINCT graph, 'year', CAST(year AS VARCHAR), year FROM edges)
"""

LEVEL_RECONCILIATION_SQL = _CTE + """,
facts AS (
  SELECT graph, level, label, CAST(sum(value) AS BIGINT) AS fact_total
  FROM (SELECT graph, 1 AS level, l1 AS label, value FROM prep
        UNION ALL SELECT graph, 2, l2, value FROM prep WHERE graph IN ('pr', 'imp', 'tfw')
        UNION ALL SELECT graph, 3, l3, value FROM prep WHERE graph IN ('pr', 'imp'))
  WHERE label IS NOT NULL GROUP BY graph, level, label),
et AS (SELECT graph, level, target AS label, CAST(sum(value) AS BIGINT) AS edge_total FROM edges GROUP BY graph, level, target)
SELECT coalesce(f.graph, e.graph) AS graph, coalesce(f.level, e.level) AS level, coalesce(f.label, e.label) AS label,
       coalesce(fact_total, 0) AS fact_total, coalesce(edge_total, 0) AS edge_total,
       abs(coalesce(fact_total, 0) - coalesce(edge_total, 0)) <= 1e-8 + 1e-5 * abs(coalesce(edge_total, 0)) AS ok
FROM facts f FULL OUTER JOIN et e ON f.graph = e.graph AND f.level = e.level AND f.label = e.label
"""

TOTAL_RECONCILIATION_SQL = _CTE + """,
facts AS (SELECT graph, CAST(sum(value) AS BIGINT) AS fact_total FROM prep GROUP BY graph),
et AS (SELECT graph, CAST(sum(value) AS BIGINT) AS edge_total FROM edges WHERE level = 1 GROUP BY graph)
SELECT coalesce(f.graph, e.graph) AS graph, coalesce(fact_total, 0) AS fact_total, coalesce(edge_total, 0) AS edge_total,
       abs(coalesce(fact_total, 0) - coalesce(edge_total, 0)) <= 1e-8 + 1e-5 * abs(coalesce(edge_total, 0)) AS ok
FROM facts f FULL OUTER JOIN et e ON f.graph = e.graph
"""

SLICE_EDGES_SQL = _CTE + "SELECT * FROM sliced"

NODE_VALUES_SQL = _CTE + "SELECT graph, province_slice, year_slice, node, inflow, outflow, value FROM nodevals"

PRUNED_EDGES_SQL = _CTE + """
SELECT s.graph, s.province_slice, s.year_slice, s.source, s.target, s.value FROM sliced s
JOIN nodevals a ON a.graph = s.graph AND a.province_slice = s.province_slice AND a.year_slice = s.year_slice AND a.node = s.source
JOIN nodevals b ON b.graph = s.graph AND b.province_slice = s.province_slice AND b.year_slice = s.year_slice AND b.node = s.target
WHERE a.value > 0 AND b.value > 0
"""

NODE_PARENTS_SQL = _CTE + """,
allnodes AS (SELECT DISTINCT graph, province_slice, year_slice, source AS node FROM sliced
             UNION SELECT DISTINCT graph, province_slice, year_slice, target FROM sliced),
par AS (SELECT graph, province_slice, year_slice, target AS node, arg_max(source, first_order) AS parent FROM sliced
        GROUP BY ALL),
kids AS (SELECT graph, province_slice, year_slice, source AS node, list_sort(list_distinct(list(target))) AS children
         FROM sliced GROUP BY ALL)
SELECT n.graph, n.province_slice, n.year_slice, n.node, p.parent, coalesce(k.children, []::VARCHAR[]) AS children
FROM allnodes n LEFT JOIN par p USING (graph, province_slice, year_slice, node)
LEFT JOIN kids k USING (graph, province_slice, year_slice, node)
"""

SHARE_OF_PARENT_SQL = _CTE + """,
sp AS (SELECT graph, province_slice, year_slice, target AS node, arg_min(source, first_order) AS share_parent FROM sliced
       GROUP BY ALL)
SELECT v.graph, v.province_slice, v.year_slice, v.node, sp.share_parent,
       CASE WHEN sp.share_parent IS NULL THEN NULL
            WHEN coalesce(pv.value, 0) > 0 THEN floor((v.value * 2000 + pv.value) / (pv.value * 2)) / 10.0
            ELSE 0.0 END AS share
FROM nodevals v LEFT JOIN sp USING (graph, province_slice, year_slice, node)
LEFT JOIN nodevals pv ON pv.graph = v.graph AND pv.province_slice = v.province_slice AND pv.year_slice = v.year_slice
     AND pv.node = sp.share_parent
WHERE v.value > 0
"""

ZERO_FLOW_NODES_SQL = _CTE + """,
ps AS (SELECT DISTINCT graph, province_territory AS province_slice FROM ordered UNION SELECT DISTINCT graph, 'ALL' FROM ordered),
ys AS (SELECT DISTINCT graph, CAST(year AS VARCHAR) AS year_slice FROM ordered UNION SELECT DISTINCT graph, 'ALL' FROM ordered),
labs AS (SELECT DISTINCT graph, label AS node FROM nodes WHERE level > 0)
SELECT ps.graph, province_slice, year_slice, labs.node FROM ps JOIN ys USING (graph) JOIN labs USING (graph)
WHERE NOT EXISTS (SELECT 1 FROM nodevals v WHERE v.graph = ps.graph AND v.province_slice = ps.province_slice
                  AND v.year_slice = ys.year_slice AND v.node = labs.node AND v.value <> 0)
"""


def _compact(v: str) -> str:
    def part(unit, suffix):
        tenths = f"CAST(floor(({v} * 10 + {unit // 2}) / {unit}) AS BIGINT)"
        return (f"(CASE WHEN {tenths} % 10 = 0 THEN CAST({tenths} // 10 AS VARCHAR) "
                f"ELSE CAST({tenths} // 10 AS VARCHAR) || '.' || CAST({tenths} % 10 AS VARCHAR) END) || '{suffix}'")
    return (f"CASE WHEN {v} >= 1000000 THEN {part(1000000, 'M')} WHEN {v} >= 1000 THEN {part(1000, 'k')} "
            f"ELSE CAST({v} AS VARCHAR) END")


COMPACT_VALUES_SQL = _CTE + f"""
SELECT value, {_compact('value')} AS compact, format('{{:,}}', value) AS grouped
FROM (SELECT DISTINCT value FROM nodevals)
"""
