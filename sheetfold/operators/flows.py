"""Flow graphs of the program fact tables: nodes, weighted edges, order, colours.

Each graph has a synthetic root and one level per label column. Prepared fact rows
give one edge per adjacent pair of levels; edges are summed per province and year
(months collapse into years). Everything after the edge aggregation works on that
much smaller table; windows that rank labels or edges are partitioned by graph and
hold one graph's distinct labels or edges, never fact rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions import fact_value, normalize_label
from sheetfold.operators.reshape import ensure_long_format


@dataclass(frozen=True)
class FlowSpec:
    """How a program's facts become a graph."""

    root: str
    levels: tuple
    relabel_not_stated: bool = False
    fill_province: bool = False


FLOW_SPECS = {
    "pr": FlowSpec("PR", ("category_1", "category_2", "category_3"), relabel_not_stated=True),
    "imp": FlowSpec("IMP", ("category_1", "category_2", "category_3"), relabel_not_stated=True),
    "tfw": FlowSpec("TFW", ("category_1", "category_2"), relabel_not_stated=True),
    "asylum": FlowSpec("Asylum", ("claim_office_type",), fill_province=True),
    "study": FlowSpec("Study", ("study_level",), fill_province=True),
}
MAX_LEVELS = 3

# Province given to facts without one in the office and level graphs.
PROVINCE_NOT_STATED = "Province/Territory not stated"
NOT_STATED = "Not stated"

# Colours of the top-level categories, by rank (cycled), and fixed colours.
PALETTE = ("#e74c3c", "#3498db", "#2ecc71", "#f39c12", "#9b59b6",
           "#1abc9c", "#e67e22", "#34495e", "#e91e63", "#00bcd4")
ROOT_COLOUR = "#808080"
NODE_DEFAULT_COLOUR = "#999"
CRUMB_DEFAULT_COLOUR = "#999999"

# Tolerance of the reconciliation checks (relative and absolute, as numpy.isclose).
RTOL, ATOL = 1e-5, 1e-8

LEVEL_COLS = [f"l{k}" for k in range(1, MAX_LEVELS + 1)]


def label_rows(df: DataFrame, graph: str, spec: FlowSpec, keep_totals: bool = False) -> DataFrame:
    """Detail rows of one graph with normalised labels l1..l3, parsed values and the root.

    The facts may have one column per year instead of year and value. ``keep_totals`` takes
    the published subtotals along.
    """
    df = ensure_long_format(df)
    cols = df.columns
    labels = [normalize_label(c) if c in cols else F.lit(None).cast("string") for c in spec.levels]
    labels += [F.lit(None).cast("string")] * (MAX_LEVELS - len(labels))
    flag = F.coalesce(F.col("total_flag"), F.lit(False)) if "total_flag" in cols else F.lit(False)
    return df.filter(F.lit(keep_totals) | ~flag).select(
        F.lit(graph).alias("graph"),
        F.lit(spec.root).alias("root"),
        normalize_label("province_territory").alias("province_territory"),
        F.col("year").cast("int").alias("year"),
        fact_value("value").alias("value"),
        *[c.alias(n) for c, n in zip(labels, LEVEL_COLS)],
    )


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def label_rows_all(tables: dict, specs: dict = FLOW_SPECS, keep_totals: bool = False) -> DataFrame:
    """Normalised detail rows of every graph whose facts are given (zeros kept)."""
    return _union([label_rows(tables[g], g, s, keep_totals) for g, s in specs.items() if g in tables])


def label_paths(rows: DataFrame) -> DataFrame:
    """Detail rows summed per graph, province, year and label path.

    ``nonzero`` counts the rows with a non-zero value, so the graph input (rows with
    a non-zero value) can be told apart from zero rows after the sum. This one
    partially aggregated pass over the facts feeds every graph table.
    """
    return rows.groupBy("graph", "root", "province_territory", "year", *LEVEL_COLS).agg(
        F.sum("value").cast("bigint").alias("value"),
        F.count_if(F.col("value") != 0).alias("nonzero"),
    )


def prepare(paths: DataFrame, specs: dict = FLOW_SPECS) -> DataFrame:
    """Graph input: paths holding a non-zero detail row, with the not-stated rules of
    each graph (relabel category_1, or give a missing province a name)."""
    relabel = [g for g, s in specs.items() if s.relabel_not_stated]
    fill = [g for g, s in specs.items() if s.fill_province]
    prov = F.col("province_territory")
    ns = F.col("graph").isin(*relabel) & F.coalesce(F.lower(prov).contains("not stated"), F.lit(False))
    return paths.filter(F.col("nonzero") > 0).select(
        "graph", "root",
        F.when(F.col("graph").isin(*fill), F.coalesce(prov, F.lit(PROVINCE_NOT_STATED))).otherwise(prov)
        .alias("province_territory"),
        "year", "value",
        F.when(ns, F.lit(NOT_STATED)).otherwise(F.col("l1")).alias("l1"), "l2", "l3",
    )


def flow_nodes(prepared: DataFrame) -> DataFrame:
    """Root (id 0), then each level's distinct labels in code point order; id is the position."""
    labels = prepared.select(
        "graph", F.inline(F.array(*[F.struct(F.lit(k).alias("level"), F.col(c).alias("label"))
                                     for k, c in enumerate(LEVEL_COLS, start=1)]))
    ).filter(F.col("label").isNotNull()).distinct()
    roots = prepared.select("graph", F.lit(0).alias("level"), F.col("root").alias("label")).distinct()
    w = Window.partitionBy("graph").orderBy("level", "label")
    return labels.unionByName(roots).withColumn("node_id", (F.row_number().over(w) - 1).cast("int"))


def edge_rows(prepared: DataFrame) -> DataFrame:
    """One row per prepared row and level pair with both ends set (root to level 1, k to k+1)."""
    pairs = [F.struct(F.lit(1).alias("level"), F.col("root").alias("source"), F.col("l1").alias("target"))]
    pairs += [
        F.struct(F.lit(k + 1).alias("level"), F.col(f"l{k}").alias("source"), F.col(f"l{k + 1}").alias("target"))
        for k in range(1, MAX_LEVELS)
    ]
    return prepared.select("graph", "province_territory", "year", "value", F.inline(F.array(*pairs))).filter(
        F.col("source").isNotNull() & F.col("target").isNotNull()
    )


def table_edges(tables: dict, keep_totals: bool = False) -> DataFrame:
    """Weighted edges straight from fact tables, long or wide, with or without published subtotals."""
    return flow_edges(prepare(label_paths(label_rows_all(tables, keep_totals=keep_totals))))


def flow_edges(prepared: DataFrame) -> DataFrame:
    """Edge values summed per graph, province, year, level, source and target.

    Rows with a null province give no edges. The sum is partially aggregated before
    its one exchange, so a province holding a third of the rows costs no skew.
    """
    rows = edge_rows(prepared.filter(F.col("province_territory").isNotNull()))
    return rows.groupBy("graph", "province_territory", "year", "level", "source", "target").agg(
        F.sum("value").cast("bigint").alias("value")
    )


def label_ids(nodes: DataFrame) -> DataFrame:
    """One id per label: the largest of its node ids (a label may sit on several levels)."""
    return nodes.groupBy("graph", "label").agg(F.max("node_id").alias("label_id"))


def order_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges with source and target ids and their 1-based export position per graph:
    by year, province, source id, target id, then level.

    Edges are numbered within their year and province, after the number of edges in all earlier
    ones, so no task sorts a whole graph; only the counts, one per year and province, lie together.
    """
    ids = label_ids(nodes)
    s = ids.select("graph", F.col("label").alias("source"), F.col("label_id").alias("source_id"))
    t = ids.select("graph", F.col("label").alias("target"), F.col("label_id").alias("target_id"))
    group = ["graph", "year", "province_territory"]
    earlier = Window.partitionBy("graph").orderBy("year", "province_territory").rowsBetween(Window.unboundedPreceding, -1)
    starts = edges.groupBy(*group).agg(F.count("*").alias("n")).select(*group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    e = edges.join(s, ["graph", "source"]).join(t, ["graph", "target"]).join(starts, group)
    place = F.row_number().over(Window.partitionBy(*group).orderBy("source_id", "target_id", "level"))
    return e.withColumn("edge_order", F.col("before") + place).drop("before")


def rank_category_colors(paths: DataFrame) -> DataFrame:
    """Top-level labels ranked by detail total (ties by label) with a cycled palette colour.

    Zero rows count (a label with only zeros is ranked) and slices do not change it.
    """
    tot = paths.filter(F.col("l1").isNotNull()).groupBy("graph", F.col("l1").alias("label")).agg(
        F.sum("value").cast("bigint").alias("total")
    )
    w = Window.partitionBy("graph").orderBy(F.desc("total"), F.asc("label"))
    palette = F.array(*[F.lit(c) for c in PALETTE])
    ranked = tot.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("colour", F.element_at(palette, ((F.col("rank") - 1) % len(PALETTE)) + 1))


def _close(facts, edges):
    return F.abs(facts - edges) <= F.lit(ATOL) + F.lit(RTOL) * F.abs(edges)


def reconcile_levels(prepared: DataFrame, edges: DataFrame, depths: dict | None = None) -> DataFrame:
    """Per graph, level and label: fact total against the total of edges into it.

    Fact totals include rows with a null province or a null parent label, so a
    dropped edge shows up as a mismatch.
    """
    depths = depths or {g: len(s.levels) for g, s in FLOW_SPECS.items()}
    depth = F.lit(None).cast("int")
    for g, d in depths.items():
        depth = F.when(F.col("graph") == g, F.lit(d)).otherwise(depth)
    facts = prepared.select(
        "graph", "value",
        F.inline(F.array(*[F.struct(F.lit(k).alias("level"), F.col(c).alias("label"))
                           for k, c in enumerate(LEVEL_COLS, start=1)])),
    ).filter(F.col("label").isNotNull() & (F.col("level") <= depth)).groupBy("graph", "level", "label").agg(
        F.sum("value").cast("bigint").alias("fact_total")
    )
    et = edges.groupBy("graph", "level", F.col("target").alias("label")).agg(
        F.sum("value").cast("bigint").alias("edge_total")
    )
    j = facts.join(et, ["graph", "level", "label"], "full")
    ft = F.coalesce(F.col("fact_total"), F.lit(0).cast("bigint"))
    eg = F.coalesce(F.col("edge_total"), F.lit(0).cast("bigint"))
    return j.select("graph", "level", "label", ft.alias("fact_total"), eg.alias("edge_total"),
                    _close(ft, eg).alias("ok"))


def reconcile_total(prepared: DataFrame, edges: DataFrame) -> DataFrame:
    """Per graph: total of prepared facts against the root's outflow (level-1 edges)."""
    facts = prepared.groupBy("graph").agg(F.sum("value").cast("bigint").alias("fact_total"))
    et = edges.filter(F.col("level") == 1).groupBy("graph").agg(F.sum("value").cast("bigint").alias("edge_total"))
    j = facts.join(et, ["graph"], "full")
    ft = F.coalesce(F.col("fact_total"), F.lit(0).cast("bigint"))
    eg = F.coalesce(F.col("edge_total"), F.lit(0).cast("bigint"))
    return j.select("graph", ft.alias("fact_total"), eg.alias("edge_total"), _close(ft, eg).alias("ok"))


class ReconciliationError(ValueError):
    """A graph's edges do not add up to the facts they came from."""


def mismatches(levels: DataFrame, totals: DataFrame) -> DataFrame:
    """Every label total and graph total (level 0, no label) whose edges and facts differ."""
    whole = totals.select("graph", F.lit(0).alias("level"), F.lit(None).cast("string").alias("label"),
                          "fact_total", "edge_total", "ok")
    return levels.unionByName(whole).filter(~F.col("ok")).drop("ok")


def facet_values(edges: DataFrame) -> DataFrame:
    """Each graph's distinct provinces (code point order) and years (ascending) on its edges."""
    prov = edges.select("graph", F.lit("province").alias("facet"), F.col("province_territory").alias("value"),
                        F.lit(0).alias("k")).filter(F.col("value").isNotNull()).distinct()
    yrs = edges.select("graph", F.lit("year").alias("facet"), F.col("year").cast("string").alias("value"),
                       F.col("year").alias("k")).filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("graph", "facet").orderBy("k", "value")
    return prov.unionByName(yrs).withColumn("position", F.row_number().over(w).cast("int")).drop("k")


def graph_documents(nodes: DataFrame, ordered: DataFrame, colours: DataFrame) -> DataFrame:
    """One JSON document per graph: node labels in id order, links in export order and
    the colour map. Arrays are built per graph with sorted collections."""
    n = nodes.groupBy("graph").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("node_id", "label"))), lambda x: x["label"]).alias("nodes")
    )
    links = ordered.groupBy("graph").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(
                "edge_order", "source", "target", "value", "province_territory",
                F.col("year").cast("string").alias("year")))),
            lambda x: F.struct(x["source"].alias("source"), x["target"].alias("target"),
                               x["value"].alias("value"), x["province_territory"].alias("province_territory"),
                               x["year"].alias("year")),
        ).alias("links")
    )
    cmap = colours.groupBy("graph").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("label", "colour")))).alias("colors")
    )
    doc = n.join(links, "graph", "left").join(cmap, "graph", "left")
    doc = doc.withColumn("links", F.coalesce(F.col("links"), F.array().cast(
        "array<struct<source:string,target:string,value:bigint,province_territory:string,year:string>>")))
    doc = doc.withColumn("colors", F.coalesce(F.col("colors"), F.create_map().cast("map<string,string>")))
    return doc.select(
        "graph",
        F.size("nodes").cast("int").alias("n_nodes"),
        F.size("links").cast("bigint").alias("n_links"),
        F.to_json(F.struct("nodes", "links", "colors")).alias("document"),
    )


# Rows that one part of an exported document holds at most.
PART_ROWS = 10_000


def document_parts(graphs: DataFrame, nodes: DataFrame, ordered: DataFrame, colours: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """The JSON document of each graph in ``graphs`` as numbered parts: graph, part, text.

    Joined in order, a graph's parts are one document like that of ``graph_documents``, however long it
    is: nodes, colours and links are each cut into blocks of ``part_rows``, which different tasks write.
    """
    def quoted(col: str) -> F.Column:
        listed = F.to_json(F.array(col))
        return F.substr(listed, F.lit(2), F.length(listed) - 2)

    link = F.to_json(F.struct("source", "target", "value", "province_territory", F.col("year").cast("string").alias("year")))
    entries = [
        (1, nodes, F.col("node_id").cast("bigint"), quoted("label")),
        (3, colours, F.col("rank").cast("bigint") - 1, F.concat(quoted("label"), F.lit(":"), quoted("colour"))),
        (5, ordered, F.col("edge_order") - 1, link),
    ]
    frame = F.array(*[F.struct(F.lit(section).alias("section"), F.lit(0).cast("bigint").alias("block"), F.lit(text).alias("text"))
                      for section, text in ((0, '{"nodes":['), (2, '],"colors":{'), (4, '},"links":['), (6, "]}"))])
    parts = graphs.select("graph", F.inline(frame))
    for section, rows, position, text in entries:
        placed = rows.select("graph", position.alias("position"), text.alias("entry"))
        blocks = placed.groupBy("graph", F.floor(F.col("position") / part_rows).alias("block")).agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda x: x["entry"]), ",").alias("text"))
        parts = parts.unionByName(blocks.select("graph", F.lit(section).alias("section"), "block",
                                                F.concat(F.when(F.col("block") > 0, ",").otherwise(""), "text").alias("text")))
    counts = parts.select("graph", "section", "block")
    number = counts.withColumn("part", F.row_number().over(Window.partitionBy("graph").orderBy("section", "block")))
    return parts.join(number, ["graph", "section", "block"]).select("graph", "part", "text")


def document_links(parts: DataFrame) -> DataFrame:
    """The links of documents read back from their parts, with their position in the document's list."""
    schema = "array<struct<source:string,target:string,value:bigint,province_territory:string,year:string>>"
    text = F.ltrim(F.col("text"), F.lit(","))
    links = parts.where(text.startswith('{"source":')).select("graph", "part", F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema).alias("links"))
    earlier = Window.partitionBy("graph").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = links.select("graph", "part", F.coalesce(F.sum(F.size("links")).over(earlier), F.lit(0)).alias("before"))
    return links.join(before, ["graph", "part"]).select("graph", "before", F.posexplode("links").alias("at", "link")).select(
        "graph", (F.col("before") + F.col("at") + 1).alias("position"), "link.*")
