"""Display views of flow graphs for every province and year slice at once.

A slice is one province (or 'ALL') and one year (or 'ALL'). Slice edges are built
with one expand-and-aggregate pass over the ordered edges (each edge feeds four
slices), so all slices share one plan and one exchange. Every later operator joins
or ranks within (graph, province_slice, year_slice), whose partitions hold one
slice's nodes. Depth-bounded self-joins replace the browser's recursive walks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions import format_compact, one_decimal_text, share_percent
from sheetfold.operators.flows import CRUMB_DEFAULT_COLOUR, NODE_DEFAULT_COLOUR, ROOT_COLOUR
from sheetfold.session import materialize

SLICE = ["graph", "province_slice", "year_slice"]
ALL = "ALL"
# Longest displayed node label, in characters.
LABEL_WIDTH = 60
# Longest breadcrumb path, in labels.
CRUMB_DEPTH = 4
# Levels that edges place nodes on, and steps a branch colour travels below a top-level node.
LEVEL_DEPTH = 3
COLOUR_DEPTH = 3
# Steps from a top-level node to the source of an edge that takes its colour, and the colour of other edges.
EDGE_COLOUR_DEPTH = 2
EDGE_DEFAULT_COLOUR = "#ccc"
# Position-based level guess for nodes no edge places: largest node id of levels 1 and 2.
LEVEL_GUESS = ((1, 1), (5, 2))


def slice_edges(ordered: DataFrame) -> DataFrame:
    """Edges summed per slice, source and target, with first and last export position."""
    y = F.col("year").cast("string")
    p = F.col("province_territory")
    combos = F.array(
        F.struct(p.alias("province_slice"), y.alias("year_slice")),
        F.struct(p.alias("province_slice"), F.lit(ALL).alias("year_slice")),
        F.struct(F.lit(ALL).alias("province_slice"), y.alias("year_slice")),
        F.struct(F.lit(ALL).alias("province_slice"), F.lit(ALL).alias("year_slice")),
    )
    x = ordered.select("graph", "source", "target", "value", "edge_order", F.inline(combos))
    return x.groupBy(*SLICE, "source", "target").agg(
        F.sum("value").cast("bigint").alias("value"),
        F.min("edge_order").alias("first_order"),
        F.max("edge_order").alias("last_order"),
    )


def slices(ordered: DataFrame) -> DataFrame:
    """Every (province slice, year slice) pair of each graph, including empty pairs."""
    prov = ordered.select("graph", F.col("province_territory").alias("province_slice")).distinct().unionByName(
        ordered.select("graph", F.lit(ALL).alias("province_slice")).distinct()
    )
    yrs = ordered.select("graph", F.col("year").cast("string").alias("year_slice")).distinct().unionByName(
        ordered.select("graph", F.lit(ALL).alias("year_slice")).distinct()
    )
    return prov.join(yrs, "graph")


def node_values(se: DataFrame) -> DataFrame:
    """Per slice node: inflow, outflow, and value = outflow when it has outgoing edges, else inflow."""
    ends = se.select(
        *SLICE,
        F.inline(F.array(
            F.struct(F.col("source").alias("node"), F.lit(0).cast("bigint").alias("inv"),
                     F.col("value").alias("outv"), F.lit(1).alias("has_out")),
            F.struct(F.col("target").alias("node"), F.col("value").alias("inv"),
                     F.lit(0).cast("bigint").alias("outv"), F.lit(0).alias("has_out")),
        )),
    )
    agg = ends.groupBy(*SLICE, "node").agg(
        F.sum("inv").cast("bigint").alias("inflow"),
        F.sum("outv").cast("bigint").alias("outflow"),
        F.max("has_out").alias("has_out"),
    )
    return agg.select(*SLICE, "node", "inflow", "outflow",
                      F.when(F.col("has_out") == 1, F.col("outflow")).otherwise(F.col("inflow")).alias("value"))


def positive_nodes(values: DataFrame) -> DataFrame:
    return values.filter(F.col("value") > 0)


def _end_value(values: DataFrame, end: str) -> DataFrame:
    return values.select(*SLICE, F.col("node").alias(end), F.col("value").alias(f"{end}_value"))


def prune_graph(se: DataFrame, values: DataFrame) -> DataFrame:
    """Slice edges whose two endpoints have a positive value."""
    pos = positive_nodes(values)
    j = se.join(_end_value(pos, "source"), [*SLICE, "source"], "left_semi")
    j = j.join(_end_value(pos, "target"), [*SLICE, "target"], "left_semi")
    return j.select(*SLICE, "source", "target", "value")


def node_parents(se: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """Per slice node: parent = source of the entering edge with the largest first order;
    children = distinct targets of leaving edges in code point order.

    ``values`` (node_values) may pass the slice nodes, which are exactly the sources and
    targets of slice edges; otherwise they are collected from the edges.
    """
    par = se.groupBy(*SLICE, F.col("target").alias("node")).agg(
        F.max_by("source", "first_order").alias("parent")
    )
    kids = se.groupBy(*SLICE, F.col("source").alias("node")).agg(
        F.array_sort(F.collect_set("target")).alias("children")
    )
    if values is not None:
        nodes = values.select(*SLICE, "node")
    else:
        nodes = se.select(*SLICE, F.col("source").alias("node")).unionByName(
            se.select(*SLICE, F.col("target").alias("node"))
        ).distinct()
    out = nodes.join(par, [*SLICE, "node"], "left").join(kids, [*SLICE, "node"], "left")
    return out.select(*SLICE, "node", "parent",
                      F.coalesce(F.col("children"), F.array().cast("array<string>")).alias("children"))


def reached_levels(se: DataFrame, roots: DataFrame, depth: int) -> DataFrame:
    """The least number of edges from the root to each slice node, up to ``depth``: column lv.

    Each step follows the edges of the nodes found last and keeps the new ones, so a cycle ends
    where it meets a node that has its level.
    """
    e = se.select(*SLICE, "source", F.col("target").alias("node"))
    found = e.join(roots.select("graph", F.col("root").alias("source")), ["graph", "source"], "left_semi").select(*SLICE, "node", F.lit(1).alias("lv")).distinct()
    for lv in range(2, depth + 1):
        last = found.where(F.col("lv") == lv - 1).select(*SLICE, F.col("node").alias("source"))
        onward = e.join(last, [*SLICE, "source"], "left_semi").select(*SLICE, "node").distinct()
        found = found.unionByName(onward.join(found, [*SLICE, "node"], "left_anti").withColumn("lv", F.lit(lv)))
        if lv > 3:  # every step reads the last ones several times
            found = materialize(found, "reached_levels")
    return found


def node_levels(se: DataFrame, values: DataFrame, nodes: DataFrame, roots: DataFrame, depth: int = LEVEL_DEPTH) -> DataFrame:
    """Display level of each positive slice node: its distance from the root, where that is at most
    ``depth``; otherwise a guess from the label's smallest node id.
    """
    placed = reached_levels(se, roots, depth)
    r = roots.select("graph", F.col("root").alias("source"))
    first_id = nodes.groupBy("graph", F.col("label").alias("node")).agg(F.min("node_id").alias("p"))
    guess = F.when(F.col("p") <= LEVEL_GUESS[0][0], F.lit(LEVEL_GUESS[0][1])).when(
        F.col("p") <= LEVEL_GUESS[1][0], F.lit(LEVEL_GUESS[1][1])).otherwise(F.lit(3))
    pos = positive_nodes(values).select(*SLICE, "node")
    out = pos.join(placed, [*SLICE, "node"], "left").join(first_id, ["graph", "node"], "left").join(
        r.withColumnRenamed("source", "node").withColumn("is_root", F.lit(True)), ["graph", "node"], "left")
    level = F.when(F.col("is_root"), F.lit(0)).otherwise(F.coalesce(F.col("lv"), guess))
    return out.select(*SLICE, "node", level.cast("int").alias("level"))


def node_order(values: DataFrame, levels: DataFrame, parents: DataFrame) -> DataFrame:
    """0-based display position of each positive slice node.

    Root first; level 1 by value descending; each deeper level: nodes without a
    parent first by value, then groups by their parent's position, within a group by
    value. Ties by label. Levels are placed one after another (three ranked passes).
    """
    base = positive_nodes(values).select(*SLICE, "node", "value").join(levels, [*SLICE, "node"]).join(
        parents.select(*SLICE, "node", "parent"), [*SLICE, "node"], "left")
    w_slice = Window.partitionBy(*SLICE)
    placed = base.filter(F.col("level") <= 1).withColumn(
        "display_order",
        (F.row_number().over(w_slice.orderBy("level", F.desc("value"), "node")) - 1).cast("int"),
    ).select(*SLICE, "node", "level", "display_order")
    for lv in (2, 3):
        cur = base.filter(F.col("level") == lv)
        ppos = placed.select(*SLICE, F.col("node").alias("parent"), F.col("display_order").alias("ppos"))
        cur = cur.join(ppos, [*SLICE, "parent"], "left").withColumn(
            "ppos", F.when(F.col("parent").isNotNull(), F.coalesce(F.col("ppos"), F.lit(0))))
        offset = placed.groupBy(*SLICE).agg(F.count("*").alias("offset"))
        cur = cur.join(offset, SLICE, "left").withColumn("offset", F.coalesce(F.col("offset"), F.lit(0)))
        w = w_slice.orderBy(F.col("parent").isNotNull(), "ppos", F.desc("value"), "node")
        cur = cur.withColumn("display_order", (F.col("offset") + F.row_number().over(w) - 1).cast("int"))
        # Each level reads the positions of the levels before it; storing them keeps
        # the next level from re-planning all earlier ones.
        placed = materialize(placed.unionByName(cur.select(*SLICE, "node", "level", "display_order")),
                             f"node_order_{lv}")
    return placed.select(*SLICE, "node", "display_order")


def share_of_parent(se: DataFrame, values: DataFrame) -> DataFrame:
    """Percentage of each positive node's value in its share parent's value (the source
    of its entering edge with the smallest first order), half up to one decimal."""
    sp = se.groupBy(*SLICE, F.col("target").alias("node")).agg(
        F.min_by("source", "first_order").alias("share_parent"))
    pv = values.select(*SLICE, F.col("node").alias("share_parent"), F.col("value").alias("pvalue"))
    out = positive_nodes(values).select(*SLICE, "node", "value").join(sp, [*SLICE, "node"], "left").join(
        pv, [*SLICE, "share_parent"], "left")
    share = F.when(F.col("share_parent").isNotNull(), share_percent("value", F.coalesce(F.col("pvalue"), F.lit(0))))
    return out.select(*SLICE, "node", "share_parent", share.alias("share"))


def last_branches(se: DataFrame, colours: DataFrame, roots: DataFrame, steps: int) -> DataFrame:
    """The last top-level branch, by first order of its root edge, that reaches each slice node
    within ``steps`` edges: columns node and branch (branch_order, colour).

    A node is reached within k steps if it tops a branch or follows a node reached within
    k - 1, so each step keeps one branch per node.
    """
    e = se.select(*SLICE, "source", F.col("target").alias("node"))
    r = roots.select("graph", F.col("root").alias("source"))
    cmap = colours.select("graph", F.col("label").alias("target"), "colour")
    tops = se.join(r, ["graph", "source"], "left_semi").join(cmap, ["graph", "target"]).select(
        *SLICE, F.col("target").alias("node"), F.struct(F.col("first_order").alias("branch_order"), "colour").alias("branch"))
    reached = tops
    for _ in range(steps):
        onward = reached.withColumnRenamed("node", "source").join(e, [*SLICE, "source"]).select(*SLICE, "node", "branch")
        reached = tops.unionByName(onward).groupBy(*SLICE, "node").agg(F.max("branch").alias("branch"))
    return reached


def color_slice_edges(se: DataFrame, values: DataFrame, colours: DataFrame, roots: DataFrame) -> DataFrame:
    """Pruned slice edges with the colour of the last branch that holds them: a root edge belongs to
    its target's branch, any other edge to the branches that reach its source in two steps."""
    r = roots.select("graph", F.col("root").alias("source"), F.lit(True).alias("from_root"))
    own = colours.select("graph", F.col("label").alias("target"), F.col("colour").alias("own_colour"))
    kept = prune_graph(se, values).select(*SLICE, "source", "target").join(
        se.select(*SLICE, "source", "target", "value", "first_order"), [*SLICE, "source", "target"])
    reached = last_branches(se, colours, roots, EDGE_COLOUR_DEPTH).withColumnRenamed("node", "source")
    j = kept.join(reached, [*SLICE, "source"], "left").join(r, ["graph", "source"], "left").join(own, ["graph", "target"], "left")
    top = F.when(F.col("from_root") & F.col("own_colour").isNotNull(),
                 F.struct(F.col("first_order").alias("branch_order"), F.col("own_colour").alias("colour")))
    return j.select(*SLICE, "source", "target", "value",
                    F.coalesce(F.greatest("branch", top)["colour"], F.lit(EDGE_DEFAULT_COLOUR)).alias("colour"))


def propagate_branch_color(se: DataFrame, values: DataFrame, colours: DataFrame, roots: DataFrame, depth: int = COLOUR_DEPTH) -> DataFrame:
    """Colour of each positive slice node: the colour of the last visited top-level
    branch (by first order of its root edge) reaching it within ``depth`` steps."""
    best = last_branches(se, colours, roots, depth).select(*SLICE, "node", F.col("branch.colour").alias("bcolour"))
    rootn = roots.select("graph", F.col("root").alias("node"), F.lit(True).alias("is_root"))
    out = positive_nodes(values).select(*SLICE, "node").join(best, [*SLICE, "node"], "left").join(
        rootn, ["graph", "node"], "left")
    colour = F.when(F.col("is_root"), F.lit(ROOT_COLOUR)).otherwise(
        F.coalesce(F.col("bcolour"), F.lit(NODE_DEFAULT_COLOUR)))
    return out.select(*SLICE, "node", colour.alias("colour"))


def node_labels(se: DataFrame, values: DataFrame, shares: DataFrame) -> DataFrame:
    """Display label (name, compact value, share; cut to sixty characters) and the text
    of the node's first entering edge."""
    first_in = se.groupBy(*SLICE, F.col("target").alias("node")).agg(
        F.min_by(F.struct("source", "target", "value"), "first_order").alias("e"))
    out = positive_nodes(values).select(*SLICE, "node", "value").join(
        shares.select(*SLICE, "node", "share"), [*SLICE, "node"], "left").join(first_in, [*SLICE, "node"], "left")
    v = format_compact("value")
    suffix = F.when(
        F.col("e").isNotNull(),
        F.concat(F.lit(" ("), v, F.lit(", "), one_decimal_text(F.coalesce(F.col("share"), F.lit(0.0))), F.lit("%)")),
    ).otherwise(F.concat(F.lit(" ("), v, F.lit(")")))
    n = F.lit(LABEL_WIDTH) - F.length(suffix)
    name = F.when(
        F.length("node") > n, F.concat(F.col("node").substr(F.lit(1), F.greatest(n, F.lit(0))), F.lit("..."))
    ).otherwise(F.col("node"))
    edge_text = F.when(F.col("e").isNotNull(), F.concat(
        F.col("e.source"), F.lit(" → "), F.col("e.target"), F.lit("\n"), F.lit("Value: "),
        format_compact(F.col("e.value"))))
    return out.select(*SLICE, "node", F.concat(name, suffix).alias("label"), edge_text.alias("edge_text"))


def zero_flow_nodes(ordered: DataFrame, nodes: DataFrame, values: DataFrame) -> DataFrame:
    """Per slice (empty pairs included), the graph's labels whose value is 0 or absent."""
    labels = nodes.filter(F.col("level") > 0).select("graph", F.col("label").alias("node")).distinct()
    grid = slices(ordered).join(labels, "graph")
    nonzero = values.filter(F.col("value") != 0).select(*SLICE, "node")
    return grid.join(nonzero, [*SLICE, "node"], "left_anti")


def unsliced_parents(ordered: DataFrame) -> DataFrame:
    """Parent of each label in the whole graph: source of its edge with the largest export position."""
    return ordered.groupBy("graph", F.col("target").alias("node")).agg(
        F.max_by("source", "edge_order").alias("parent"))


def breadcrumb_paths(ordered: DataFrame, roots: DataFrame, colours: DataFrame) -> DataFrame:
    """Breadcrumb text and colour of every label, from its unsliced ancestors (at most four labels)."""
    par = unsliced_parents(ordered)
    rootset = roots.select("graph", F.col("root").alias("r"))
    labels = ordered.select("graph", F.col("target").alias("node")).unionByName(
        ordered.select("graph", F.col("source").alias("node"))).distinct()
    cur = labels.join(rootset, "graph").withColumn("path", F.array("node")).withColumn("head", F.col("node"))
    cur = cur.withColumn("alive", F.col("node") != F.col("r"))
    for _ in range(CRUMB_DEPTH - 1):
        p = par.withColumnRenamed("node", "head").withColumnRenamed("parent", "up")
        cur = cur.join(p, ["graph", "head"], "left")
        step = F.col("alive") & F.col("up").isNotNull() & (F.col("up") != F.col("r"))
        cur = cur.withColumn("path", F.when(step, F.concat(F.array("up"), F.col("path"))).otherwise(F.col("path")))
        cur = cur.withColumn("head", F.when(step, F.col("up")).otherwise(F.col("head")))
        cur = cur.withColumn("alive", step).drop("up")
    path = F.when(F.col("node") == F.col("r"), F.array().cast("array<string>")).otherwise(F.col("path"))
    text = F.when(F.size(path) == 1, F.concat(path[0], F.lit(" > "), path[0], F.lit(" (0)"))).otherwise(
        F.concat(F.array_join(path, " > "), F.lit(" (0)")))
    out = cur.select("graph", "node", text.alias("breadcrumb"))
    first = F.split_part(F.col("breadcrumb"), F.lit(" > "), F.lit(1))
    cmap = colours.select("graph", F.col("label").alias("first"), "colour")
    out = out.withColumn("first", first).join(cmap, ["graph", "first"], "left")
    return out.select("graph", "node", "breadcrumb",
                      F.coalesce(F.col("colour"), F.lit(CRUMB_DEFAULT_COLOUR)).alias("colour"))


def node_breadcrumbs(zero: DataFrame, ordered: DataFrame, roots: DataFrame, colours: DataFrame) -> DataFrame:
    """Breadcrumb of each zero-flow node per slice, ranked as text within the slice."""
    paths = breadcrumb_paths(ordered, roots, colours)
    j = zero.join(paths, ["graph", "node"], "left")
    text = F.coalesce(F.col("breadcrumb"), F.concat(F.col("node"), F.lit(" > "), F.col("node"), F.lit(" (0)")))
    j = j.withColumn("breadcrumb", text).withColumn(
        "colour", F.coalesce(F.col("colour"), F.lit(CRUMB_DEFAULT_COLOUR)))
    w = Window.partitionBy(*SLICE).orderBy("breadcrumb", "node")
    return j.select(*SLICE, "node", "breadcrumb", "colour",
                    F.row_number().over(w).cast("int").alias("crumb_order"))
