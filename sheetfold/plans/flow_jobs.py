"""Flow-graph jobs: graph building, reconciliation, export and per-slice views."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.functions import fact_value, format_grouped, normalize_label
from sheetfold.functions import format_compact as compact_text
from sheetfold.operators import flows as G
from sheetfold.operators import views as V
from sheetfold.session import materialize, output_root
from sheetfold.sources.sinks import read_document_parts, write_document_parts, write_graph_json, write_long_documents
from sheetfold.sources.tables import read_facts

log = logging.getLogger(__name__)

GRAPH_STREAMS = tuple(G.FLOW_SPECS)
FACT_LABELS = ["province_territory", "category_1", "category_2", "category_3"]


@dataclass
class FlowPlan:
    """Lazily planned graph pieces shared by the jobs."""

    paths: DataFrame
    prepared: DataFrame
    roots: DataFrame
    nodes: DataFrame
    edges: DataFrame
    ordered: DataFrame
    colours: DataFrame
    _slice_edges: DataFrame | None = None
    _values: DataFrame | None = None

    @property
    def slice_edges(self) -> DataFrame:
        """Slice edges, computed once and stored."""
        if self._slice_edges is None:
            self._slice_edges = materialize(V.slice_edges(self.ordered), "slice_edges")
        return self._slice_edges

    @property
    def values(self) -> DataFrame:
        """Node values of every slice, computed once and stored."""
        if self._values is None:
            self._values = materialize(V.node_values(self.slice_edges), "node_values")
        return self._values


def plan_flows(tables: dict, store: bool = True) -> FlowPlan:
    """Plan every graph whose facts are given.

    The facts are read once into stored label paths (an aggregate whose size follows
    the distinct label paths, provinces and years, not the facts); nodes, edges and
    colours derive from it, and the ordered edges are stored too, so the view
    operators that reuse them read small stored tables.
    """
    keep = materialize if store else (lambda df, name: df)
    paths = keep(G.label_paths(G.label_rows_all(tables)), "label_paths")
    prepared = G.prepare(paths)
    roots = prepared.select("graph", "root").distinct()
    nodes = keep(G.flow_nodes(prepared), "nodes")
    edges = keep(G.flow_edges(prepared), "edges")
    ordered = keep(G.order_edges(edges, nodes), "ordered_edges")
    colours = G.rank_category_colors(paths)
    return FlowPlan(paths, prepared, roots, nodes, edges, ordered, colours)


def load_flows(spark: SparkSession, data_dir: str) -> FlowPlan:
    return plan_flows({s: read_facts(spark, data_dir, s) for s in GRAPH_STREAMS})


def flow_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of every program graph with positional ids."""
    return load_flows(spark, data_dir).nodes.select("graph", "level", "label", "node_id")


def flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted edges per graph, province, year and level."""
    return load_flows(spark, data_dir).edges.select(
        "graph", "province_territory", "year", "level", "source", "target", "value")


def order_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with node ids and export position."""
    return load_flows(spark, data_dir).ordered.select(
        "graph", "province_territory", "year", "level", "source", "target", "source_id", "target_id", "edge_order")


def rank_category_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level categories ranked by detail total with palette colours."""
    return load_flows(spark, data_dir).colours.select("graph", "label", "total", "rank", "colour")


def reconcile_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge totals against fact totals per graph, level and label (report only)."""
    fp = load_flows(spark, data_dir)
    return G.reconcile_levels(fp.prepared, fp.edges)


def reconcile_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root outflow against the total of prepared facts, per graph (report only)."""
    fp = load_flows(spark, data_dir)
    return G.reconcile_total(fp.prepared, fp.edges)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable provinces and years of each graph."""
    return G.facet_values(load_flows(spark, data_dir).edges).select("graph", "facet", "value", "position")


def sink_graph_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per graph, written as one file per graph."""
    fp = load_flows(spark, data_dir)
    docs = G.graph_documents(fp.nodes, fp.ordered, fp.colours)
    path = f"{output_root(spark)}/all_graphs"  # apart from those that reconcile with their facts
    docs.write.mode("overwrite").parquet(path + "_table")
    written = spark.read.parquet(path + "_table")
    write_graph_json(written, path)
    return written


def export_graph_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every graph as a JSON document of any length, written in parts; returns its links as read back from them."""
    fp = load_flows(spark, data_dir)
    graphs = spark.createDataFrame([(g,) for g in GRAPH_STREAMS], "graph string")  # also those without edges
    path = f"{output_root(spark)}/graph_parts"
    write_document_parts(G.document_parts(graphs, fp.nodes, fp.ordered, fp.colours), path)
    return G.document_links(read_document_parts(spark, path))


def build_flow_graphs(spark: SparkSession, tables: dict, on_mismatch: str = "raise") -> tuple:
    """Build, reconcile and export graphs.

    Every total that differs goes to the table ``graph_mismatches``. Then, ``on_mismatch``: 'raise'
    fails if there is any; 'skip' writes documents only for graphs that reconcile.
    Returns (ordered edges, names of graphs that failed).
    """
    fp = plan_flows(tables)
    root = output_root(spark)
    bad = G.mismatches(G.reconcile_levels(fp.prepared, fp.edges), G.reconcile_total(fp.prepared, fp.edges))
    bad.write.mode("overwrite").parquet(f"{root}/graph_mismatches")
    failed = sorted(r.graph for r in spark.read.schema(bad.schema).parquet(f"{root}/graph_mismatches").select("graph").distinct().collect())
    if failed:
        message = f"graphs not reconciled, documents not written: {', '.join(failed)}; all differences are in {root}/graph_mismatches"
        if on_mismatch == "raise":
            raise G.ReconciliationError(message)
        log.warning(message)
    nodes, ordered, colours = (t.filter(~F.col("graph").isin(*failed)) for t in (fp.nodes, fp.ordered, fp.colours))
    write_long_documents(G.document_parts(nodes.select("graph").distinct(), nodes, ordered, colours), f"{root}/graphs")
    return fp.ordered, failed


def flow_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every program graph, reconcile it with its facts and export one document per
    reconciled graph; returns all ordered edges."""
    tables = {s: read_facts(spark, data_dir, s) for s in GRAPH_STREAMS}
    ordered, _ = build_flow_graphs(spark, tables, on_mismatch="skip")
    return ordered.select("graph", "province_territory", "year", "source", "target", "level", "value", "edge_order")


# Slice views ------------------------------------------------------------------------------


def slice_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges summed for every province and year slice."""
    return load_flows(spark, data_dir).slice_edges.select(
        *V.SLICE, "source", "target", "value", "first_order", "last_order")


def node_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow, outflow and value of every slice node."""
    return load_flows(spark, data_dir).values.select(
        *V.SLICE, "node", "inflow", "outflow", "value")


def prune_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice edges whose endpoints both carry value."""
    fp = load_flows(spark, data_dir)
    return V.prune_graph(fp.slice_edges, fp.values)


def node_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display level of every positive slice node."""
    fp = load_flows(spark, data_dir)
    se = fp.slice_edges
    return V.node_levels(se, fp.values, fp.nodes, fp.roots)


def node_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent and children of every slice node."""
    fp = load_flows(spark, data_dir)
    return V.node_parents(fp.slice_edges, fp.values)


def node_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display position of every positive slice node."""
    fp = load_flows(spark, data_dir)
    se = fp.slice_edges
    vals = fp.values
    return V.node_order(vals, V.node_levels(se, vals, fp.nodes, fp.roots), V.node_parents(se, vals))


def share_of_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every positive slice node in its parent's value."""
    fp = load_flows(spark, data_dir)
    return V.share_of_parent(fp.slice_edges, fp.values)


def propagate_branch_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch colour of every positive slice node."""
    fp = load_flows(spark, data_dir)
    se = fp.slice_edges
    return V.propagate_branch_color(se, fp.values, fp.colours, fp.roots)


def node_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label and entering-edge text of every positive slice node."""
    fp = load_flows(spark, data_dir)
    se = fp.slice_edges
    vals = fp.values
    return V.node_labels(se, vals, V.share_of_parent(se, vals))


def color_slice_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of every slice with the colour of the top-level branch they belong to."""
    fp = load_flows(spark, data_dir)
    return V.color_slice_edges(fp.slice_edges, fp.values, fp.colours, fp.roots)


def zero_flow_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph labels carrying no flow, per slice."""
    fp = load_flows(spark, data_dir)
    return V.zero_flow_nodes(fp.ordered, fp.nodes, fp.values)


def node_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breadcrumbs of zero-flow nodes per slice."""
    fp = load_flows(spark, data_dir)
    zero = V.zero_flow_nodes(fp.ordered, fp.nodes, fp.values)
    return V.node_breadcrumbs(zero, fp.ordered, fp.roots, fp.colours)


def format_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and grouped text of every distinct node value over all slices."""
    vals = load_flows(spark, data_dir).values.select("value").distinct()
    return vals.select("value", compact_text("value").alias("compact"), format_grouped("value").alias("grouped"))


def flow_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slice's displayed view; also writes node, edge, zero-flow and breadcrumb tables."""
    fp = load_flows(spark, data_dir)
    se = fp.slice_edges
    vals = fp.values
    levels = materialize(V.node_levels(se, vals, fp.nodes, fp.roots), "node_levels")
    parents = materialize(V.node_parents(se, vals), "node_parents")
    order = V.node_order(vals, levels, parents)
    shares = materialize(V.share_of_parent(se, vals), "node_shares")
    colours = V.propagate_branch_color(se, vals, fp.colours, fp.roots)
    labels = V.node_labels(se, vals, shares)
    k = [*V.SLICE, "node"]
    view = (V.positive_nodes(vals).join(levels, k, "left").join(parents.select(*k, "parent"), k, "left")
            .join(order, k, "left").join(shares.select(*k, "share"), k, "left").join(colours, k, "left")
            .join(labels.select(*k, "label"), k, "left"))
    view = view.select(*V.SLICE, "node", "value", "inflow", "outflow", "level", "parent", "display_order",
                       "share", "colour", "label")
    root = output_root(spark)
    view.write.mode("overwrite").partitionBy("graph").parquet(f"{root}/view_nodes")
    V.prune_graph(se, vals).write.mode("overwrite").partitionBy("graph").parquet(f"{root}/view_edges")
    zero = V.zero_flow_nodes(fp.ordered, fp.nodes, vals)
    V.node_breadcrumbs(zero, fp.ordered, fp.roots, fp.colours).write.mode("overwrite").partitionBy("graph").parquet(
        f"{root}/view_zero_flow")
    return spark.read.parquet(f"{root}/view_nodes").select(
        *V.SLICE, "node", "value", "inflow", "outflow", "level", "parent", "display_order", "share", "colour", "label")


# Graph input preparation ------------------------------------------------------------------


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """pr facts with labels trimmed and missing-value text as null."""
    df = read_facts(spark, data_dir, "pr")
    return df.select(*[normalize_label(c).alias(c) for c in FACT_LABELS], "total_flag", "year_month", "value")


def drop_zero_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """pr facts with parsed counts, zero counts dropped."""
    df = read_facts(spark, data_dir, "pr")
    out = df.withColumn("value", fact_value("value"))
    return out.filter(F.col("value") != 0)


def fill_missing_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """asylum and study facts with a missing province made explicit."""
    frames = []
    for s, lab in (("asylum", "claim_office_type"), ("study", "study_level")):
        df = read_facts(spark, data_dir, s)
        frames.append(df.select(
            F.lit(s).alias("stream"),
            F.coalesce(normalize_label("province_territory"), F.lit(G.PROVINCE_NOT_STATED)).alias("province_territory"),
            F.col(lab).alias("label"), "total_flag", "year_month", "value"))
    return frames[0].unionByName(frames[1])
