"""Connected components of a link table, by repeated aggregates and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.session import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Rows (node, root): each linked node and the least node that it can reach.

    ``links`` has the columns ``a, b``, in either order. Each step ties a node's larger
    neighbours, then its smaller ones, to the least of them, which halves long chains; the
    table never grows beyond one row per link. A node with very many links is only ever
    aggregated in parts or joined to one row.
    """
    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        """edges: (a, b) with a > b."""
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ways = both if larger else edges
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        joined = ways.join(least, "a")
        moved = joined.where("b > a") if larger else joined
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            out = out.unionByName(least.select("a", F.col("least").alias("b")))
        return out.where("a > b").distinct()

    edges = scratch.store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct(), f"{name}-0")
    last, step = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        last, step = state, step + 1
        edges = scratch.store(tied(tied(edges, larger=True), larger=False), f"{name}-{step}")
        if step > 1:
            scratch.drop(f"{name}-{step - 2}")
