"""Exact search for the largest inner products, with M-trees.

Vectors get one more component, which makes all of them equally long; a query's gets 0. The
nearest vectors by Euclidean distance are then those with the largest inner products, so a
metric tree can find them. Each tree holds up to TREE_ROWS vectors: nodes keep, for each entry,
a centre, the radius that covers everything below it, and its distance to the node's own centre.
A search opens nodes in the order of their bounds, and by the triangle inequality skips those
entries whose stored distance to the parent already rules them out.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfold.session import Scratch
from sheetfold.sources.tables import read_table

TREE_ROWS = 1 << 13
PAGE_ROWS = 256
FAN_OUT = 16
BLOCK_ROWS = 512


def build_node(points: np.ndarray, ids: np.ndarray, centre: np.ndarray) -> dict:
    """A node around ``centre``: a page of vectors, or up to FAN_OUT smaller nodes."""
    away = np.linalg.norm(points - centre, axis=1)
    order = np.argsort(away, kind="stable")
    if len(points) <= PAGE_ROWS or not away.any():
        return {"away": away[order], "points": points[order], "ids": ids[order]}
    chosen, nearest = [order[-1]], np.full(len(points), np.inf)
    near = np.zeros(len(points), np.int64)
    for i in range(FAN_OUT):  # each centre is the point farthest from those before it
        now = np.linalg.norm(points - points[chosen[-1]], axis=1)
        near[now < nearest], nearest = i, np.minimum(now, nearest)
        if i + 1 < FAN_OUT:
            if not nearest.any():
                break
            chosen.append(int(nearest.argmax()))
    members = [np.flatnonzero(near == i) for i in range(len(chosen))]
    if max(map(len, members)) == len(points):
        return {"away": away[order], "points": points[order], "ids": ids[order]}
    centres = points[chosen]
    return {"away": away[chosen], "centres": centres, "radius": np.array([nearest[m].max(initial=0) for m in members]),
            "below": [build_node(points[m], ids[m], c) for m, c in zip(members, centres)]}


def search(tree: dict, query: np.ndarray, own: int, k: int, length: float) -> list[tuple[int, int]]:
    """The best (score, id) of a tree for one query, ties to smaller ids; ``length`` is that of all points, squared."""
    whole = float(query @ query) + length
    best: list[tuple[int, int]] = []

    def reach() -> float:
        """Distance within which a point can still enter the result."""
        return np.inf if len(best) < k else np.sqrt(max(0.0, whole - 2 * best[-1][0])) * (1 + 1e-9) + 1e-6

    start = np.linalg.norm(tree["centre"] - query)
    queue, count = [(0.0, 0, start, tree["root"])], 0
    while queue and queue[0][0] <= (limit := reach()):
        _, _, distance, node = heapq.heappop(queue)
        if "ids" in node:
            a, b = np.searchsorted(node["away"], [distance - limit, distance + limit])
            b = np.searchsorted(node["away"], distance + limit, "right")
            scores, ids = node["points"][a:b, :-1] @ query[:-1], node["ids"][a:b]
            keep = ids != own
            if len(best) == k:
                keep &= scores >= best[-1][0]
            scores, ids = scores[keep], ids[keep]
            top = np.lexsort((ids, -scores))[:k]
            best = sorted(best + list(zip(scores[top].astype(int).tolist(), ids[top].tolist())), key=lambda x: (-x[0], x[1]))[:k]
            continue
        open_ = np.flatnonzero(np.abs(distance - node["away"]) - node["radius"] <= limit)
        distances = np.linalg.norm(node["centres"][open_] - query, axis=1)
        for i, d in zip(open_.tolist(), distances.tolist()):
            if (bound := max(0.0, d - node["radius"][i])) <= limit:
                count += 1
                heapq.heappush(queue, (bound, count, d, node["below"][i]))
    return best


def chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number, ids, vectors) of up to ``rows`` rows with vectors of the same size."""
    waiting: dict[int, list] = {}
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes).tolist():
            part = batch.filter(pa.array(sizes == size))
            part = (part.column(0).to_numpy(), part.column(1).flatten().to_numpy().reshape(len(part), size))
            waiting.setdefault(size, []).append(part)
            while sum(len(x[0]) for x in waiting[size]) >= rows:
                ids, vectors = (np.concatenate(x) for x in zip(*waiting[size]))
                yield number, ids[:rows], vectors[:rows]
                waiting[size], number = [(ids[rows:], vectors[rows:])], number + 1
    for parts in waiting.values():
        ids, vectors = (np.concatenate(x) for x in zip(*parts))
        if len(ids):
            yield number, ids, vectors
            number += 1


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's ``k`` largest inner products: query_id, rank, vec_id, score.

    Both need ``vec_id`` (long) and ``embedding``. Components x count as floor(scale x). Rows
    whose id or vector is null, or whose vector holds null or non-finite components, take no part; nor do
    rows with the query's own id. Vectors of different sizes never meet. Ties go to the
    smaller vec_id. Every row is searched: trees skip only what cannot enter the result.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.select("vec_id", F.expr(f"transform(embedding, x -> floor(cast(x AS double) * {scale}) * 1D)").alias("v"),
                         F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))").alias("whole")
                         ).where("vec_id IS NOT NULL AND whole").select("vec_id", "v")

    points, scratch = clean(vectors), Scratch(vectors.sparkSession, "vector_search")
    length = points.agg(F.max(F.expr("aggregate(v, 0D, (s, x) -> s + x * x)"))).first()[0] or 0.0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, ids, rows in chunks(batches, TREE_ROWS):
            rows = np.column_stack([rows, np.sqrt(np.maximum(0, length - (rows * rows).sum(axis=1)))])
            centre = rows.mean(axis=0)
            tree = pickle.dumps({"centre": centre, "root": build_node(rows, ids, centre)})
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([rows.shape[1] - 1]), pa.array([tree], pa.binary())],
                                             ["tree", "size", "nodes"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, ids, rows in chunks(batches, BLOCK_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([rows.shape[1]]), pa.array([pickle.dumps((ids, rows))], pa.binary())],
                                             ["block", "size", "queries"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes, asked in zip(batch.column(0), batch.column(1)):
                tree, (ids, rows) = pickle.loads(nodes.as_py()), pickle.loads(asked.as_py())
                found = [(i, v, s) for i, q in zip(ids.tolist(), rows) for s, v in search(tree, np.append(q, 0.0), i, k, length)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3,
                                                 ["query_id", "vec_id", "score"])

    trees = scratch.store(points.mapInArrow(build, "tree long, size long, nodes binary"), "trees")
    blocks = scratch.store(clean(queries).coalesce(8).mapInArrow(block, "block long, size long, queries binary"), "queries")
    # Every block of queries meets every tree: first their numbers, spread evenly, then their contents.
    meetings = trees.select("tree", "size").join(blocks.select("block", "size"), "size").select("tree", "block")
    found = (meetings.join(trees, "tree").join(blocks, "block").select("nodes", "queries")
             .mapInArrow(answer, "query_id long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best partners among all ``embeddings`` of every row whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
