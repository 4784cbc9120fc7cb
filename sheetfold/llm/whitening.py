"""Whitening of embeddings: projections that are uncorrelated and have unit variance.

The covariance is summed on the executors in whole numbers, without rounding. Its eigenvectors come
from a fast single-precision solver and are corrected by matrix products in higher precision (the
iteration of Ogita and Aishima), which doubles the number of right digits each time. Eigenvalues too
close to be told apart that way form clusters, each of which gets a small eigenproblem of its own.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.session import Scratch
from sheetfold.sources.tables import read_table

SCALE = 256
BLOCK_ROWS = 4096
HIGH = np.longdouble


class Model(NamedTuple):
    """What one size of vectors needs: their number and sums, and the projection of each component."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: list[float]
    identity_error: float


def by_size(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors of a batch by their size, in blocks: size, positions, matrix."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        for at in range(0, len(rows), BLOCK_ROWS):
            part = rows[at:at + BLOCK_ROWS]
            yield size, part, column.take(pa.array(part)).flatten().to_numpy().reshape(len(part), size)


def exact(values: np.ndarray, bound: int) -> np.ndarray:
    """Whole numbers as they are, or as Python integers where ``bound`` says that results need more than 62 bits."""
    return values if bound < 1 << 62 else values.astype(object)


def sum_products(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each size of vectors, the sum of the outer products of (x, 1), exact: products, sums and number in one matrix."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, rows in by_size(batch.column(0)):
                rows = np.column_stack([rows, np.ones(len(rows), np.int64)])
                largest = max(abs(int(rows.max())), abs(int(rows.min())))
                # Products of doubles are exact, and much faster, while their sums stay below 2**53.
                rows = rows.astype(float) if len(rows) * largest * largest < 1 << 53 else rows.astype(object)
                product = rows.T @ rows
                totals[size] = totals.get(size, 0) + (product if product.dtype == object else product.astype(np.int64)).astype(object)
        for size, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([size] * len(total)), pa.array(range(len(total)), pa.int64()), pa.array([pickle.dumps(r.tolist()) for r in total], pa.binary())],
                                             ["size", "line", "numbers"])

    def merge(table: pa.Table) -> pa.Table:
        total = [sum(column) for column in zip(*(pickle.loads(x.as_py()) for x in table.column("numbers")))]
        return pa.table({"size": table.column("size")[:1], "line": table.column("line")[:1], "numbers": pa.array([pickle.dumps(total)], pa.binary())})

    kinds = "size long, line long, numbers binary"
    lines: dict[int, dict[int, list[int]]] = {}
    for r in vectors.select("x").mapInArrow(add, kinds).groupBy("size", "line").applyInArrow(merge, kinds).collect():  # one row per dimension
        lines.setdefault(r["size"], {})[r["line"]] = pickle.loads(r["numbers"])
    return {size: np.array([rows[i] for i in range(size + 1)], object) for size, rows in lines.items()}


def eigenvectors(matrix: np.ndarray, rounds: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and their unit eigenvectors (columns) of a symmetric matrix in higher precision."""
    size = np.abs(matrix).max()
    if not size > 0:
        return np.zeros(len(matrix), HIGH), np.eye(len(matrix), dtype=HIGH)
    matrix = matrix / size
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(HIGH)
    tiny = 8 * len(matrix) * np.finfo(HIGH).eps
    for _ in range(rounds):
        skew = np.eye(len(matrix), dtype=HIGH) - vectors.T @ vectors
        inner = vectors.T @ matrix @ vectors
        values = np.diag(inner) / (1 - np.diag(skew))
        coupling = inner - np.diag(np.diag(inner))
        if np.abs(skew).max() <= tiny and np.abs(coupling).max() <= tiny:
            break
        norm = np.linalg.norm(matrix)
        gap = max(2 * (np.linalg.norm(inner - np.diag(values)) + norm * np.linalg.norm(skew)), norm * np.sqrt(np.finfo(HIGH).eps))
        apart = values[None, :] - values[:, None]
        close = np.abs(apart) <= gap
        # Half of the skew makes the columns orthonormal again; the turn, which must not disturb that, parts their directions.
        turn = np.where(close, 0, (inner + (values[None, :] + values[:, None]) / 2 * skew) / np.where(close, 1, apart))
        vectors = vectors + vectors @ (skew / 2 + (turn - turn.T) / 2)
        order = np.argsort(values)
        for group in np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1):
            if len(group) > 1:
                # Less their common value, the small differences within a cluster are a problem of full precision again.
                part = vectors[:, group]
                own = part.T @ (matrix @ part) - values[group].mean() * (part.T @ part)
                vectors[:, group] = part @ eigenvectors((own + own.T) / 2)[1]
    values = np.diag(vectors.T @ matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, vectors[:, order]


def fit_model(products: np.ndarray, components: int) -> Model:
    """The whitening of one size of vectors from the sum of the outer products of (x, 1)."""
    n, sums = products[-1, -1], products[-1, :-1]
    covariance = (n * products[:-1, :-1] - np.outer(sums, sums)).astype(HIGH) / HIGH(n) / HIGH(n)
    values, vectors = eigenvectors(covariance)
    whole = np.trace(covariance)
    kept = [i for i in range(min(components, len(values))) if values[i] > 1e-15 * whole]
    projection = (vectors[:, kept] / np.sqrt(values[kept])).astype(float)
    error = np.abs(projection.T.astype(HIGH) @ covariance @ projection - np.eye(len(kept))).max(initial=0)
    return Model(n, sums, projection, [float(values[i] / whole) for i in kept], float(error))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Each vector's first ``components`` whitened components, one row each.

    Needs ``vec_id, embedding``; entries c count as x = floor(256 c). Rows whose vector is null or has null or
    non-finite entries, or some x beyond 64 bits, take no part. The fit takes each distinct vector once, and vectors of different
    sizes are whitened apart. Columns: ``n`` distinct vectors, ``deviation`` (squared distance of n x from the sums; null
    beyond 64 bits), ``whitened``, ``explained`` (share of the variance) and ``identity_error``, the largest entry by which
    the covariance of the whitened components differs from the identity. Directions without variance have no component, so a
    table with fewer than two distinct vectors gives no rows. The driver holds one matrix per size.
    """
    x = vectors.select("vec_id", F.expr(f"transform(embedding, c -> cast(c AS double) * {SCALE})").alias("scaled")).where(
        "forall(scaled, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < 9.2e18D)").selectExpr("vec_id", "transform(scaled, c -> floor(c)) AS x")
    fit = Scratch(vectors.sparkSession, "whitening").store(x.select("x").distinct(), "fit")
    models = {size: fit_model(products, components) for size, products in sum_products(fit).items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, rows in by_size(batch.column(1)):
                m, parts = models[size], len(models[size].explained)
                largest = max(abs(int(rows.max())), abs(int(rows.min())))
                apart = exact(rows, 2 * largest * m.n) * m.n - m.sums.astype(np.int64 if 2 * largest * m.n < 1 << 62 else object)
                whitened = (apart.astype(float) / m.n) @ m.projection
                away = max(abs(int(apart.max())), abs(int(apart.min())))
                deviation = (exact(apart, size * away * away) ** 2).sum(axis=1).tolist()
                columns = [np.repeat(at, parts), np.tile(np.arange(1, parts + 1, dtype=np.int32), len(at))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0])), pa.array(columns[1]), pa.array([m.n] * len(columns[0]), pa.int64()),
                     pa.array([d if d < 1 << 63 else None for d in deviation], pa.int64()).take(pa.array(np.repeat(np.arange(len(at)), parts))),
                     pa.array(whitened.ravel()), pa.array(np.tile(m.explained, len(at)), pa.float64()), pa.array([m.identity_error] * len(columns[0]), pa.float64())],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return x.mapInArrow(project, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of all ``embeddings``."""
    return whiten(read_table(spark, data_dir, "embeddings"))
