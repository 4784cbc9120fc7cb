"""Whitened components against exact fractions and a dense solver."""

import math
from fractions import Fraction

import numpy as np
import pytest

from sheetfold.llm.whitening import HIGH, eigenvectors, whiten, whitened_embeddings


@pytest.mark.parametrize("values", [
    np.arange(1.0, 31), np.r_[5.0, 5 + 1e-9, 5 + 2e-9, 3, 3 + 1e-12, np.linspace(0.1, 1, 25)], np.r_[[2.0] * 10, np.arange(20) / 7], np.r_[1e8, 1.0, 1e-3, np.zeros(27)]])
def test_eigenvectors_have_more_than_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(30, 30)))[0].astype(HIGH)
    for _ in range(3):
        turn = turn @ (np.eye(30) * HIGH(1.5) - turn.T @ turn / 2)
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-18 * values.max() * 30
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-17
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-18 * values.max() * 30
    # Directions of single eigenvalues, to what the gaps allow.
    for i in range(30):
        gap = np.sort(np.abs(values - values[i]))[1]
        if gap > 0:
            j = int(np.abs(found - values[i]).argmin())
            assert 1 - abs(turn[:, i] @ vectors[:, j]) < (1e-17 * 30 * values.max() / gap) ** 2 + 1e-17


def check(got, rows):
    """Every row of the result against the definition, in exact arithmetic where it asks for that."""
    rows = [(i, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    for size in {len(v) for _, v in rows}:
        mine = [(i, v) for i, v in rows if len(v) == size]
        fit = sorted({tuple(v) for _, v in mine})
        n, sums = len(fit), [sum(c) for c in zip(*fit)]
        centred = np.array([[float(Fraction(n * x - s, n)) for x, s in zip(v, sums)] for v in fit])
        values, vectors = np.linalg.eigh(centred.T @ centred / n)
        order = [i for i in np.argsort(-values) if values[i] > 1e-12 * values.sum()][:4]
        want = []
        for i, v in mine:
            apart = np.array([float(Fraction(n * x - s, n)) for x, s in zip(v, sums)])
            want += [(i, k + 1, n, sum((n * x - s) ** 2 for x, s in zip(v, sums)), apart @ vectors[:, c] / values[c] ** 0.5, values[c] / values.sum()) for k, c in enumerate(order)]
        ids = {i for i, _ in mine}
        have = sorted((tuple(r) for r in got if r[0] in ids), key=lambda r: (str(r[0]), r[1], abs(r[4])))
        want.sort(key=lambda r: (str(r[0]), r[1], abs(r[4])))
        assert [r[:4] for r in have] == [r[:4] for r in want]
        for k in range(1, len(order) + 1):
            a, b = (np.array([r[4] for r in x if r[1] == k]) for x in (have, want))
            assert min(np.abs(a - b).max(), np.abs(a + b).max()) < 1e-9
        assert np.allclose([r[5] for r in have], [r[5] for r in want], rtol=1e-9)
        assert all(r[6] < 1e-12 for r in have)


def test_odd_rows(spark):
    """Vectors made up for the test: copies, broken rows, clashing column names, two sizes and large values."""
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=6) * [5, 3, 2, 1, 1, 0]).round(2).tolist()) for i in range(300)] + [(900 + i, [1.0] * 6) for i in range(50)]
    rows += [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6), (2004, []), (900, [1.0] * 6)]
    rows += [(3000 + i, [float(i % 7), 100.0 * i]) for i in range(20)]
    df = spark.createDataFrame([(v, i, 0, 1.5) for i, v in rows], "embedding array<float>, vec_id long, n int, whitened double").repartition(3)
    got = whiten(df).collect()
    assert {r.vec_id for r in got} == {i for i, v in rows if i < 2000 or i >= 3000}
    check(got, rows)
    assert whiten(df.limit(0)).count() == 0 and whiten(df.where("vec_id = 901")).count() == 0


def test_values_beyond_64_bits(spark):
    """Made-up vectors whose squares need more than 64 bits: exact sums, and no deviation where it does not fit."""
    df = spark.createDataFrame([(i, [1e12 * i, 1e12 * (i % 3)]) for i in range(9)] + [(9, [1e30, 0.0])], "vec_id long, embedding array<double>")
    got = {(r.vec_id, r.component): r for r in whiten(df).collect()}
    assert len(got) == 18 and got[0, 1].n == 9 and got[0, 1].deviation is None
    assert abs(sum(r.whitened ** 2 for (_, c), r in got.items() if c == 2) / 9 - 1) < 1e-9


def test_embeddings(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    check(whitened_embeddings(spark, small_dir).collect(), rows)
