"""Tree search against all inner products."""

import numpy as np

from sheetfold.llm import vector_search
from sheetfold.llm.vector_search import nearest_embeddings, nearest_vectors


def plain(rows, queries, k=5):
    rows = [(i, np.floor(np.array(v, float) * 256)) for i, v in rows
            if i is not None and v is not None and None not in v and np.isfinite(v).all()]
    out = []
    for q, v in rows:
        if q in queries:
            scored = sorted((-int(v @ x), i) for i, x in rows if i != q and len(x) == len(v))[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)]
    return sorted(out)


def test_small_trees(spark, monkeypatch):
    """Clustered vectors made up for the test, with copies, ties, zeros and broken rows."""
    for name, value in (("TREE_ROWS", 150), ("PAGE_ROWS", 8), ("FAN_OUT", 4), ("BLOCK_ROWS", 7)):
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.integers(-3, 3, 4) + rng.normal(0, 0.1, 4).round(1)).tolist()) for i in range(400)]
    rows += [(1000 + i, [1.0, 2.0, 0.5, -1.0]) for i in range(200)] + [(2000, None), (2001, [1.0, None, 0.0, 0.0]), (2002, [float("nan")] * 4),
                                                                     (2003, [float("inf")] * 4), (None, [9.0] * 4), (2004, [1.0]), (2005, [2.0]), (2006, [0.0] * 4)]
    df = spark.createDataFrame([(v, i, 0) for i, v in rows], "embedding array<float>, vec_id long, score int").repartition(3)
    queries = {*range(0, 400, 9), 1000, 1050, 2002, 2004, 2006}
    got = sorted(map(tuple, nearest_vectors(df, df.where(df.vec_id.isin(*queries))).collect()))
    assert got == plain([(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows], queries)
    assert nearest_vectors(df.limit(0), df).count() == 0 and nearest_vectors(df, df.limit(0)).count() == 0


def test_embeddings(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, nearest_embeddings(spark, small_dir).collect())) == plain(rows, {i for i, _ in rows if i % 50 == 0})
