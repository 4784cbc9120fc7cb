"""Quality and toxicity on held-out labels, and on odd rows."""

import zlib

import numpy as np
import pytest

from sheetfold.llm import quality, toxicity


@pytest.mark.parametrize(("job", "label", "folds", "rest", "least"), [
    (quality.document_quality, "quality", 5, 0, 0.95), (toxicity.document_toxicity, "toxic", 4, 2, 0.95)])
def test_held_out_accuracy(spark, job, label, folds, rest, least):
    from tests.conftest import data_dir

    scored = job(spark, data_dir("sf0.1")).cache()
    assert scored.where("score IS NULL OR score < 0 OR score > 1 OR held_out IS NULL OR predicted <> int(score >= 0.3)").count() == 0
    rows = scored.join(spark.read.parquet(data_dir("sf0.1") + "/labels.parquet"), "doc_id").collect()
    for r in rows[:50]:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == rest)
    held = [r.predicted == r[label] for r in rows if r.held_out]
    assert len(held) > 300 and np.mean(held) >= least


@pytest.mark.parametrize(("train", "score"), [(quality.train_quality, quality.score_quality), (toxicity.train_toxicity, toxicity.score_toxicity)])
def test_odd_rows_and_missing_labels(spark, train, score):
    """Texts made up for the test: null, empty, repeated and very long ones."""
    rows = [(1, None), (2, ""), (3, "a b " * 9), (3, "a b " * 9), (None, "x"), (4, "word " * 60_000), (5, "é")]
    documents = spark.createDataFrame([(t, i, 0.0) for i, t in rows], "text string, doc_id long, score double")
    for labels in ([], [(i, 1, 1) for i in range(9)], [(i, i % 2, i % 2) for i in range(9)]):
        model = train(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
        got = score(documents, model).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert score(documents.limit(0), model).count() == 0


def test_network_gradients():
    """The slopes used in training against small changes of the weights."""
    rng = np.random.default_rng(3)
    data, offsets = rng.integers(97, 103, 3000).astype(np.uint8), np.array([0, 700, 700, 3000])
    network, labels = quality.ByteNetwork(), np.array([1, 0, 0], np.float32)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    chunks, first = quality.cut_chunks(data, offsets)

    def loss():
        p = network.score(data, offsets)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slope in network.gradients(chunks, first, labels).items():
        weights = network.weights[name].reshape(-1)
        for at in np.argsort(-np.abs(slope.reshape(-1)))[:3]:
            weights[at] += 1e-4
            high = loss()
            weights[at] -= 2e-4
            assert np.isclose((high - loss()) / 2e-4, slope.reshape(-1)[at], rtol=0.02, atol=1e-5), name
            weights[at] += 1e-4
