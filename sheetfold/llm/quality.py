"""Score the quality of texts with a small convolutional network over their bytes.

A text is cut into overlapping chunks that cover all of it. Each byte has a learnt vector, and
each step of four bytes also says whether it repeats one of the last few; learnt filters slide over
windows of four steps. The strongest answer of a filter within a chunk is kept, and the mean and
the maximum over all chunks make one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm.labelled import fold, training_texts
from sheetfold.llm.textbatch import slices
from sheetfold.sources.tables import read_table

CHUNK, HOP, LEAD = 512, 480, 16  # bytes in a chunk, between chunk starts, and before a chunk for repeats
STEP, WINDOW, WIDTH, FILTERS = 4, 4, 6, 24  # bytes in a step, steps in a window, numbers per byte, filters
INPUTS = STEP * WIDTH + 1


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all chunks, with 0 outside of texts, and each text's first chunk, plus the end."""
    sizes = np.diff(offsets)
    first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-(sizes - CHUNK + HOP) // HOP)))])
    owner = np.repeat(np.arange(len(sizes)), np.diff(first))
    starts = offsets[owner] + (np.arange(first[-1]) - first[owner]) * HOP - LEAD
    at = starts[:, None] + np.arange(LEAD + CHUNK)
    inside = (at >= offsets[owner][:, None]) & (at < offsets[owner + 1][:, None])
    return np.where(inside, data[np.where(inside, at, 0)] if len(data) else 0, 0).astype(np.uint8), first


def repeats(chunks: np.ndarray) -> np.ndarray:
    """For each step of a chunk, 1 if its bytes equal those 3 to 16 bytes before."""
    wide = chunks.astype(np.uint32)
    grams = wide[:, :-3] | wide[:, 1:-2] << 8 | wide[:, 2:-1] << 16 | wide[:, 3:] << 24
    now, found = grams[:, LEAD::STEP], np.zeros((len(chunks), CHUNK // STEP), bool)
    for back in range(3, LEAD + 1):
        found |= now == grams[:, LEAD - back:grams.shape[1] - back:STEP]
    return (found & (now > 0)).astype(np.float32)


def inputs_of(chunks: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    steps = vectors[chunks[:, LEAD:]].reshape(len(chunks), CHUNK // STEP, STEP * WIDTH)
    return np.concatenate([steps, repeats(chunks)[:, :, None]], axis=2)


def convolve(inputs: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """filters: (WINDOW, INPUTS, FILTERS). One product for all windows; its parts are then shifted and added."""
    parts = inputs.reshape(-1, INPUTS) @ filters.transpose(1, 0, 2).reshape(INPUTS, -1)
    parts = parts.reshape(len(inputs), -1, WINDOW, FILTERS)
    end = parts.shape[1] - WINDOW + 1
    return sum(parts[:, i:end + i, i] for i in range(WINDOW))


class ByteNetwork:
    """Weights of the network; ``score`` and ``fit`` take the bytes and offsets of texts."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.weights = {"vectors": rng.normal(0, 0.5, (256, WIDTH)), "filters": rng.normal(0, 0.15, (WINDOW, INPUTS, FILTERS)),
                        "base": np.zeros(FILTERS), "mean": rng.normal(0, 0.1, FILTERS), "most": rng.normal(0, 0.1, FILTERS), "bias": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        """The strongest answer of each filter in each chunk, at least 0."""
        return np.maximum(0, convolve(inputs_of(chunks, self.weights["vectors"]), self.weights["filters"]).max(axis=1) + self.weights["base"])

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        chunks, first = cut_chunks(data, offsets)
        pooled = np.concatenate([self.pooled(chunks[i:i + 256]) for i in range(0, len(chunks), 256)])
        mean = np.add.reduceat(pooled, first[:-1]) / np.diff(first)[:, None]
        logit = mean @ self.weights["mean"] + np.maximum.reduceat(pooled, first[:-1]) @ self.weights["most"] + self.weights["bias"]
        return 1 / (1 + np.exp(-np.clip(logit.astype(float), -40, 40)))

    def gradients(self, chunks: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(labels)
        inputs = inputs_of(chunks, w["vectors"])
        answers = convolve(inputs, w["filters"])
        best = answers.argmax(axis=1)
        pooled = np.maximum(0, np.take_along_axis(answers, best[:, None], 1)[:, 0] + w["base"])
        sizes, owner = np.diff(first), np.repeat(np.arange(n), np.diff(first))
        mean, most = np.add.reduceat(pooled, first[:-1]) / sizes[:, None], np.maximum.reduceat(pooled, first[:-1])
        error = (1 / (1 + np.exp(-np.clip(mean @ w["mean"] + most @ w["most"] + w["bias"], -40, 40))) - labels).astype(np.float32) / n
        flow = error[owner, None] * (w["mean"] / sizes[owner, None] + w["most"] * (pooled == most[owner])) * (pooled > 0)
        steps = best[:, :, None] + np.arange(WINDOW)  # chunk, filter, step of the window
        windows = inputs[np.arange(len(chunks))[:, None, None], steps]
        back = flow[:, :, None, None] * w["filters"].transpose(2, 0, 1)[None, :, :, :-1]
        at = (steps[..., None] * STEP + LEAD + np.arange(STEP)).reshape(len(chunks), -1)
        read, back = np.take_along_axis(chunks, at, 1).ravel(), back.reshape(-1, WIDTH)
        return {"vectors": np.stack([np.bincount(read, back[:, i], 256) for i in range(WIDTH)], 1), "base": flow.sum(axis=0),
                "filters": np.einsum("cf,cfsi->sif", flow, windows, optimize=True), "mean": error @ mean, "most": error @ most, "bias": error.sum(keepdims=True)}

    def fit(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, rounds: int, batch: int = 48, rate: float = 0.004) -> ByteNetwork:
        """Adam on the log loss; texts in a new random order each round."""
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.weights["bias"][:] = np.log(share / (1 - share))
        rng, step = np.random.default_rng(1), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        steps = rounds * -(-len(labels) // batch)
        for _ in range(rounds if len(set(labels.tolist())) > 1 else 0):
            order = rng.permutation(len(labels))
            for rows in np.split(order, range(batch, len(order), batch)):
                parts = [cut_chunks(data[offsets[r]:offsets[r + 1]], np.array([0, offsets[r + 1] - offsets[r]]))[0] for r in rows]
                first, step = np.concatenate([[0], np.cumsum([len(p) for p in parts])]), step + 1
                for name, g in self.gradients(np.concatenate(parts), first, labels[rows]).items():
                    one, two = moments[name]
                    one += 0.1 * (g - one)
                    two += 0.01 * (g * g - two)
                    change = rate * (1 - step / (steps + 1)) * (one / (1 - 0.9 ** step)) / (np.sqrt(two / (1 - 0.99 ** step)) + 1e-7)
                    self.weights[name] -= change.astype(np.float32)
        if len(set(labels.tolist())) < 2:  # nothing to tell apart: the share of label 1 is all that is known
            self.weights["mean"][:] = self.weights["most"][:] = 0
        return self


def train_quality(documents: DataFrame, labels: DataFrame, held_out: int = 5, rows: int = 5000, longest: int = 12000, rounds: int = 6) -> ByteNetwork:
    """A network trained on the driver, on up to ``rows`` labelled texts of up to ``longest`` characters."""
    texts, known = training_texts(documents, labels, "quality", fold("doc_id", held_out) != 0, rows, longest)
    parts = list(slices(texts, 1 << 62))
    data, offsets = parts[0][2:] if parts else (np.empty(0, np.uint8), np.zeros(1, np.int64))
    return ByteNetwork().fit(data, offsets, np.array(known, np.float32), rounds)


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Rows (doc_id, score): the probability that a text is good, from its whole text alone.

    Null texts are scored as empty ones, which get a score too. Repeated rows each get their row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(network.score(data, offsets))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")


def good_documents(documents: DataFrame, network: ByteNetwork, least: float = 0.3) -> DataFrame:
    """The rows of ``documents`` whose whole text scores at least ``least``, as they are."""
    text = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in slices(batch.column(text)):
                yield batch.slice(row, end - row).filter(pa.array(network.score(data, offsets) >= least))

    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``; a fifth of the labels is held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(documents, train_quality(documents, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         F.expr("int(score >= 0.3)").alias("predicted"))
