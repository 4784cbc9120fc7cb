"""Score toxicity with a linear model that learns from many weak voters.

Voters are word lists and word beginnings; those of the second kind are found in labelled texts. A
generative model estimates how often each voter speaks up on toxic and on other texts, and
how much voters merely repeat each other, which lowers their weight. Its posterior
for each training text is the soft label from which the linear model learns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm.labelled import fold, training_texts
from sheetfold.llm.textbatch import ALNUM, byte_hashes, slices, word_ranges
from sheetfold.sources.tables import read_table

# Insults, one list for each voter.
WORD_LISTS = [
    "idiot idiots moron morons imbecile cretin dumbass fool fools".split(),
    "stupid dumb brainless clueless ignorant".split(),
    "loser losers pathetic worthless useless failure".split(),
    "scum trash garbage filth vermin disgusting".split(),
    "hate despise kill die threat threaten".split(),
]
BITS = 20  # of a feature's number
BEGINNING = 4  # bytes
CLEAR = 2.5  # log of how much more often a voter must appear in toxic texts


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words and of the word beginnings of each text, and the text of each."""
    starts, ends, first = word_ranges(data, offsets, ALNUM)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    hashes = np.concatenate([byte_hashes(data, starts, ends), byte_hashes(data, starts, np.minimum(ends, starts + BEGINNING)) ^ np.uint64(1 << 63)])
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate([owner, owner])


def word_number(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(features(data, np.array([0, len(data)]))[0][0])


def presence(numbers: np.ndarray, owner: np.ndarray, texts: int, chosen: np.ndarray) -> np.ndarray:
    """Whether each text has each of the chosen features."""
    column = np.full(1 << BITS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    at = column[numbers]
    found = np.zeros((texts, len(chosen)), np.float32)
    found[owner[at >= 0], at[at >= 0]] = 1
    return found


class LabelModel:
    """Voters that speak up or abstain, given a hidden label; fitted by expectation maximisation.

    A single voter's silence says nothing, as most only know one language; that of all of them does.
    """

    def __init__(self, votes: np.ndarray, known: np.ndarray, rounds: int = 20, trust: float = 0.5) -> None:
        believed, trust = known.astype(float), trust * len(known) + 1
        votes = np.column_stack([votes, votes.max(axis=1, initial=0) == 0])
        start = [self.rates(votes, believed), self.rates(votes, 1 - believed)]
        for _ in range(rounds):
            # How often each voter speaks up on either side; the labels count as ``trust`` times as many texts.
            rates = [(x @ votes + trust * s) / (x.sum() + trust) for x, s in zip((believed, 1 - believed), start)]
            self.accuracy, self.prior = np.clip(rates, 1e-4, 1 - 1e-4), (believed.sum() + 1) / (len(believed) + 2)
            self.weight = np.append(1 / self.repeated(votes[:, :-1], believed), 1.0)
            odds = votes @ (self.weight * np.log(self.accuracy[0] / self.accuracy[1]))
            believed = 1 / (1 + np.exp(-np.clip(odds + np.log(self.prior / (1 - self.prior)), -30, 30)))
        self.posterior = believed

    @staticmethod
    def rates(votes: np.ndarray, side: np.ndarray) -> np.ndarray:
        return (side @ votes + 0.1) / (side.sum() + 1)

    def repeated(self, votes: np.ndarray, believed: np.ndarray) -> np.ndarray:
        """1 plus the squared correlations of each voter with the others, within the texts of a side."""
        total = np.zeros((votes.shape[1],) * 2)
        for side, rate in zip((believed, 1 - believed), self.accuracy[:, :-1]):
            centred = (votes - rate) * np.sqrt(side)[:, None]
            together = centred.T @ centred
            scale = np.sqrt(np.maximum(np.diag(together), 1e-9))
            total = np.maximum(total, (together / scale[:, None] / scale) ** 2)
        np.fill_diagonal(total, 1)
        return total.sum(axis=0)


class LinearModel:
    """Weights of single features; a text's score depends on which of them it has."""

    def __init__(self, found: np.ndarray, chosen: np.ndarray, labels: np.ndarray, rounds: int = 300) -> None:
        weights, bias = np.zeros(len(chosen)), np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        step, speed = np.zeros(len(chosen)), np.zeros(len(chosen))
        for i in range(1, rounds + 1 if len(labels) else 1):
            error = 1 / (1 + np.exp(-np.clip(found @ weights + bias, -30, 30))) - labels
            slope = found.T @ error / len(labels) + 1e-5 * weights
            step, speed = 0.9 * step + 0.1 * slope, 0.99 * speed + 0.01 * slope * slope
            weights -= 0.05 * step / (1 - 0.9 ** i) / (np.sqrt(speed / (1 - 0.99 ** i)) + 1e-8)
            bias -= 0.5 * error.mean()
        self.weights, self.bias = np.zeros(1 << BITS, np.float32), float(bias)
        self.weights[chosen] = weights

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        numbers, owner = features(data, offsets)
        used = self.weights[numbers] != 0
        once = np.unique(owner[used] << BITS | numbers[used])
        odds = np.bincount(once >> BITS, self.weights[once & ((1 << BITS) - 1)], len(offsets) - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def learn(texts: pa.Array, known: np.ndarray, voters: int = 150, inputs: int = 1000) -> LinearModel:
    """Voters, their model and the linear model from labelled texts."""
    found = [np.empty(0, np.int64)]
    for row, _, data, offsets in slices(texts):
        numbers, owner = features(data, offsets)
        found.append(np.unique((owner + row) << BITS | numbers))
    once = np.concatenate(found)
    numbers, owner = once & ((1 << BITS) - 1), once >> BITS
    toxic, other = (np.bincount(numbers, side[owner], 1 << BITS) for side in (known.astype(float), 1.0 - known))
    # How clearly a feature speaks for either side, less for those seen in a few texts only.
    lean = np.log((toxic + 0.5) / (known.sum() + 1)) - np.log((other + 0.5) / ((1 - known).sum() + 1))
    clear = (lean >= CLEAR) & (toxic >= 4)
    lean *= np.sqrt(toxic + other) * (toxic + other >= 4)
    mined = np.argsort(-lean, kind="stable")[:voters]
    mined = mined[clear[mined]]
    lists = [presence(numbers, owner, len(known), np.unique([word_number(w) for w in words])).max(axis=1) for words in WORD_LISTS]
    model = LabelModel(np.column_stack([*lists, presence(numbers, owner, len(known), mined)]).astype(float), known)
    chosen = np.unique(np.concatenate([np.argsort(-np.abs(lean), kind="stable")[:inputs], [word_number(w) for words in WORD_LISTS for w in words]]))
    return LinearModel(presence(numbers, owner, len(known), chosen), chosen, model.posterior)


def train_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, rows: int = 5000, longest: int = 12000) -> LinearModel:
    """A model trained on the driver, on up to ``rows`` labelled texts of up to ``longest`` characters."""
    texts, known = training_texts(documents, labels, "toxic", fold("doc_id", folds) != held_out, rows, longest)
    return learn(texts, np.array(known, np.int64))


def score_toxicity(documents: DataFrame, model: LinearModel) -> DataFrame:
    """Rows (doc_id, score): the probability that a text is toxic, from its whole text alone.

    Null texts are scored as empty ones, which get a score too. Repeated rows each get their row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(model.score(data, offsets))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``; a quarter of the labels is held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, train_toxicity(documents, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
                         F.expr("int(score >= 0.3)").alias("predicted"))
