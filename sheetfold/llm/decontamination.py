"""Find passages of benchmark items inside documents by winnowed word fingerprints.

A window is a run of ``window`` neighbouring words of an item (the whole item if it has
fewer). Of the word k-grams in each window, only the one with the least hash is kept as a
fingerprint. Equal windows keep the same k-gram, so every window that a document shares with
an item shows up as a pair of equal fingerprints; each such pair is then extended word by
word to the whole shared run, which settles the match exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm.textbatch import ALNUM, grams, slices, words
from sheetfold.session import Scratch
from sheetfold.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}  # A-Z to a-z


def gram_size(span: int) -> int:
    """Words in a fingerprint where spans of ``span`` words must be found."""
    return (span + 1) // 2


def winnow(hashes: np.ndarray, first: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the least k-grams of all ``span``-word windows inside texts."""
    k = gram_size(span)
    grammed, steps = grams(hashes, k), span - k + 1
    windows = len(hashes) - span + 1
    if windows <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    least = grammed[:windows].copy()
    for i in range(1, steps):
        np.minimum(least, grammed[i:windows + i], out=least)
    text_end = np.repeat(first[1:], np.diff(first))[:windows]
    inside = np.arange(windows) + span <= text_end
    kept = np.zeros(len(grammed), bool)
    for i in range(steps):
        kept[i:windows + i] |= inside & (grammed[i:windows + i] == least)
    at = np.flatnonzero(kept)
    return at, grammed[at]


def fingerprints(texts: DataFrame, key: str, text: str, spans: list[int], whole: bool = False) -> DataFrame:
    """Rows (key, span, gram, at): the fingerprints of each text for every length in ``spans``.

    With ``whole``, texts are benchmark items: each gives fingerprints only for its own
    length, or for the largest of ``spans`` if it is that long.
    """
    largest = max(spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in slices(batch.column(1)):
                hashes, first = words(data, offsets, ALNUM)
                counts = np.diff(first)
                for span in spans:
                    at, gram = winnow(hashes, first, span)
                    owner = np.searchsorted(first, at, "right") - 1
                    if whole:
                        own = np.minimum(counts, largest)[owner] == span
                        at, gram, owner = at[own], gram[own], owner[own]
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(row + owner)), pa.array(np.full(len(at), span, np.int32)),
                        pa.array(gram.view(np.int64)), pa.array(at - first[owner])], ["key", "span", "gram", "at"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).mapInArrow(run, f"key {kind}, span int, gram long, at long")


def extend(document: list[str], item: list[str], at: int, item_at: int) -> tuple[int, int]:
    """The run of document words around ``at`` that equals the item's words around ``item_at``."""
    if at >= len(document) or item_at >= len(item) or document[at] != item[item_at]:
        return at, at
    start, end, shift = at, at + 1, item_at - at
    while start and start + shift and document[start - 1] == item[start + shift - 1]:
        start -= 1
    while end < len(document) and end + shift < len(item) and document[end] == item[end + shift]:
        end += 1
    return start, end


def contaminated_words(document: list[str], found: list[dict], window: int) -> tuple[int, list[str]]:
    """Number of document words in shared windows, and the ids of the items they come from."""
    hit, items = bytearray(len(document)), set()
    for entry in found:
        item, done = WORD.findall((entry["item"] or "").translate(SMALL)), {}
        for at, item_at in sorted((p["at"], p["item_at"]) for p in entry["places"]):
            if at < done.get(item_at - at, 0):
                continue  # inside a run that is extended already
            start, end = extend(document, item, at, item_at)
            done[item_at - at] = end
            if end - start >= min(window, len(item)) > 0:
                hit[start:end] = b"\x01" * (end - start)
                items.add(str(entry["item_id"]))
    return sum(hit), sorted(items)


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """For each document: its words, the words inside benchmark windows, and the items met.

    Needs ``doc_id, text`` and ``item_id, text``; other columns are left out of the result.
    Words are runs of ASCII letters, digits and non-ASCII characters, ASCII capitals taken as
    small. Null and empty texts have no words and match nothing; repeated documents each get
    their row; an empty benchmark marks nothing. A document is contaminated if a twentieth
    of its words or more lie in windows.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "decontamination")
    items = benchmark.select("item_id", F.col("text").alias("item")).distinct()
    marks = scratch.store(fingerprints(items, "item_id", "item", list(range(1, window + 1)), whole=True)
                          .select("span", "gram", F.col("key").alias("item_id"), F.col("at").alias("item_at")), "items")
    spans = sorted(r.span for r in marks.select("span").distinct().collect()) or [window]  # at most ``window`` numbers
    places = (fingerprints(documents, "doc_id", "text", spans).join(marks, ["span", "gram"])
              .groupBy("key", "item_id").agg(F.collect_set(F.struct("at", "item_at")).alias("places")))
    found = scratch.store(places.join(items, places["item_id"].eqNullSafe(items["item_id"]))
                          .groupBy("key").agg(F.collect_list(F.struct(items["item_id"], "item", "places")).alias("found")),
                          "places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.concatenate([np.diff(words(data, offsets, ALNUM)[1]) for *_, data, offsets in
                                     slices(batch.column(1))] or [np.empty(0, np.int64)])
            hits, names = np.zeros(len(counts), np.int64), [[]] * len(counts)
            for row in np.flatnonzero(batch.column(2).is_valid()):
                row = int(row)
                document = WORD.findall((batch.column(1)[row].as_py() or "").translate(SMALL))
                hits[row], names[row] = contaminated_words(document, batch.column(2)[row].as_py(), window)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(hits), pa.array(names, pa.list_(pa.string()))],
                ["doc_id", "n_words", "n_hit", "items"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text").join(found, documents["doc_id"].eqNullSafe(found["key"]), "left")
            .select("doc_id", "text", "found")
            .mapInArrow(run, f"doc_id {kind}, n_words long, n_hit long, items array<string>")
            .withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words")))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document of ``documents`` checked against every item of ``benchmark``."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
