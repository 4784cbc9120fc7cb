"""Byte-level BPE encoding of texts of any length, and decoding.

Long texts are cut into overlapping chunks, which are split into words (pre-tokens) side by side.
Where the words of two neighbouring chunks begin at the same place again, the chunks are stitched
together; the pieces between these places are then encoded side by side. Shorter texts are
chunks of their own.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfold.llm.packing import WORD_PATTERN
from sheetfold.session import Scratch
from sheetfold.sources.tables import read_table

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 12


def rank_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def word_matcher():
    """Finds the words that WORD_PATTERN splits a text into."""
    import regex

    return regex.compile(WORD_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


def load_encoding(path: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})


def load_encoder(path: str):
    """A function from text to a list of token ids."""
    encoding, words = load_encoding(path), word_matcher()

    def encode(text: str) -> list[int]:
        if len(text) <= CHUNK_CHARS + OVERLAP_CHARS:
            return encoding.encode_ordinary(text)
        # The encoder's own splitter fails on very long runs of white space, so it never sees one.
        ids, at = [], 0
        for word in words.finditer(text):
            if word.end() - word.start() > OVERLAP_CHARS or word.end() - at > CHUNK_CHARS:
                ids += encoding.encode_ordinary(text[at:word.start()])
                ids += encoding._core_bpe.encode_single_piece(word.group().encode())
                at = word.end()
        return ids + encoding.encode_ordinary(text[at:])

    return encode


def _encode_column(texts: DataFrame, path: str) -> DataFrame:
    """The last column, a text, replaced with its token ids."""
    *kept, text = texts.schema.fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(path)
        for batch in batches:
            for at in range(0, len(batch), 256):  # bounds what is sent back at once
                part = batch.slice(at, 256)
                ids = pa.array([encode(t.as_py() or "") for t in part.column(len(kept))], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*part.schema.names[:-1], "ids"])

    return texts.mapInArrow(run, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "ids array<int>"]))


def cut_chunks(texts: DataFrame) -> DataFrame:
    """Chunks of each text with the start of the next one: row, doc_id, chunk, text. ``row`` numbers the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for i in range(len(batch)):
                text, row = batch.column(1)[i].as_py(), row + 1
                starts = range(0, len(text), CHUNK_CHARS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(starts)), batch.column(0).take(pa.array([i] * len(starts))), pa.array(range(len(starts)), pa.int64()),
                     pa.array([text[s:s + CHUNK_CHARS + OVERLAP_CHARS] for s in starts])], ["row", "doc_id", "chunk", "text"])

    return texts.mapInArrow(run, f"row long, doc_id {texts.schema['doc_id'].dataType.simpleString()}, chunk long, text string")


def with_word_starts(chunks: DataFrame) -> DataFrame:
    """Adds where words begin in the parts that a chunk shares with the one before (``heads``) and after (``tails``).

    Only words after white space count, as these begin there whatever lies before; both arrays count from the shared part's start.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_matcher()
        for batch in batches:
            heads, tails = [], []
            for text in batch.column("text"):
                text = text.as_py()
                starts = np.array([w.start() for w in words.finditer(text) if w.start() and text[w.start()].isspace() and not text[w.start() - 1].isspace()], np.int64)
                heads.append(starts[starts < OVERLAP_CHARS])
                tails.append(starts[starts >= CHUNK_CHARS] - CHUNK_CHARS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))], [*batch.schema.names, "heads", "tails"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chunks.schema)
    return chunks.mapInArrow(run, f"{kinds}, heads array<int>, tails array<int>")


def stitch(chunks: DataFrame) -> DataFrame:
    """Pieces of each text that can be encoded apart: row, doc_id, piece, text.

    A piece ends at the first place where the next chunk's words begin like its own. If there is
    none, the rest of the text stays in one piece.
    """
    order = Window.partitionBy("row").orderBy("chunk")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = chunks.withColumn("start", F.when(F.col("chunk") == 0, 0).otherwise(
        F.array_min(F.array_intersect("heads", F.lag("tails").over(order)))))
    found = found.withColumn("whole", F.max(F.col("start").isNull()).over(so_far))
    found = found.withColumn("start", F.when(~F.col("whole"), F.col("start"))).withColumn("piece", F.max(F.when(~F.col("whole"), F.col("chunk"))).over(so_far))
    last = F.lead("chunk").over(order).isNull()
    end = F.when(last, F.length("text")).otherwise(CHUNK_CHARS + F.coalesce(F.lead("start").over(order), F.lit(0)))
    parts = found.withColumn("end", end).select("row", "doc_id", "piece", "chunk", F.expr("substring(text, coalesce(start, 0) + 1, end - coalesce(start, 0))").alias("part"))
    return parts.groupBy("row", "doc_id", "piece").agg(F.expr("array_join(transform(array_sort(collect_list(struct(chunk, part))), x -> x.part), '')").alias("text"))


def encode_texts(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """Token ids of every text: doc_id, ids. Special tokens are not known: their names are plain text.

    Needs ``doc_id, text``; other columns are ignored. Null and empty texts have no ids, and repeated
    rows are encoded each. ``ranks`` is a rank file that all executors can read, by default
    ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names. One task holds at most one
    whole text of a group of long ones at a time, besides its Arrow batch.
    """
    path, size = rank_file(ranks), F.coalesce(F.octet_length("text"), F.lit(0))
    short = _encode_column(documents.where(size <= CHUNK_CHARS).select("doc_id", "text"), path)
    chunks = Scratch(documents.sparkSession, "byte_tokens").store(cut_chunks(documents.where(size > CHUNK_CHARS).select("doc_id", "text")), "chunks")
    pieces = stitch(with_word_starts(chunks.repartition("row", "chunk"))).repartition("row", "piece")
    encoded = _encode_column(pieces, path).groupBy("row", "doc_id").agg(
        F.expr("flatten(transform(array_sort(collect_list(struct(piece, ids))), x -> x.ids))").alias("ids"))
    return short.unionByName(encoded.select("doc_id", "ids"))


def decode_tokens(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Adds ``decoded``, the bytes that the tokens of ``ids`` stand for; null ids have none. Fails on an unknown id."""
    path = rank_file(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [encoding.decode_bytes(ids.values.to_pylist()) if ids.is_valid else None for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema), "decoded binary"]))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of all ``documents`` and of the bytes that they decode to."""
    return decode_tokens(encode_texts(read_table(spark, data_dir, "documents"))).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
