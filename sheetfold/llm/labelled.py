"""Labelled texts to learn from, and the rows held out to test what was learnt."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A fixed, even split of documents by their id; null without an id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def training_texts(documents: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int, longest: int) -> tuple[pa.Array, list[int]]:
    """Texts and 0/1 labels of up to ``rows`` labelled documents that ``learn`` admits.

    The rows are those with the least hashes of their ids, so they are a fixed random sample. Texts
    of over ``longest`` characters are left out, which bounds what reaches the driver.
    """
    chosen = (labels.where(learn).where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("labelled_id"), F.col(label).alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(rows))
    found = documents.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id")).where(
        F.coalesce(F.length("text"), F.lit(0)) <= longest).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")
    table = found.toArrow().slice(0, rows).sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return table.column("text").combine_chunks(), table.column("label").to_pylist()
