"""Turn raw documents into packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), where docs is what the stage before kept, and returns a
table. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm.decontamination import find_contamination
from sheetfold.llm.jaccard_join import similar_groups
from sheetfold.llm.line_dedup import without_repeated_lines
from sheetfold.llm.packing import pack_documents
from sheetfold.llm.quality import good_documents, train_quality
from sheetfold.session import Scratch
from sheetfold.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality network rejects."""
    return good_documents(docs, train_quality(docs, read_table(spark, data_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that repeat earlier ones, and documents that had no other lines."""
    left = without_repeated_lines(docs.withColumn("had_text", F.expr("trim(text) <> ''")))
    left = left.where("NOT coalesce(had_text, false) OR trim(text) <> ''").drop("had_text")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keeps the document with the least id."""
    copies = similar_groups(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id"))
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    found = found.where("contaminated").select(F.col("doc_id").alias("found_id"))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; what each one returns is stored before the next begins."""
    scratch, docs = Scratch(spark, "corpus"), read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, data_dir), str(i))
        if i:
            scratch.drop(str(i - 1))
    return docs
