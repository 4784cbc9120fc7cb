"""How far the word use of each source departs from that of the other sources of its language.

The pair values need, for every two sources, the counts of every term in both. A term's nonzero
counts, in the order of the sources, are a path in a frequent-pattern tree; terms with equal counts
share it. Each node then adds its pairs with the nodes above it once, times the terms that pass
through it. All that remains, terms that one or both sources lack, follows from histograms of counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfold.session import Scratch
from sheetfold.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
TASK_TERMS = 1 << 19  # counters that a task holds before it passes them on
# Small ASCII letters and all bytes of non-ASCII characters stay; capital ASCII letters become small, the rest parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences and documents of each term in a group, summed within tasks: lang, source, term, n, docs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in counts.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), pa.array(list(n), pa.binary()).cast(pa.string()),
                                                  pa.array(n.values(), pa.int64()), pa.array([docs[t] for t in n], pa.int64())],
                                                 ["lang", "source", "term", "n", "docs"])
            counts.clear()

        for batch in batches:
            for group, text in zip(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), batch.column(2)):
                n, docs = counts.setdefault(group, (Counter(), Counter()))
                words = Counter(text.as_buffer().to_pybytes().translate(WORD_BYTES).split()) if text.as_buffer() else {}
                n.update(words)
                docs.update(words.keys())
            if sum(len(n) for n, _ in counts.values()) > TASK_TERMS:
                yield from flush()
        yield from flush()

    return documents.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def pair_counts(rows: DataFrame) -> DataFrame:
    """How many terms have count n in one source and m in an earlier one: lang, source, n, other, m, terms.

    ``rows`` holds distinct paths (``lang``, ``path``: an array of source and count) with their number of ``terms``.
    Sorted paths are inserted one after another, so only the nodes of the current path are open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, path, below, found = None, [], [], Counter()

        def close(depth: int) -> None:
            """Take nodes off the open path down to ``depth``, each once with all terms that passed it."""
            while len(path) > depth:
                node, terms = path.pop(), below.pop()
                for above in path:
                    found[lang, *node, *above] += terms
                if below:
                    below[-1] += terms

        def flush() -> pa.RecordBatch:
            columns = list(zip(*((*key, terms) for key, terms in found.items()))) or [()] * 6
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                                              ["lang", "source", "n", "other", "m", "terms"])

        for batch in batches:
            for now, row, terms in zip(*(c.to_pylist() for c in batch.columns)):
                row = [(x["source"], x["n"]) for x in row]
                shared = next((i for i, (a, b) in enumerate(zip(path, row)) if a != b), min(len(path), len(row))) if now == lang else 0
                close(shared)
                lang = now
                path += row[shared:]
                below += [0] * (len(row) - shared)
                below[-1] += terms
                if len(found) > TASK_TERMS:
                    yield flush()
        close(0)
        yield flush()

    return rows.select("lang", "path", "terms").mapInArrow(run, "lang string, source string, n long, other string, m long, terms long")


def share(count: Column | str, total: str, vocabulary: str) -> Column:
    """A smoothed share of all occurrences, in parts of SCALE, plus 1."""
    count = F.col(count) if isinstance(count, str) else count
    return F.expr("1L") + F.call_function("div", (count + 2).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                                          (F.col(total) + 2 * F.col(vocabulary)).cast("decimal(38,0)"))


def distance(p: Column, q: Column) -> Column:
    """A symmetric chi-square distance of two shares, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between sources and their most typical terms: lang, source, part, item, value, rank.

    Needs ``text, lang, source``; null counts as ''. Terms are runs of letters (ASCII ones made small) and
    non-ASCII characters that occur in at least ``min_documents`` documents of the language; repeated rows count
    each. Part ``pair`` has, for each source, every other source of its language by falling distance (0 where
    no term is kept); part ``term`` has its ``top_terms`` terms that are more frequent than in the whole language.
    Ties go to the smaller item in UTF-8 order. An empty table gives no rows. All arithmetic is exact.
    """
    scratch = Scratch(documents.sparkSession, "source_divergence")
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = scratch.store(
        count_terms(texts).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("path"), F.sum("n").alias("all_n"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= min_documents).select("lang", "term", "path", "all_n"), "terms")
    counts = terms.select("lang", "term", "all_n", F.inline("path"))
    totals = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("all_n").alias("all_total"))
    groups = scratch.store(
        texts.select("lang", "source").distinct().join(totals, "lang", "left").join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("v", "all_total", "total")]), "groups")
    others = groups.select("lang", F.col("source").alias("other"), F.col("total").alias("other_total"))

    # Every term as if both sources lacked it, then what changes where one has it, then where both have it.
    p, q, p0, q0 = (share(c, t, "v") for c, t in (("n", "total"), ("m", "other_total"), (F.lit(0), "total"), (F.lit(0), "other_total")))
    neither = groups.where("v > 0").join(others, "lang").where("source <> other").select("lang", "source", "other", (F.col("v") * distance(p0, q0)).alias("value"))
    histogram = counts.groupBy("lang", "source", "n").agg(F.count("*").alias("terms"))
    one = histogram.join(groups, ["lang", "source"]).join(others, "lang").where("source <> other").select(
        "lang", "source", "other", (F.col("terms") * (distance(p, q0) - distance(p0, q0))).alias("value"))
    paths = terms.groupBy("lang", "path").agg(F.count("*").alias("terms"))
    tree = pair_counts(paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path"))
    both = tree.groupBy("lang", "source", "n", "other", "m").agg(F.sum("terms").alias("terms")).join(groups, ["lang", "source"]).join(others, ["lang", "other"]).select(
        "lang", "source", "other", (F.col("terms") * (distance(p, q) - distance(p, q0) - distance(p0, q) + distance(p0, q0))).alias("value"))
    # Distances are symmetric: each correction counts for both sources.
    changes = one.unionByName(both)
    changes = changes.unionByName(changes.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    pairs = neither.unionByName(changes).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    listed = groups.select("lang", "source").join(others.select("lang", "other"), "lang").where("source <> other")
    pairs = listed.join(pairs, ["lang", "source", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))

    typical = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), share("all_n", "all_total", "v").alias("q")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of all ``documents`` and each source's most typical terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))
