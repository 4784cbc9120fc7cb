"""Find lines that repeat an earlier line, exactly or with one word changed, added or missing.

Two lines are one edit apart if and only if they are equal without one word: at the same place
in both for a changed word, in the longer line alone for an added one. So each line gives one
hashed key per word left out, and one for the whole line; equal keys meet, and
the words of the two lines then prove the distance. Only lines that share a half
with another line need their keys: one edit leaves the first or the second half as it is.
All of this is built-in functions; groups of equal lines or keys are only aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfold.session import Scratch
from sheetfold.sources.tables import read_table

LINE = ["h1", "h2"]  # 128 bits that stand for the text of a line
PLACE = ["doc_id", "line_no", "text_key"]


def split_lines(documents: DataFrame) -> DataFrame:
    """All lines that aren't blank, trimmed, with their place and key."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return (lines.withColumn("line", F.expr(r"trim(BOTH ' \t\r' FROM line)")).where("line <> ''")
            .withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(1), "line"), "place": F.struct(*PLACE)}))


def half_keys(lines: DataFrame) -> DataFrame:
    """Adds k0 to k3: the halves that a line shares with any line one edit away."""
    lines = lines.withColumn("words", F.split("line", " ")).withColumn("n", F.size("words"))
    keys = {}
    for i, shorter in enumerate(("n", "(n - 1)")):  # the length of the shorter line of a pair
        keys[f"k{2 * i}"] = F.expr(f"xxhash64('first', slice(words, 1, {shorter} div 2))")
        keys[f"k{2 * i + 1}"] = F.expr(f"xxhash64('last', slice(words, n - ({shorter} - {shorter} div 2) + 1, {shorter} - {shorter} div 2))")
    return lines.withColumns(keys)


def shortened_keys(lines: DataFrame) -> DataFrame:
    """Rows (place, left_out, key): each line without its left_out-th word; whole, with -1."""
    words = lines.select("place", F.posexplode("words").alias("at", "word"))
    words = words.withColumns({"here": F.xxhash64("word", "at"), "moved": F.xxhash64("word", F.col("at") - 1)})
    line = Window.partitionBy("place")
    so_far = line.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    keys = words.select("place", "at", F.bit_xor("here").over(line).alias("whole"), F.expr("bit_xor(here)").over(so_far).alias("before"), "here",
                        F.expr("bit_xor(moved)").over(line).alias("all_moved"), F.expr("bit_xor(moved)").over(so_far).alias("moved"))
    short = F.struct(F.col("at").alias("left_out"), F.expr("before ^ here ^ all_moved ^ moved").alias("key"))
    whole = F.struct(F.lit(-1).alias("left_out"), F.col("whole").alias("key"))
    return keys.select("place", F.inline(F.when(F.col("at") == 0, F.array(short, whole)).otherwise(F.array(short))))


def near_copies(lines: DataFrame) -> DataFrame:
    """Rows (place, near): lines (place, words) and the earliest line that is one edit away, if earlier."""
    key, same = Window.partitionBy("key"), Window.partitionBy("key", "left_out")
    met = shortened_keys(lines).select(
        "place", "left_out", F.min("place").over(same).alias("changed"), F.min(F.expr("if(left_out < 0, place, null)")).over(key).alias("whole"),
        F.min(F.expr("if(left_out < 0, null, place)")).over(key).alias("short"))
    earliest = F.when(F.col("left_out") < 0, F.col("short")).otherwise(F.least("changed", "whole"))
    pairs = met.select("place", "left_out", earliest.alias("near")).where("near < place")
    a, b = lines.select("place", F.col("words").alias("a")), lines.select(F.col("place").alias("near"), F.col("words").alias("b"))
    without = "concat(slice({0}, 1, {1}), slice({0}, {1} + 2, size({0})))"
    differs = "element_at(filter(transform(sequence(0, size({0}) - 1), i -> if(i < size({1}) AND {0}[i] = {1}[i], -1, i)), i -> i >= 0), 1)"
    return (pairs.join(a, "place").join(b, "near").where(F.expr(
        f"CASE size(a) - size(b) WHEN 0 THEN {without.format('a', 'left_out')} = {without.format('b', 'left_out')} "
        f"WHEN 1 THEN {without.format('a', 'left_out')} = b WHEN -1 THEN a = {without.format('b', differs.format('b', 'a'))} ELSE false END"))
        .groupBy("place").agg(F.min("near").alias("near")))


def repeated_lines(documents: DataFrame, min_words: int = 8) -> DataFrame:
    """One row for each line that repeats an earlier one: its place, and that of the line to keep.

    Needs ``doc_id, text``. Lines are earlier by doc_id (null first), then by number in their text.
    Blank lines and null texts have no lines; white space at the ends doesn't count. Lines
    with fewer than ``min_words`` words repeat only equal ones. Repeated rows of a document count once.
    Returns doc_id, text_key (xxhash64 of the text, for repeated ids), line_no from 0, kept_doc_id, kept_line_no.
    """
    scratch = Scratch(documents.sparkSession, "line_dedup")
    lines = split_lines(documents)
    distinct = scratch.store(half_keys(lines).groupBy(*LINE).agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.max("n").alias("n"), *[F.max(f"k{i}").alias(f"k{i}") for i in range(4)]), "distinct")
    halves = distinct.where(F.col("n") >= min_words).select("first", "h1", F.explode(F.array_distinct(F.array("k0", "k1", "k2", "k3"))).alias("half"))
    shared = halves.groupBy("half").agg(F.min("h1").alias("low"), F.max("h1").alias("high")).where("low <> high").select("half")
    wanted = scratch.store(halves.join(shared, "half").groupBy("first.doc_id", "first.text_key")
                           .agg(F.collect_set("first.line_no").alias("wanted")), "wanted")
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).alias("t")
    # The wanted lines grow with the corpus, so they are never broadcast.
    texts = texts.join(wanted.alias("w").hint("merge"), F.expr("t.doc_id <=> w.doc_id AND t.text_key = w.text_key")).select("t.doc_id", "t.text", "wanted").distinct()
    close = scratch.store(
        texts.select("doc_id", F.xxhash64("text").alias("text_key"), "wanted", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where("array_contains(wanted, line_no)")
        .select(F.struct(*PLACE).alias("place"), F.split(F.expr(r"trim(BOTH ' \t\r' FROM line)"), " ").alias("words")), "close")
    near = scratch.store(near_copies(close), "near")
    kept = (distinct.join(near.withColumnRenamed("place", "first"), "first", "left").where("near IS NOT NULL OR first < last")
            .select(*LINE, F.coalesce("near", "first").alias("kept")))
    return (lines.select(*LINE, "place").join(kept, LINE).where("kept < place").distinct()
            .select("place.doc_id", "place.text_key", "place.line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no")))


def without_repeated_lines(documents: DataFrame, min_words: int = 8) -> DataFrame:
    """The documents without the lines that repeat earlier ones; all other columns stay as they are."""
    gone = repeated_lines(documents, min_words).groupBy("doc_id", "text_key").agg(F.collect_set("line_no").alias("gone")).alias("g")
    kept = F.expr(r"array_join(filter(split(d.text, '\n'), (line, i) -> NOT array_contains(g.gone, i)), '\n')")
    columns = [F.when(F.col("g.gone").isNull(), F.col("d.text")).otherwise(kept).alias("text") if c == "text" else F.col(f"d.`{c}`")
               for c in documents.columns]
    return documents.alias("d").join(gone, F.expr("d.doc_id <=> g.doc_id AND xxhash64(d.text) = g.text_key"), "left").select(*columns)


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of ``documents`` that repeats an earlier one, with the line that stays."""
    return repeated_lines(read_table(spark, data_dir, "documents"))
