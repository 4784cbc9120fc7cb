"""Jobs over the six program fact tables: conforming, unions and rollups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.functions import parse_fact_value, period_month, period_year, ustrip
from sheetfold.operators import rollup as R
from sheetfold.operators.reshape import union_sources as _union
from sheetfold.session import output_root
from sheetfold.sources.sinks import write_fact_csv
from sheetfold.sources.tables import FACT_TABLES, STREAMS, read_facts, read_if_present

log = logging.getLogger(__name__)

UNION_COLUMNS = [
    "stream", "country_citizenship", "province_territory", "category_1", "category_2", "category_3",
    "claim_office_type", "study_level", "total_flag", "year_month", "year", "month", "value",
]
LABEL_COLUMNS = ["country_citizenship", "province_territory", "category_1", "category_2", "category_3",
                 "claim_office_type", "study_level"]


def scan_sources(spark: SparkSession, data_dir: str, streams=STREAMS, warn: bool = True) -> dict:
    """Fact tables by stream; absent ones are skipped with a warning, damaged or forbidden ones fail."""
    tables = {}
    for s in streams:
        found = read_if_present(read_facts, spark, data_dir, s)
        if found is not None:
            tables[s] = found
        elif warn:
            log.warning("fact source %s is absent; skipping it", FACT_TABLES[s])
    if not tables and warn:
        log.warning("no fact source could be read")
    return tables


def scan_tagged_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fact source: whether it could be read and its row count."""
    tables = scan_sources(spark, data_dir)
    if not tables:
        return spark.createDataFrame([], "stream string, present boolean, rows bigint")
    counts = _union({s: df.select(F.lit(1).alias("one")) for s, df in tables.items()}).groupBy("stream").agg(
        F.count("*").cast("bigint").alias("rows"))
    listed = spark.createDataFrame([(s, s in tables) for s in STREAMS], "stream string, present boolean")
    return listed.join(counts, "stream", "left").select(
        "stream", "present", F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six fact tables stacked by column name, tagged with their stream."""
    u = _union(scan_sources(spark, data_dir))
    for c in UNION_COLUMNS:
        if c not in u.columns:
            u = u.withColumn(c, F.lit(None).cast("string"))
    return u.select(*UNION_COLUMNS)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row projected to stream, year, value and flag."""
    return R.conform_all(scan_sources(spark, data_dir)).select("stream", "year", "value", "total_flag")


def stream_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail counts summed by stream and year across all fact tables."""
    return R.stream_year_totals(R.conform_all(scan_sources(spark, data_dir)))


def rollup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of streams, first and last year and grand total of the rollup."""
    return R.rollup_summary(stream_year_totals(spark, data_dir))


def stream_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams ranked by total detail count, largest first."""
    return R.stream_ranking(stream_year_totals(spark, data_dir))


def combined_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail totals by stream and year, ranked by (stream, year); writes the rollup
    as CSV with a header, and its summary and ranking next to it."""
    totals = stream_year_totals(spark, data_dir)
    root = output_root(spark)
    path = f"{root}/rollup"
    totals.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    write_fact_csv(written.orderBy("stream", "year").select("stream", "year", "value"), f"{root}/rollup_csv")
    R.rollup_summary(written).write.mode("overwrite").parquet(f"{root}/rollup_summary")
    R.stream_ranking(written).write.mode("overwrite").parquet(f"{root}/stream_ranking")
    return R.with_rank(written, ["stream", "year"]).select("stream", "year", "value", "rank")


def filter_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """pr fact rows that are not published subtotals."""
    return R.filter_detail_rows(read_facts(spark, data_dir, "pr"))


def scan_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """pr facts with their count text parsed; unparsable text is flagged, not guessed."""
    df = read_facts(spark, data_dir, "pr")
    v = parse_fact_value("value")
    return df.select(*[c for c in df.columns if c != "value"], v.alias("value"), v.isNull().alias("bad_value"))


def split_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct YYYY-MM periods of the monthly fact tables with integer year and month."""
    frames = [read_facts(spark, data_dir, s).select("year_month") for s in ("hc", "pr", "asylum", "study")]
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f)
    ym = u.filter(F.col("year_month").isNotNull()).distinct()
    return ym.select("year_month", period_year("year_month").alias("year"), period_month("year_month").alias("month"))


def published_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published subtotal rows of pr, imp and tfw summed by labels and year."""
    return R.published_subtotals(scan_sources(spark, data_dir, ("pr", "imp", "tfw")))


def subtotal_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published subtotals against totals recomputed from their detail rows."""
    return R.subtotal_gap_report(scan_sources(spark, data_dir, ("pr", "imp", "tfw")))


def label_cardinality_estimate(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct labels per fact table and label column (HyperLogLog++,
    relative standard deviation ``rsd``), without shuffling the labels themselves."""
    frames = []
    for s, df in scan_sources(spark, data_dir).items():
        cols = [c for c in LABEL_COLUMNS if c in df.columns]
        aggs = []
        for c in cols:
            t = ustrip(c)
            aggs += [F.approx_count_distinct(t, rsd).alias(f"e_{c}"), F.max(F.col(c).isNotNull().cast("int")).alias(f"x_{c}")]
        row = df.agg(*aggs)
        frames.append(row.select(F.inline(F.array(*[
            F.struct(F.lit(FACT_TABLES[s]).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"e_{c}").cast("double").alias("estimate"),
                     F.coalesce(F.col(f"x_{c}"), F.lit(0)).cast("int").alias("exact_floor"))
            for c in cols]))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def relabel_not_stated(spark: SparkSession, data_dir: str) -> DataFrame:
    """pr, imp and tfw rows with category_1 'Not stated' where the province is not stated."""
    tables = scan_sources(spark, data_dir, ("pr", "imp", "tfw"))
    u = _union(tables)
    if "category_3" not in u.columns:
        u = u.withColumn("category_3", F.lit(None).cast("string"))
    ns = F.coalesce(F.lower(F.col("province_territory")).contains("not stated"), F.lit(False))
    return u.select("stream", "province_territory",
                    F.when(ns, F.lit("Not stated")).otherwise(F.col("category_1")).alias("category_1"),
                    "category_2", "category_3", "total_flag", "year", "value")


def ensure_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph inputs checked (or made) long: stream, year and value text."""
    from sheetfold.operators.reshape import ensure_long_format as _long
    frames = [_long(read_facts(spark, data_dir, s)).select(
        F.lit(s).alias("stream"), F.col("year").cast("int").alias("year"), F.col("value").cast("string").alias("value"))
        for s in ("pr", "imp", "tfw", "asylum", "study")]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
