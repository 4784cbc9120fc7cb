"""Jobs over report cells and the delivery manifest, one per published query.

Each job takes a session and the folder holding the input tables and returns a
DataFrame; jobs that write (extraction, quarantine, sinks) write under the
session's output folder (``sheetfold.session.output_root``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.functions import clean_count, count_kind, header_year, is_year, month_number
from sheetfold.operators import hierarchy as H
from sheetfold.operators.body import with_names
from sheetfold.operators.layout import (
    detect_header_offset as _offset,
    detect_header_run as _run,
    detect_header_search as _search,
    fill_header_years as _fill_years,
    select_month_columns as _month_cols,
)
from sheetfold.operators.reshape import unpivot_periods
from sheetfold.operators.rules import QUARTER_RULE, REPORT_RULES, rule_table
from sheetfold.plans.extract import (
    FACT_ROW_COLUMNS,
    load_extraction,
    read_written_facts,
    rejected_sheets,
    require_headers,
    stream_facts,
)
from sheetfold.session import output_root
from sheetfold.sources.cells import SHEET_KEYS, entry_matches, manifest_entries, scan_workbook_cells as _scan
from sheetfold.sources.cells import sheet_streams
from sheetfold.sources.sinks import write_by_stream, write_fact_csv
from sheetfold.sources.tables import FACT_COLUMNS, FACT_TABLES, STREAMS, read_table, table_path

POS = ["workbook", "sheet", "row_idx"]


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "report_cells"), read_table(spark, data_dir, "sheet_manifest")


# Cells and headers -------------------------------------------------------------------------


def scan_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every manifest sheet, tagged with the manifest entry's stream."""
    cells, manifest = _inputs(spark, data_dir)
    return _scan(cells, manifest)


def parse_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year recognition (header rows) and loose header years for every non-null cell."""
    cells = read_table(spark, data_dir, "report_cells").filter(F.col("text").isNotNull())
    return cells.select(*POS, "col_idx", is_year("text").alias("is_year"), header_year("text").alias("header_year"))


def parse_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month number of every non-null cell holding a month abbreviation (else null)."""
    cells = read_table(spark, data_dir, "report_cells").filter(F.col("text").isNotNull())
    return cells.select(*POS, "col_idx", month_number("text").alias("month"))


def _layouts(spark, data_dir, streams):
    return load_extraction(spark, data_dir, streams, warn=False).layouts


def detect_header_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year row, month row and first data column of monthly hierarchy and office sheets."""
    return _offset(_layouts(spark, data_dir, ("pr", "asylum")))


def detect_header_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year row and following month row of level sheets."""
    return _search(_layouts(spark, data_dir, ("study",)))


def detect_header_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header row and adjacent year run of annual sheets."""
    return _run(_layouts(spark, data_dir, ("imp", "tfw")))


def fill_header_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year of every column of monthly sheets, carried right across merged cells."""
    ex = load_extraction(spark, data_dir, ("hc", "pr", "asylum", "study"), warn=False)
    widths = ex.cells.groupBy("workbook", "sheet").agg(F.max("col_idx").alias("max_col"))
    return _fill_years(ex.layouts, widths).select("workbook", "sheet", "col_idx", "year")


def select_month_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly columns of monthly sheets with year, month and YYYY-MM."""
    return _month_cols(_layouts(spark, data_dir, ("hc", "pr", "asylum", "study"))).select(
        "workbook", "sheet", "col_idx", "year", "month", "year_month")


def infer_sheet_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout of every manifest sheet with cells, by its stream's header rule."""
    ex = load_extraction(spark, data_dir, warn=False)
    return ex.layouts.select(*SHEET_KEYS, "year_row", "month_row", "first_data_col", "depth",
                             F.col("n_periods").alias("periods"), "first_year", "last_year")


def reject_bad_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets that cannot be extracted, with the reason; written to a quarantine table."""
    ex = load_extraction(spark, data_dir, warn=False)
    path = f"{output_root(spark)}/quarantine"
    rejected_sheets(ex.layouts).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Body stages -------------------------------------------------------------------------------


def _stage(spark, data_dir, streams, stages):
    """Body rows of ``streams`` after ``stages``, with workbook and sheet names."""
    ex = load_extraction(spark, data_dir, streams, warn=False)
    return with_names(stages(ex.body), ex.layouts)


def _trimmed(body):
    return H.trim_footer(H.backfill_office(body))


def _kept(body):
    return H.drop_stray_rows(_trimmed(body))


def _filled(body):
    return H.backfill_labels(H.normalize_levels(_kept(body)))


def _flagged(body):
    return H.flag_subtotals(H.candidate_level(_filled(body)))


def _finished(body):
    return H.finish_labels(_flagged(body))


def slice_report_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows below each sheet's header with raw labels and the data-cell map."""
    ex = load_extraction(spark, data_dir, warn=False)
    return with_names(ex.slice(F.col("text")), ex.layouts).select(
        *SHEET_KEYS, "row_idx", "depth", *[f"label_{k}" for k in range(4)], "cells")


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned count of every data cell of every report body."""
    ex = load_extraction(spark, data_dir, warn=False)
    body = with_names(ex.slice(clean_count("text")), ex.layouts)
    return body.select(*POS, F.explode("cells").alias("col_idx", "value"))


def backfill_and_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office labels of office sheets, blank ones filled from the subtotal row below."""
    rows = _stage(spark, data_dir, ("asylum",), H.backfill_office)
    return rows.select(*POS, F.col("key_label").alias("claim_office_type"))


def trim_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body rows kept after cutting each sheet below its last Total row."""
    return _stage(spark, data_dir, STREAMS, _trimmed).select(*POS)


def drop_stray_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body rows surviving the empty-label and repeated-header filters."""
    return _stage(spark, data_dir, STREAMS, _kept).select(*POS)


def strip_total_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province labels with their ' Total' suffix removed, on every body row."""
    rows = _stage(spark, data_dir, ("pr", "imp", "tfw", "study", "asylum"), H.backfill_office)
    province = F.when(H.rule("total_suffix_level") == 1, H.clean_label(1)).otherwise(H.clean_label(0))
    return rows.select(*POS, province.alias("province_territory"))


def backfill_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level labels filled from the nearest labelled row below."""
    rows = _stage(spark, data_dir, ("pr", "imp", "tfw", "study"), _filled)
    return rows.select(*POS, F.col("f0").alias("province_territory"))


def backfill_within_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Middle-level labels filled from below among rows with the same parents."""
    rows = _stage(spark, data_dir, ("pr", "imp", "tfw"), _filled)
    return rows.select(*POS, F.col("f1").alias("category_1"), F.col("f2").alias("category_2"),
                       F.col("f3").alias("category_3"))


def subtotal_candidate_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level each row could subtotal: its deepest filled label unless that is the leaf."""
    rows = _stage(spark, data_dir, ("pr", "imp", "tfw", "study"), lambda b: H.candidate_level(_filled(b)))
    return rows.select(*POS, "candidate")


def flag_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotal flags confirmed by a deeper child in the unbroken run above."""
    rows = _stage(spark, data_dir, ("pr", "imp", "tfw", "study"), _flagged)
    return rows.select(*POS, F.col("subtotal").alias("total_flag"))


def flag_blank_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office rows flagged as subtotals: office present, province blank, not 'other offices'."""
    rows = _stage(spark, data_dir, ("asylum",), _kept)
    return rows.select(*POS, H.blank_child_flag().alias("total_flag"))


def flag_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sheet's grand total row (its last 'total' row)."""
    rows = _stage(spark, data_dir, ("pr", "imp", "tfw", "asylum", "study"), _trimmed)
    return rows.filter(F.col("grand_total")).select(*POS)


def strip_detail_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """pr category_1 without its '- Total' suffix on detail rows."""
    rows = _stage(spark, data_dir, ("pr",), _finished)
    c1 = F.when(~F.col("total_flag"), H.strip_dash_total(F.col("f1"))).otherwise(F.col("f1"))
    return rows.select(*POS, c1.alias("category_1"))


def disambiguate_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child labels equal to their parent renamed with ' (subcategory)'."""
    rows = _stage(spark, data_dir, ("pr", "imp", "tfw"), _finished)
    return rows.select(*POS, F.col("fact_3").alias("category_2"), F.col("fact_4").alias("category_3"))


def override_anomaly_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The level report's not-stated province total row, as a detail row."""
    body = _stage(spark, data_dir, ("study",), lambda b: b)
    return body.filter(H.is_kept_label()).select(
        *POS, H.rule("kept_label").alias("province_territory"), H.rule("kept_child").alias("study_level"), F.lit(False).alias("total_flag"))


def unpivot_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly report rows reshaped to one row per month column."""
    ex = load_extraction(spark, data_dir, ("hc", "pr", "asylum", "study"), warn=False)
    out = unpivot_periods(_kept(ex.body), ex.layouts.filter("reason IS NULL"))
    return out.select(*POS, "year_month", "year", "month", "value")


def unpivot_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual report rows reshaped to one row per year of the sheet's run."""
    ex = load_extraction(spark, data_dir, ("imp", "tfw"), warn=False)
    out = unpivot_periods(_trimmed(ex.body), ex.layouts.filter("reason IS NULL"))
    return out.select(*POS, "year", "value")


# Extraction jobs ----------------------------------------------------------------------------


def facts_path(spark: SparkSession, name: str) -> str:
    """Folder of the facts an extraction writes (one folder per name, so jobs over different
    streams never replace each other's output)."""
    return f"{output_root(spark)}/facts/{name}"


def run_extraction(spark: SparkSession, data_dir: str, streams=STREAMS, keep_footer: bool = False):
    """Extract the sheets of ``streams``, write their facts and return (extraction plan, written facts).

    Besides the fact rows with their places, each stream gets its own fact table in published
    column order, ``<stream>_facts.parquet`` under ``fact_tables``: a folder that the rollup
    and graph jobs take as their input.
    """
    ex = load_extraction(spark, data_dir, streams, keep_footer=keep_footer)
    name = "_".join(streams) + "_with_footers" * keep_footer
    if len(streams) == 1:
        ex.facts.drop("stream").write.mode("overwrite").parquet(f"{facts_path(spark, name)}/stream={streams[0]}")
    else:
        write_by_stream(ex.facts, facts_path(spark, name))
    rejected_sheets(ex.layouts).write.mode("overwrite").parquet(f"{output_root(spark)}/quarantine_{name}")
    facts = read_written_facts(spark, facts_path(spark, name), ex.facts.schema, streams)
    if not keep_footer:
        for s in streams:
            stream_facts(facts, s, keep_position=False).write.mode("overwrite").parquet(
                table_path(f"{output_root(spark)}/fact_tables", FACT_TABLES[s]))
    return ex, facts


def _stream_output(facts: DataFrame, stream: str, with_stream: bool = False) -> DataFrame:
    cols = ["workbook", "sheet", "row_idx"] + (["stream"] if with_stream else []) + FACT_COLUMNS[stream]
    return facts.filter(F.col("stream") == stream).select(*cols)


def extract_monthly_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hierarchical report sheets (pr) to long facts with labels and subtotal flags."""
    _, facts = run_extraction(spark, data_dir, ("pr",))
    return _stream_output(facts, "pr")


def extract_annual_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual hierarchical report sheets (imp, tfw) to long facts; tfw has no category_3."""
    _, facts = run_extraction(spark, data_dir, ("imp", "tfw"))
    return facts.filter(F.col("stream").isin("imp", "tfw")).select(
        "workbook", "sheet", "row_idx", "stream", *FACT_COLUMNS["imp"])


def extract_annual_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual report sheets (imp, tfw) to long facts, with everything below the last Total row kept."""
    _, facts = run_extraction(spark, data_dir, ("imp", "tfw"), keep_footer=True)
    return facts.select("workbook", "sheet", "row_idx", "stream", *FACT_COLUMNS["imp"])


def extract_flat_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat monthly report sheets (hc) to counts by country and month."""
    _, facts = run_extraction(spark, data_dir, ("hc",))
    return _stream_output(facts, "hc")


def extract_office_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office-by-province report sheets (asylum) to long facts with subtotal flags."""
    _, facts = run_extraction(spark, data_dir, ("asylum",))
    return _stream_output(facts, "asylum")


def extract_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province-by-study-level report sheets (study) to long facts with subtotal flags."""
    _, facts = run_extraction(spark, data_dir, ("study",))
    return _stream_output(facts, "study")


def extract_by_rules(spark: SparkSession, data_dir: str, rules: DataFrame, on_bad_header: str = "list") -> DataFrame:
    """Counts of every delivered sheet under each layout that ``rules`` (see ``operators.rules``) holds for its stream.

    Rejected sheets are written to ``rejected_layouts`` with the reason; ``on_bad_header="raise"`` fails on
    one without a usable header instead. Labels come outermost first, whatever they are called.
    """
    ex = load_extraction(spark, data_dir, tuple(r.stream for r in rules.select("stream").distinct().collect()), rules=rules)  # a handful of layouts
    if on_bad_header == "raise":
        require_headers(ex.layouts)
    ex.layouts.filter("reason IS NOT NULL").select("workbook", "sheet", "layout", "reason").write.mode("overwrite").parquet(f"{output_root(spark)}/rejected_layouts")
    return ex.expanded.select("workbook", "sheet", "layout", "row_idx", "col_idx", *[F.col(c).alias(f"label_{k}") for k, c in enumerate(H.FACT_LABELS, start=1)],
                              F.coalesce("total_flag", F.lit(False)).alias("total_flag"), "year", "quarter", "month", "value")


def extract_with_layout_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sheets by the layouts of their streams, and flat sheets also by their quarter totals, from a written table of rules."""
    path = f"{output_root(spark)}/layout_rules"
    rule_table(spark, (*REPORT_RULES, QUARTER_RULE)).write.mode("overwrite").parquet(path)
    return extract_by_rules(spark, data_dir, spark.read.parquet(path))


def sheet_fact_counts(facts: DataFrame) -> DataFrame:
    """Number of fact rows of each sheet that has any."""
    return facts.groupBy(*SHEET_KEYS).agg(F.count("*").alias("n"))


def extraction_audit(ex, counts: DataFrame) -> DataFrame:
    """One row per distinct manifest entry: 'missing', 'rejected' or 'ok' and facts written.

    ``counts`` holds the fact rows of each sheet (see ``sheet_fact_counts``).
    """
    matches = entry_matches(ex.cells, ex.manifest, ex.sheet_names)
    rej = rejected_sheets(ex.layouts).select(
        "workbook", F.col("sheet").alias("matched_sheet"), "stream", F.lit(True).alias("is_rejected"))
    counts = counts.select("workbook", F.col("sheet").alias("matched_sheet"), "stream", "n")
    j = matches.join(rej, ["workbook", "matched_sheet", "stream"], "left").join(
        counts, ["workbook", "matched_sheet", "stream"], "left")
    agg = j.groupBy("workbook", "sheet", "stream").agg(
        F.count("matched_sheet").alias("n_sheets"),
        F.max(F.coalesce(F.col("is_rejected"), F.lit(False))).alias("rejected"),
        F.sum(F.coalesce(F.col("n"), F.lit(0))).alias("n"),
    )
    status = F.when(F.col("n_sheets") == 0, F.lit("missing")).when(F.col("rejected"), F.lit("rejected")).otherwise(
        F.lit("ok"))
    return agg.select("workbook", "sheet", "stream", status.alias("status"),
                      F.when(status == "ok", F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("fact_rows"))


def extract_all_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every manifest sheet by its stream's layout, write six fact tables and
    an audit of every manifest entry (missing, rejected or ok)."""
    ex, facts = run_extraction(spark, data_dir, STREAMS)
    for s in STREAMS:
        write_fact_csv(stream_facts(facts, s, keep_position=False), f"{output_root(spark)}/csv/{s}")
    audit = extraction_audit(ex, sheet_fact_counts(facts))
    path = f"{output_root(spark)}/extraction_audit"
    audit.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def extraction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extracted sheet: period range and count, report rows and fact rows."""
    ex = load_extraction(spark, data_dir, warn=False)
    counts = ex.rows.groupBy("sheet_id").agg(F.count("*").alias("n"))
    named = F.array_distinct(F.transform("periods", lambda p: F.coalesce(p["year_month"], p["year"].cast("string"))))
    n = F.coalesce("n", F.lit(0))
    return ex.layouts.filter("reason IS NULL").withColumn("named", named).join(counts, "sheet_id", "left").select(
        *SHEET_KEYS, F.when(n > 0, F.array_min("named")).alias("first_period"), F.when(n > 0, F.array_max("named")).alias("last_period"),
        F.when(n > 0, F.size("named")).otherwise(0).alias("periods"), n.alias("report_rows"), (n * F.size("periods")).alias("fact_rows"))


def suppression_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet: data cells that are suppressed, blank, numeric or junk.

    Only cells with text are looked at; all other places of the grid of rows and period columns are blank.
    """
    ex = load_extraction(spark, data_dir, warn=False)
    kind, kinds = count_kind(F.col("text")), ("suppressed", "numeric", "junk")
    cells = _kept(ex.slice(kind, F.col("cell") != "blank")).select("sheet_id", F.posexplode_outer("cells").alias("pos", "col_idx", "kind"))
    counts = cells.groupBy("sheet_id").agg(F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n"), *[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    sheets = ex.layouts.filter("header_row IS NOT NULL").select(*SHEET_KEYS, "sheet_id", "n_periods").join(counts, "sheet_id", "left").fillna(0)
    blank = F.col("n") * F.col("n_periods") - F.col("suppressed") - F.col("numeric") - F.col("junk")
    return sheets.select(*SHEET_KEYS, "suppressed", blank.alias("blank"), "numeric", "junk")


def sheet_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct manifest entry: copies, first arrival, lateness and whether cells exist."""
    cells, manifest = _inputs(spark, data_dir)
    base = manifest.groupBy("workbook", "sheet", "stream").agg(
        F.count("*").cast("bigint").alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.min("release_month").alias("release_month"),
    )
    start = F.to_timestamp(F.concat(F.col("release_month"), F.lit("-01")), "yyyy-MM-dd")
    micros = F.unix_micros(F.col("first_received_at").cast("timestamp")) - F.unix_micros(start)
    lag = F.floor(micros / 86_400_000_000).cast("int")
    has = entry_matches(cells, manifest).groupBy("workbook", "sheet", "stream").agg(
        (F.count("matched_sheet") > 0).alias("has_cells"))
    return base.join(has, [base.workbook.eqNullSafe(has.workbook), base.sheet.eqNullSafe(has.sheet),
                           base.stream == has.stream], "left").select(
        base.workbook, base.sheet, base.stream, "copies", "first_received_at", lag.alias("lag_days"),
        F.coalesce(F.col("has_cells"), F.lit(False)).alias("has_cells"))


def sink_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each stream's extracted facts as CSV with a header in published column order."""
    _, facts = run_extraction(spark, data_dir, STREAMS)
    for s in STREAMS:
        write_fact_csv(stream_facts(facts, s, keep_position=False), f"{output_root(spark)}/csv/{s}")
    n = facts.groupBy("stream").agg(F.count("*").cast("bigint").alias("rows"))
    headers = spark.createDataFrame([(s, ",".join(FACT_COLUMNS[s])) for s in STREAMS], "stream string, header string")
    return headers.join(n, "stream", "left").select(
        "stream", "header", F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"))
