"""Header and layout inference for many sheets in one pass.

Only the top rows of a sheet carry its header, so inference works on the
``header_band`` (a ``row_idx`` filter Spark pushes into the Parquet scan). The band
is aggregated twice: per sheet row (year and month counts and the row's cells) and
then per sheet into an array of at most twelve row summaries. The layout rule of each
sheet (see ``rules``) then applies to that small array as higher-order expressions, so
the whole inference costs two exchanges of the band and no joins but that of the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions import header_year, is_year, month_number, ustrip, year_month
from sheetfold.functions.text import WS_CLASS
from sheetfold.operators.rules import MAX_DEPTH
from sheetfold.sources.cells import SHEET_KEYS

# Rows scanned for a header.
HEADER_SCAN_ROWS = 12

PERIOD_TYPE = "array<struct<col_idx:int,year:int,quarter:int,month:int,year_month:string>>"
CELLS_TYPE = "array<struct<col_idx:int,text:string>>"


def header_band(cells: DataFrame, rows: int = HEADER_SCAN_ROWS) -> DataFrame:
    """Cells in the top ``rows`` rows, where headers are searched."""
    return cells.filter(F.col("row_idx") < rows)


def sheet_header_rows(band: DataFrame) -> DataFrame:
    """Per sheet: its band rows in order, each with year and month cell counts, first
    year column, year cells and all cells (both sorted by column)."""
    y = is_year("text")
    # Names of workbooks begin alike; rows sort faster by a hash that tells them apart at once.
    per_row = band.groupBy(F.xxhash64("workbook", "sheet", "row_idx").alias("place"), "workbook", "sheet", "row_idx").agg(
        F.count_if(y).alias("n_years"),
        F.min(F.when(y, F.col("col_idx"))).alias("first_year_col"),
        F.count_if(month_number("text").isNotNull()).alias("n_months"),
        F.array_sort(F.collect_set(F.when(y, F.struct(F.col("col_idx"), header_year("text").alias("year"))))).alias("years"),
        F.array_sort(F.collect_set(F.struct("col_idx", "text"))).alias("cells"),
    )
    return per_row.groupBy("workbook", "sheet").agg(
        F.array_sort(F.collect_list(F.struct("row_idx", "n_years", "first_year_col", "n_months", "years", "cells")))
        .alias("rows")
    )


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def _cells(rows: Column, row_idx: Column) -> Column:
    """The cells of one row; none where the row is missing."""
    return F.coalesce(_first(F.filter(rows, lambda r: r["row_idx"] == row_idx))["cells"], F.array().cast(CELLS_TYPE))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often and deep ``use`` refers to it."""
    return _first(F.transform(F.array(value), use))


def _run_start(years: Column, rule: Column) -> Column:
    """First start column that the rule allows from which enough adjacent year cells follow."""
    return _once(F.transform(years, lambda y: y["col_idx"]), lambda cols: F.array_min(F.filter(
        F.sequence(rule["min_data_col"], rule["max_data_col"]),
        lambda s: F.forall(F.sequence(s, s + rule["min_years"] - 1), lambda c: F.array_contains(cols, c)))))


def _period(col_idx: Column, year: Column, quarter=None, month=None) -> Column:
    quarter, month = (F.lit(None).cast("int") if x is None else x for x in (quarter, month))
    text = F.when(month.isNotNull(), year_month(year, month))
    return F.struct(col_idx.alias("col_idx"), year.alias("year"), quarter.alias("quarter"), month.alias("month"), text.alias("year_month"))


def _annual_header(rows: Column, rule: Column) -> Column:
    """Struct row_idx, start (first year column) and periods of the first row with a run of years."""
    cand = F.transform(
        F.filter(rows, lambda r: (r["row_idx"] < rule["scan_rows"]) & (r["n_years"] >= rule["min_years"])),
        lambda r: F.struct(r["row_idx"].alias("row_idx"), _run_start(r["years"], rule).alias("start"), r["years"].alias("years")),
    )

    def run_end(hit: Column) -> Column:
        return _once(F.transform(hit["years"], lambda y: y["col_idx"]), lambda cols: F.array_min(F.filter(
            F.sequence(hit["start"], hit["start"] + F.size(cols)), lambda c: ~F.array_contains(cols, c))))

    def header(hit: Column) -> Column:
        run = _once(run_end(hit), lambda end: F.filter(hit["years"], lambda y: (y["col_idx"] >= hit["start"]) & (y["col_idx"] < end)))
        return F.struct(hit["row_idx"].alias("row_idx"), hit["start"].alias("start"), F.transform(run, lambda y: _period(y["col_idx"], y["year"])).alias("periods"))

    return _first(F.transform(F.slice(F.filter(cand, lambda c: c["start"].isNotNull()), 1, 1), header))


def _year_cells(rows: Column, year_row: Column, first_col: Column) -> Column:
    """Non-blank year-row cells at or right of the first data column."""
    return F.filter(_cells(rows, year_row), lambda c: (c["col_idx"] >= first_col) & c["text"].isNotNull() & (ustrip(c["text"]) != ""))


def _year_at(year_cells: Column, col: Column) -> Column:
    """Loose year of the nearest year-row cell at or left of ``col``."""
    return header_year(F.try_element_at(F.filter(year_cells, lambda y: y["col_idx"] <= col), F.lit(-1))["text"])


def quarter_number(text) -> Column:
    """1 to 4 for a trimmed 'Q1 Total' to 'Q4 Total' (any case), else null."""
    return F.regexp_extract(ustrip(text), rf"(?i)^Q([1-4]){WS_CLASS}+Total$", 1).try_cast("int")


def year_total(text) -> Column:
    """The year of a trimmed '2019 Total' (any case), else null."""
    return F.regexp_extract(ustrip(text), rf"(?i)^([0-9]{{4}}){WS_CLASS}+Total$", 1).try_cast("int")


def _total_columns(rows: Column, year_row: Column, month_row: Column, year_cells: Column, first_col: Column) -> Column:
    """Columns with printed year and quarter totals; the topmost quarter text of a column counts."""
    years = F.filter(F.transform(year_cells, lambda c: _period(c["col_idx"], year_total(c["text"]))), lambda p: p["year"].isNotNull())
    between = F.flatten(F.transform(F.filter(rows, lambda r: (r["row_idx"] > year_row) & (r["row_idx"] < month_row)), lambda r: r["cells"]))
    quarters = _dated_columns(between, year_cells, first_col, quarter_number, lambda p: _period(p["col_idx"], p["year"], quarter=p["part"]))
    return _once(F.concat(years, quarters), lambda both: _once(F.transform(both, lambda p: p["col_idx"]), lambda places: F.filter(
        both, lambda p, i: F.array_position(places, p["col_idx"]) == i + 1)))


def _dated_columns(cells: Column, year_cells: Column, first_col: Column, number, period) -> Column:
    """Columns of a header row that ``number`` reads as a part of a year, with the year carried to them; others drop out."""
    found = F.filter(F.transform(cells, lambda c: F.struct(c["col_idx"].alias("col_idx"), number(c["text"]).alias("part"))),
                     lambda m: (m["col_idx"] >= first_col) & m["part"].isNotNull())
    dated = F.transform(found, lambda m: F.struct(m["col_idx"].alias("col_idx"), _year_at(year_cells, m["col_idx"]).alias("year"), m["part"].alias("part")))
    return F.transform(F.filter(dated, lambda p: p["year"].isNotNull()), period)


def infer_layouts(band: DataFrame, sheets: DataFrame, printed_totals: bool = False) -> DataFrame:
    """One row per row of ``sheets``, which name each sheet and its layout ``rule``.

    Columns: those of ``sheets``, year_row, month_row, header_row (last header row), first_data_col,
    depth, periods (struct col_idx, year, quarter, month, year_month in column order), n_periods,
    first_year, last_year, year_cells (non-blank year-row cells of sheets without annual columns),
    year_row_seen (the year row even where no month row follows it) and reason ('no_header',
    'bad_depth', 'no_periods' or null when the sheet can be extracted). With ``printed_totals`` also total_columns:
    like periods, for the quarter and year totals printed on monthly sheets.
    """
    hdr = sheets.join(sheet_header_rows(band), ["workbook", "sheet"], "left")
    rule, annual = F.col("rule"), F.col("rule.periods") == "year"
    hdr = hdr.withColumn("rows", F.coalesce("rows", F.array().cast(hdr.schema["rows"].dataType.simpleString())))
    r = F.col("rows")
    hit = _first(F.filter(r, lambda x: (x["row_idx"] < rule["scan_rows"]) & (x["n_years"] >= rule["min_years"])))
    out = hdr.withColumn("annual", F.when(annual, _annual_header(r, rule)))
    out = out.withColumn("year_row_seen", F.when(annual, F.col("annual.row_idx")).otherwise(F.coalesce(rule["year_row"], hit["row_idx"])))
    seen = F.col("year_row_seen")
    below = _first(F.filter(r, lambda x: (x["row_idx"] > seen) & (x["row_idx"] < rule["scan_rows"]) & (x["n_months"] >= rule["min_months"])))
    out = out.withColumn("month_row", F.when(~annual & seen.isNotNull(), F.coalesce(rule["month_row"], seen + rule["month_offset"], below["row_idx"])))
    out = out.withColumn("year_row", F.when(annual | F.col("month_row").isNotNull(), seen))
    y, m, c = F.col("year_row"), F.col("month_row"), F.col("first_data_col")
    out = out.withColumn("first_data_col", F.when(y.isNotNull(), F.when(annual, F.col("annual.start")).otherwise(
        F.coalesce(rule["first_data_col"], F.greatest(hit["first_year_col"], rule["min_data_col"])))))
    out = out.withColumn("year_cells", F.when(~annual & y.isNotNull(), _year_cells(r, y, c)))
    months = _dated_columns(_cells(r, m), F.col("year_cells"), c, month_number, lambda p: _period(p["col_idx"], p["year"], month=p["part"]))
    quarters = _dated_columns(_cells(r, rule["quarter_row"]), F.col("year_cells"), c, quarter_number, lambda p: _period(p["col_idx"], p["year"], quarter=p["part"]))
    periods = (F.when(y.isNull(), F.lit(None).cast(PERIOD_TYPE)).when(annual, F.col("annual.periods"))
               .when(rule["periods"] == "quarter", quarters).otherwise(months))
    if printed_totals:
        out = out.withColumn("total_columns", F.when(F.col("year_cells").isNotNull(), _total_columns(r, y, m, F.col("year_cells"), c)))
    out = out.withColumn("periods", periods).withColumn("depth", F.when(y.isNotNull(), F.coalesce(rule["depth"], c)))
    years = F.transform("periods", lambda p: p["year"])
    return out.select(
        *sheets.columns, "year_row", "month_row", F.coalesce(m, y).alias("header_row"), "first_data_col", "depth", "periods", *["total_columns"] * printed_totals,
        F.when(F.col("periods").isNotNull(), F.size("periods")).alias("n_periods"),
        F.array_min(years).alias("first_year"), F.array_max(years).alias("last_year"), "year_cells", "year_row_seen",
        F.when(y.isNull(), F.lit("no_header"))
        .when(~F.col("depth").between(1, MAX_DEPTH), F.lit("bad_depth"))
        .when(F.size("periods") == 0, F.lit("no_periods"))
        .alias("reason"),
    )


def detect_header_offset(layouts: DataFrame) -> DataFrame:
    """Year row, month row and first data column of sheets whose month row has a fixed distance from the year row."""
    return layouts.filter("rule.month_offset IS NOT NULL").select(*SHEET_KEYS, "year_row", "month_row", "first_data_col")


def detect_header_run(layouts: DataFrame) -> DataFrame:
    """Header row, first year column and run of years of annual sheets."""
    return layouts.filter("rule.periods = 'year'").select(
        *SHEET_KEYS, F.col("year_row").alias("header_row"), F.col("first_data_col").alias("first_year_col"),
        F.transform("periods", lambda p: p["year"]).alias("years"))


def detect_header_search(layouts: DataFrame) -> DataFrame:
    """Year row and the following month row of sheets whose month row is searched (null if absent)."""
    return layouts.filter("rule.min_months IS NOT NULL").select(*SHEET_KEYS, F.col("year_row_seen").alias("year_row"), "month_row")


def fill_header_years(layouts: DataFrame, widths: DataFrame) -> DataFrame:
    """Year of every column of monthly sheets from the first data column to the last
    column, carried rightwards across merged year cells."""
    lay = layouts.filter(F.col("year_cells").isNotNull()).join(widths, ["workbook", "sheet"]).filter(
        F.col("max_col") >= F.col("first_data_col"))
    cols = F.sequence("first_data_col", "max_col")
    return lay.select(*SHEET_KEYS, F.explode(F.transform(cols, lambda c: F.struct(
        c.alias("col_idx"), _year_at(F.col("year_cells"), c).alias("year")))).alias("p")).select(
        *SHEET_KEYS, "p.col_idx", "p.year")


def select_month_columns(layouts: DataFrame) -> DataFrame:
    """Monthly columns of monthly sheets with year, month and YYYY-MM."""
    return layouts.filter("rule.periods = 'month'").select(*SHEET_KEYS, F.inline("periods"))


def stacked_layouts(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Layouts of all tables that annual sheets print one under the other: ``infer_layouts`` for tables.

    Any row is a header that has enough adjacent year cells, each one year after the cell before. Adds
    ``table_no``, which counts a sheet's headers from the top (null for a sheet without any), and
    ``end_row``, the header of the next table. Each table has a ``sheet_id`` of its own. Repeated cells count once.
    """
    years = cells.filter(is_year("text")).groupBy("workbook", "sheet", "row_idx").agg(
        F.map_from_entries(F.collect_set(F.struct("col_idx", header_year("text").alias("year")))).alias("years"))
    found = sheets.join(years.filter(F.size("years") > 1), ["workbook", "sheet"])
    rule, year = F.col("rule"), lambda c: F.try_element_at("years", c)
    starts = F.filter(F.sequence(rule["min_data_col"], rule["max_data_col"]), lambda s: F.forall(
        F.sequence(F.lit(0), rule["min_years"] - 1), lambda i: F.coalesce(year(s + i) == year(s) + i, F.lit(False))))
    found = found.withColumn("first_data_col", F.array_min(starts)).filter("first_data_col IS NOT NULL")
    first = F.col("first_data_col")
    end = F.array_min(F.filter(F.sequence(first, first + F.size("years")), lambda c: F.coalesce(year(c) != year(first) + c - first, F.lit(True))))
    found = found.withColumn("periods", F.transform(F.sequence(first, end - 1), lambda c: _period(c, year(c))).cast(PERIOD_TYPE))
    order = Window.partitionBy("sheet_id").orderBy("row_idx")
    tables = found.select("sheet_id", F.row_number().over(order).alias("table_no"), F.col("row_idx").alias("header_row"), F.lead("row_idx").over(order).alias("end_row"),
                          "first_data_col", "periods")
    out = sheets.join(tables, "sheet_id", "left").withColumn("depth", F.col("first_data_col"))
    reason = F.when(F.col("header_row").isNull(), "no_header").when(~F.col("depth").between(1, MAX_DEPTH), "bad_depth")
    return out.withColumn("reason", reason).withColumn("sheet_id", F.xxhash64("sheet_id", "table_no"))
