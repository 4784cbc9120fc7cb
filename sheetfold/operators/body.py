"""Report bodies: rows below the header with their label columns and packed data cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.functions import clean_count, ustrip
from sheetfold.functions.numbers import SUPPRESSED_TOKEN
from sheetfold.operators.rules import MAX_DEPTH

LABEL_COLS = [f"label_{k}" for k in range(MAX_DEPTH)]
# Rows of one sheet are keyed by the 64-bit id of the sheet and its layout, and their row position.
ROW_KEYS = ["sheet_id", "row_idx"]


def body_layouts(layouts: DataFrame) -> DataFrame:
    """Layouts of sheets whose body can be sliced: a header and a depth of 1 to 4."""
    return layouts.filter(F.col("header_row").isNotNull() & F.col("depth").between(1, MAX_DEPTH))


def cell_count(text: Column, padded_token_counts: Column) -> Column:
    """The count of a data cell; whether a padded suppression token counts is up to the layout."""
    padded = ~padded_token_counts & ustrip(text).eqNullSafe(SUPPRESSED_TOKEN) & (text != SUPPRESSED_TOKEN)
    return F.when(padded, F.lit(0).cast("bigint")).otherwise(clean_count(text))


def slice_body(cells: DataFrame, layouts: DataFrame, cell: Column | None = None, keep: Column | None = None, all_columns: bool = False) -> DataFrame:
    """One row per sheet row below the header that holds at least one cell.

    Columns: sheet_id, its layout ``rule``, depth, row_idx, label_0 to label_3 (raw text, null from the depth on) and
    ``cells``, a map from the sheet's period columns (with ``all_columns``, from all its data columns) to
    ``cell``: by default the count, without zeros, which most blank cells stand for. ``cell`` and ``keep``, which
    says which values of it, named ``cell``, the map holds, are expressions over ``text`` and ``padded_token_counts``.

    A layout with an ``end_row`` holds only the rows above it. Cells are packed where they are read, as files mostly hold a row's cells together,
    so that packed rows move instead of single cells. Only small fields of the layouts (one row per sheet) are joined to each cell.
    """
    end = F.col("end_row") if "end_row" in layouts.columns else F.lit(None).cast("int")
    lay = body_layouts(layouts).select(
        "workbook", "sheet", "sheet_id", "header_row", end.alias("end_row"), "depth", "first_data_col", "rule.padded_token_counts",
        F.transform("periods", lambda p: p["col_idx"]).alias("period_cols"))
    # Whether each column from 0 on holds counts, so that a cell needs one look, however many periods there are.
    lay = lay.withColumn("holds_counts", F.transform(F.sequence(F.lit(0), F.array_max("period_cols")), lambda k: F.array_contains("period_cols", k))).drop("period_cols")
    if cell is None:
        cell = cell_count(F.col("text"), F.col("padded_token_counts"))
        keep = F.col("cell") != 0
    c = F.col("col_idx")
    is_data = (c >= F.col("first_data_col")) if all_columns else F.coalesce(F.get("holds_counts", c), F.lit(False))
    found = cells.join(lay, ["workbook", "sheet"]).filter("row_idx > header_row AND (end_row IS NULL OR row_idx < end_row)").select(
        "sheet_id", "depth", "row_idx", "col_idx", is_data.alias("is_data"), "padded_token_counts",
        F.when(is_data | (c < F.col("depth")), F.col("text")).alias("text"))
    found = found.withColumn("cell", F.when(F.col("is_data"), cell))
    kept = F.col("is_data") & (F.lit(True) if keep is None else keep)
    # The hash tells rows apart at once where they are sorted by their keys.
    rows = found.groupBy(F.xxhash64("sheet_id", "row_idx").alias("place"), "sheet_id", "depth", "row_idx").agg(
        *[F.max(F.when((c == k) & (F.col("depth") > k), F.col("text"))).alias(name) for k, name in enumerate(LABEL_COLS)],
        F.map_from_entries(F.collect_set(F.when(kept, F.struct("col_idx", "cell")))).alias("cells")).drop("place")
    return rows.join(layouts.select("sheet_id", "rule"), "sheet_id")


def with_names(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Attach workbook, sheet and stream names to rows keyed by sheet_id."""
    return rows.join(layouts.select("sheet_id", "workbook", "sheet", "stream"), "sheet_id")
