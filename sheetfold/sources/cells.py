"""Worksheet cells: the headerless grid of every sheet the delivery manifest names.

``report_cells`` holds one row per cell a workbook reader returned
(workbook, sheet, row_idx, col_idx, text). ``sheet_manifest`` names the program
stream of each sheet; a null manifest sheet stands for every sheet of its workbook.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

SHEET_KEYS = ["workbook", "sheet", "stream"]
CELL_COLUMNS = ["workbook", "sheet", "row_idx", "col_idx", "text"]


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """Distinct (workbook, sheet, stream) entries; repeated delivery rows count once."""
    return manifest.select("workbook", "sheet", "stream").distinct()


def sheet_list(cells: DataFrame) -> DataFrame:
    """Distinct (workbook, sheet) pairs that have cells."""
    return cells.select("workbook", "sheet").distinct()


def sheet_streams(cells: DataFrame, manifest: DataFrame, sheets: DataFrame | None = None) -> DataFrame:
    """Each existing sheet with the stream(s) its manifest entries give it.

    Named entries match on (workbook, sheet); null-sheet entries match every sheet of
    the workbook. Both are equi-joins, so neither becomes a nested-loop join.
    ``sheets`` may pass a stored ``sheet_list`` to avoid rescanning the cells.
    """
    sheets = sheet_list(cells) if sheets is None else sheets
    entries = manifest_entries(manifest)
    named = sheets.join(entries.filter(F.col("sheet").isNotNull()), ["workbook", "sheet"])
    whole = sheets.join(
        entries.filter(F.col("sheet").isNull()).select("workbook", "stream"), ["workbook"]
    )
    return named.unionByName(whole).distinct()


def entry_matches(cells: DataFrame, manifest: DataFrame, sheets: DataFrame | None = None) -> DataFrame:
    """Each distinct manifest entry with the actual sheets that match it (none if missing)."""
    sheets = (sheet_list(cells) if sheets is None else sheets).withColumnRenamed("sheet", "matched_sheet")
    entries = manifest_entries(manifest)
    # Two equi-joins instead of one OR condition.
    named = entries.filter(F.col("sheet").isNotNull()).alias("e").join(
        sheets.alias("s"),
        (F.col("e.workbook") == F.col("s.workbook")) & (F.col("e.sheet") == F.col("s.matched_sheet")),
        "left",
    ).select("e.workbook", "e.sheet", "e.stream", "s.matched_sheet")
    whole = entries.filter(F.col("sheet").isNull()).alias("e").join(
        sheets.alias("s"), F.col("e.workbook") == F.col("s.workbook"), "left"
    ).select("e.workbook", "e.sheet", "e.stream", "s.matched_sheet")
    return named.unionByName(whole)


def scan_workbook_cells(cells: DataFrame, manifest: DataFrame, warn: bool = True) -> DataFrame:
    """Cells of every manifest sheet tagged with the entry's stream.

    A sheet listed under two streams appears once per stream; cells of sheets the
    manifest does not name are left out; text and positions are kept as read.
    """
    if warn:
        warn_missing(cells, manifest)
    ss = sheet_streams(cells, manifest)
    return cells.join(ss, ["workbook", "sheet"]).select(
        "stream", "workbook", "sheet", "row_idx", "col_idx", "text"
    )


def missing_entries(cells: DataFrame, manifest: DataFrame, sheets: DataFrame | None = None) -> DataFrame:
    """Manifest entries whose workbook (or named sheet) never arrived."""
    return entry_matches(cells, manifest, sheets).filter(F.col("matched_sheet").isNull()).select(
        "workbook", "sheet", "stream"
    )


def warn_missing(cells: DataFrame, manifest: DataFrame, show: int = 20, sheets: DataFrame | None = None) -> list:
    """Log a warning naming manifest entries with no cells; returns the first few."""
    missing = missing_entries(cells, manifest, sheets)
    rows = missing.take(show + 1)
    if rows:
        names = ", ".join(f"{r.workbook}[{r.sheet}]" for r in rows[:show])
        count, more = (missing.count(), " and more") if len(rows) > show else (len(rows), "")
        log.warning("skipping %s manifest entries with no cells: %s%s", count, names, more)
    return rows[:show]
