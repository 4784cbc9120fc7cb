"""Build small report sheets as cell tables for extraction tests.

All labels, counts and workbook names here are made up for the tests.
"""

from __future__ import annotations

import datetime
import os
import random
import tempfile

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


class Sheet:
    """A worksheet as positioned cells."""

    def __init__(self, workbook: str, sheet: str):
        self.workbook, self.sheet = workbook, sheet
        self.cells = {}

    def put(self, row: int, col: int, text):
        self.cells[(row, col)] = text
        return self

    def row(self, row: int, values: dict):
        for c, t in values.items():
            self.put(row, c, t)
        return self

    def records(self):
        return [(self.workbook, self.sheet, r, c, t) for (r, c), t in self.cells.items()]


def monthly_header(sheet: Sheet, year_row: int, first_col: int, years, months=2, quarter_row=None, month_row=None):
    """Year blocks of ``months`` month columns, a quarter total and a year total column.

    Returns the period columns as {(year, month): col}."""
    month_row = month_row if month_row is not None else year_row + 2
    col = first_col
    periods = {}
    for y in years:
        sheet.put(year_row, col, str(y))
        if quarter_row is not None:
            sheet.put(quarter_row, col, "Q1")
        for m in range(months):
            sheet.put(month_row, col, MONTHS[m])
            periods[(y, m + 1)] = col
            col += 1
        if quarter_row is not None:
            sheet.put(quarter_row, col, "Q1 Total")
        col += 1
        sheet.put(year_row, col, f"{y} Total")
        col += 1
    return periods


def write_tables(sheets, manifest, folder: str | None = None, shuffle: bool = True) -> str:
    """Write report_cells and sheet_manifest as Parquet into a new folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = folder or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    recs = [r for s in sheets for r in s.records()]
    if shuffle:
        random.Random(7).shuffle(recs)
    cols = list(zip(*recs)) if recs else [[], [], [], [], []]
    cells = pa.table({
        "workbook": pa.array(cols[0], pa.string()), "sheet": pa.array(cols[1], pa.string()),
        "row_idx": pa.array(cols[2], pa.int32()), "col_idx": pa.array(cols[3], pa.int32()),
        "text": pa.array(cols[4], pa.string()),
    })
    pq.write_table(cells, os.path.join(folder, "report_cells.parquet"))
    m = list(zip(*manifest))
    t0 = datetime.datetime(2024, 1, 5)
    man = pa.table({
        "workbook": pa.array(m[0], pa.string()), "sheet": pa.array(m[1], pa.string()),
        "stream": pa.array(m[2], pa.string()), "release_month": pa.array(["2024-01"] * len(manifest), pa.string()),
        "received_at": pa.array([t0] * len(manifest), pa.timestamp("us")),
    })
    pq.write_table(man, os.path.join(folder, "sheet_manifest.parquet"))
    return folder
