"""Report extraction: report cells and the delivery manifest to long fact tables.

All layouts run in one plan, driven by a table of layout rules. Header inference reads only the top
rows of each sheet. The cells of the bodies are packed into one row per report row, as far as they are read
together, before these move to the task of their sheet; hierarchy recovery runs as windows over that
partitioning, and rows are expanded by their sheet's period columns at the very end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetfold.functions import blank_to_null
from sheetfold.operators.body import slice_body
from sheetfold.operators.compare import GROUPS, group_label
from sheetfold.operators.hierarchy import FACT_LABELS, recover_hierarchy, rule, with_rules
from sheetfold.operators.layout import header_band, infer_layouts, stacked_layouts
from sheetfold.operators.reshape import unpivot_periods
from sheetfold.operators.rules import rule_table
from sheetfold.session import materialize
from sheetfold.sources.cells import SHEET_KEYS, sheet_list, sheet_streams, warn_missing
from sheetfold.sources.tables import FACT_COLUMNS, STREAMS, read_table

# Label columns of the published fact tables.
LABEL_NAMES = ["country_citizenship", "province_territory", "category_1", "category_2", "category_3", "claim_office_type", "study_level"]

# Columns of the extracted fact rows, common to all streams; a stream's own table
# is a projection of them.
FACT_ROW_COLUMNS = ["workbook", "sheet", "stream", "row_idx", *LABEL_NAMES, "total_flag", "year_month", "year", "month", "value"]


@dataclass
class Extraction:
    """The lazily planned pieces of one extraction run."""

    cells: DataFrame
    manifest: DataFrame
    sheet_names: DataFrame
    layouts: DataFrame
    body: DataFrame
    rows: DataFrame
    expanded: DataFrame
    facts: DataFrame

    def slice(self, *cell, **options) -> DataFrame:
        """The report bodies with other packed cells than the counts (see ``slice_body``)."""
        return slice_body(self.cells, self.layouts, *cell, **options)


def named_labels(rows: DataFrame) -> DataFrame:
    """Adds the label columns of the published fact tables, of which a row has those that its rule names, and its labels as groups are named."""
    groups = [group_label(blank_to_null(label)).alias(name) for label, name in zip(FACT_LABELS, GROUPS)]
    return rows.select("*", *[F.coalesce(*[F.when(F.try_element_at(rule("labels"), F.lit(k + 1)) == name, F.col(label)) for k, label in enumerate(FACT_LABELS)])
                              .alias(name) for name in LABEL_NAMES], *groups)


def plan_extraction(cells: DataFrame, manifest: DataFrame, streams=STREAMS, sheet_names: DataFrame | None = None,
                    keep_footer: bool = False, rules: DataFrame | None = None, printed_totals: bool = False,
                    repeated_cells: bool = False) -> Extraction:
    """Plan the extraction of every manifest sheet of ``streams``, once for each of its layouts.

    ``keep_footer`` keeps what is printed below each sheet's last 'Total' row. ``rules`` holds the layout
    rules, by default those of the six program streams. ``printed_totals`` also finds the columns of printed
    quarter and year totals. With ``repeated_cells`` the cells may hold copies, which count once. ``sheet_names`` may pass a stored list of the
    (workbook, sheet) pairs with cells.
    """
    rules = materialize(rule_table(cells.sparkSession) if rules is None else rules, "rules")
    sheet_names = materialize(sheet_list(cells), "sheet_names") if sheet_names is None else sheet_names
    sheets = with_rules(sheet_streams(cells, manifest, sheet_names).filter(F.col("stream").isin(*streams)).join(
        rules.select("stream", "layout"), "stream"), rules)
    sheets = materialize(sheets.select(*SHEET_KEYS, "layout", F.xxhash64("workbook", "sheet", "layout").alias("sheet_id"), "rule"), "sheets")
    band = header_band(cells).join(sheets.select("workbook", "sheet"), ["workbook", "sheet"], "left_semi")
    # Only headers count cells; everywhere else, copies of a cell make no difference.
    band = band.distinct() if repeated_cells else band
    layouts = materialize(infer_layouts(band, sheets, printed_totals), "layouts")
    body = slice_body(cells, layouts)
    rows = named_labels(recover_hierarchy(body, keep_footer))
    expanded = unpivot_periods(rows, layouts.filter("reason IS NULL"))
    return Extraction(cells, manifest, sheet_names, layouts, body, rows, expanded, expanded.select(*FACT_ROW_COLUMNS))


def plan_stacked_extraction(cells: DataFrame, manifest: DataFrame, streams=("imp", "tfw")) -> tuple[DataFrame, DataFrame]:
    """Plan the extraction of every table of annual sheets that print several, each as a sheet of its own.

    Returns the layouts of all tables (those with a ``reason`` are rejected) and the expanded rows, with ``table_no``.
    """
    rules = materialize(rule_table(cells.sparkSession), "rules")
    sheets = with_rules(sheet_streams(cells, manifest).filter(F.col("stream").isin(*streams)).join(rules.select("stream", "layout"), "stream"), rules)
    sheets = materialize(sheets.select(*SHEET_KEYS, "layout", F.xxhash64("workbook", "sheet", "layout").alias("sheet_id"), "rule"), "sheets")
    layouts = materialize(stacked_layouts(cells, sheets), "layouts")
    rows = named_labels(recover_hierarchy(slice_body(cells, layouts))).join(layouts.select("sheet_id", "table_no"), "sheet_id")
    return layouts, unpivot_periods(rows, layouts.filter("reason IS NULL"))


def load_extraction(spark: SparkSession, data_dir: str, streams=STREAMS, warn: bool = True,
                    keep_footer: bool = False, rules: DataFrame | None = None, printed_totals: bool = False) -> Extraction:
    """Read report_cells and sheet_manifest from ``data_dir`` and plan the extraction."""
    cells = read_table(spark, data_dir, "report_cells")
    manifest = read_table(spark, data_dir, "sheet_manifest")
    names = materialize(sheet_list(cells), "sheet_names")
    if warn:
        warn_missing(cells, manifest, sheets=names)
    return plan_extraction(cells, manifest, streams, names, keep_footer, rules, printed_totals)


def stream_facts(facts: DataFrame, stream: str, keep_position: bool = True) -> DataFrame:
    """A stream's fact rows in its published column order, optionally led by the
    position columns (workbook, sheet, row_idx)."""
    pos = ["workbook", "sheet", "row_idx"] if keep_position else []
    return facts.filter(F.col("stream") == stream).select(*pos, *FACT_COLUMNS[stream])


def read_written_facts(spark: SparkSession, path: str, schema: StructType, streams=STREAMS) -> DataFrame:
    """Read written fact rows; without any, the table is empty but has its columns."""
    df = spark.read.schema(schema).parquet(path)
    return df.filter(F.col("stream").isin(*streams)).select(*FACT_ROW_COLUMNS)


def rejected_sheets(layouts: DataFrame) -> DataFrame:
    """Sheets that cannot be extracted, with the first reason that applies."""
    return layouts.filter(F.col("reason").isNotNull()).select(*SHEET_KEYS, "reason")


def require_headers(layouts: DataFrame, show: int = 20) -> None:
    """Fail if a sheet has no usable header, naming the first few."""
    bad = rejected_sheets(layouts).filter("reason = 'no_header'").take(show)
    if bad:
        raise ValueError("sheets without a usable header: " + ", ".join(f"{r.workbook}[{r.sheet}] as {r.stream}" for r in bad))
