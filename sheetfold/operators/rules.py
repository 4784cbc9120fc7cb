"""Layout rules as data: one row per layout says how its sheets are read.

The rules are an ordinary table that is joined to the sheets, so a report with a new layout needs a
new row and no new code. ``LayoutRule`` documents the columns; ``REPORT_RULES`` holds the layouts of
the six program streams.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession

MAX_DEPTH = 4


@dataclass(frozen=True)
class LayoutRule:
    """One layout. Rows and columns are counted from 0; None means that the rule does not apply."""

    layout: str
    stream: str  # whose sheets have this layout
    labels: tuple[str, ...]  # names of the label columns in the facts, outermost first

    # Header: where years stand, and the months below them.
    periods: str = "month"  # what a period column counts: "month", "quarter" or "year"
    scan_rows: int = 12  # rows from the top in which the header is searched
    min_years: int | None = None  # the year row is the first with so many year cells; with "year", side by side
    year_row: int | None = None  # its place, where it is fixed
    month_row: int | None = None
    month_offset: int | None = None  # or so many rows below the year row
    min_months: int | None = None  # or the next row with so many month names
    quarter_row: int | None = None  # row of the "Q1 Total" to "Q4 Total" columns that "quarter" reads
    first_data_col: int | None = None  # else the first year cell
    min_data_col: int = 0
    max_data_col: int | None = None
    depth: int | None = None  # number of label columns; else all columns left of the data

    # End of the body and rows to drop.
    keep_total_row: bool = True  # whether the last "Total" row, which ends the body, is kept itself
    drop_blank_labels: bool = False  # rows whose first label is missing
    drop_missing_tokens: bool = False  # rows whose first label is text that stands for a missing value
    header_labels: tuple[str, ...] = ()  # first labels of header rows that are repeated in the body, any case

    # Labels.
    total_suffix_level: int | None = None  # the label that loses a final " Total"
    strip_dash: bool = False  # and a dash before it
    fill_parents: bool = False  # blank labels take the next label below, level by level
    fill_from_total: bool = False  # a blank first label takes that of the total row below, without " - Total"
    strip_detail_dash: bool = False  # details lose a final "- Total" on their second label
    rename_to_level: int = 0  # a label like its parent gains " (subcategory)", from level 2 down to this one
    rename_details_only: bool = False
    relabel_not_stated: bool = False  # the second label is "Not stated" where the first says so
    kept_label: str | None = None  # this first label keeps its suffix, and its row is a detail
    kept_child: str | None = None  # with this second label

    # Subtotals and counts.
    subtotals: str | None = None  # "children": rows above have deeper labels; "blank": the second label is blank
    detail_labels: tuple[str, ...] = ()  # first labels that are details although the second one is blank
    padded_token_counts: bool = True  # whether "--" between spaces is a suppressed count, or 0


_MONTHLY_LABELS = ("province_territory", "category_1", "category_2", "category_3")
_ANNUAL = {
    "periods": "year", "min_years": 5, "min_data_col": 2, "max_data_col": 7, "total_suffix_level": 0, "fill_parents": True,
    "rename_to_level": 2, "rename_details_only": True, "relabel_not_stated": True, "subtotals": "children",
}
_FLAT = {
    "stream": "hc", "labels": ("country_citizenship",), "year_row": 2, "month_row": 4, "first_data_col": 1, "depth": 1,
    "keep_total_row": False, "drop_blank_labels": True, "drop_missing_tokens": True, "header_labels": ("Country of Citizenship",),
}

REPORT_RULES = (
    LayoutRule("hc", **_FLAT),
    LayoutRule("imp", "imp", _MONTHLY_LABELS, **_ANNUAL),
    LayoutRule("tfw", "tfw", _MONTHLY_LABELS[:3], **_ANNUAL),
    LayoutRule("pr", "pr", _MONTHLY_LABELS, min_years=5, month_offset=2, total_suffix_level=0, strip_dash=True,
               drop_missing_tokens=True, header_labels=("province", "territory"), fill_parents=True, subtotals="children",
               strip_detail_dash=True, rename_to_level=3, relabel_not_stated=True),
    LayoutRule("asylum", "asylum", ("claim_office_type", "province_territory"), min_years=3, month_offset=1, min_data_col=2, depth=2,
               drop_blank_labels=True, drop_missing_tokens=True, total_suffix_level=1, fill_from_total=True, subtotals="blank",
               detail_labels=("other offices",)),
    LayoutRule("study", "study", ("province_territory", "study_level"), scan_rows=10, min_years=4, min_months=6, first_data_col=2, depth=2,
               total_suffix_level=0, fill_parents=True, subtotals="children", kept_label="Province/territory not stated Total",
               kept_child="Education level not stated"),
)

# The quarter totals printed on flat sheets, as a layout of its own.
QUARTER_RULE = LayoutRule("hc_quarter", periods="quarter", quarter_row=3, **_FLAT)

_TYPES = {"bool": "boolean", "int": "int", "int | None": "int", "str": "string", "str | None": "string", "tuple[str, ...]": "array<string>"}
RULE_SCHEMA = ", ".join(f"{f.name} {_TYPES[f.type]}" for f in fields(LayoutRule))


def rule_table(spark: SparkSession, rules=REPORT_RULES) -> DataFrame:
    """The rules as a table with one row per layout."""
    return spark.createDataFrame([tuple(list(v) if isinstance(v, tuple) else v for v in asdict(r).values()) for r in rules], RULE_SCHEMA)
