"""Every stage of the extraction on small hand-built sheets: exact rows, columns and types."""

from __future__ import annotations

import json

import pytest

from sheetfold.functions import ustrip
from sheetfold.plans import flow_jobs, report_jobs, rollup_jobs
from sheetfold.session import output_root
from sheetfold.sources.tables import FACT_TABLES, read_if_present, read_table
from tests.test_extraction import _annual_sheet, _flat_sheet, _level_sheet, _monthly_sheet, _office_sheet
from tests.sheets import Sheet, write_tables

SHEETS = {"annual": "imp", "monthly": "pr", "office": "asylum", "level": "study", "flat": "hc", "fiscal": "pr"}


@pytest.fixture(scope="module")
def folder():
    fiscal = Sheet("in/fiscal.xlsx", "S").row(2, {2: "FY2019-20", 3: "FY2020-21"}).row(4, {0: "North", 2: "5"})
    sheets = [_annual_sheet(), _monthly_sheet(), _office_sheet(), _level_sheet(), _flat_sheet(), fiscal]
    return write_tables(sheets, [(f"in/{name}.xlsx", None, stream) for name, stream in SHEETS.items()])


def by_row(first: int, *values):
    return [(first + i, *(v if isinstance(v, tuple) else (v,))) for i, v in enumerate(values)]


N = None
MONTHS_2021_22 = [(c, y, m, f"{y}-{m:02d}") for c, y, m in ((1, 2021, 1), (2, 2021, 2), (3, 2021, 3), (6, 2022, 1), (7, 2022, 2), (8, 2022, 3))]
KEPT = {"annual": range(4, 14), "monthly": range(6, 11), "office": range(3, 8), "level": range(6, 11)}

# Query, its columns after workbook and sheet with their types, and the rows of each sheet (of those listed).
CASES = [
    (report_jobs.detect_header_offset, "stream string, year_row int, month_row int, first_data_col int",
     {"monthly": [("pr", 2, 4, 4)], "office": [("asylum", 1, 2, 2)], "fiscal": [("pr", N, N, N)], "level": []}),
    (report_jobs.detect_header_search, "stream string, year_row int, month_row int", {"level": [("study", 2, 5)], "monthly": []}),
    (report_jobs.detect_header_run, "stream string, header_row int, first_year_col int, years array<int>",
     {"annual": [("imp", 3, 4, list(range(2019, 2025)))], "level": []}),
    (report_jobs.fill_header_years, "col_idx int, year int", {"office": [(c, 2020 + (c - 2) // 4) for c in range(2, 14)], "annual": [], "fiscal": []}),
    (report_jobs.select_month_columns, "col_idx int, year int, month int, year_month string", {"flat": MONTHS_2021_22, "annual": [], "fiscal": []}),
    (report_jobs.slice_report_body, "stream string, row_idx int, depth int, label_0 string, label_1 string, label_2 string, label_3 string, cells map<int,string>",
     {"office": [("asylum", 3, 2, N, "North", N, N, {2: "20"}), ("asylum", 4, 2, N, "South", N, N, {2: "--"}), ("asylum", 5, 2, "Airport - Total", N, N, N, {2: "20"}),
                 ("asylum", 6, 2, "Other Offices", N, N, N, {2: "5"}), ("asylum", 7, 2, "Total", N, N, N, {2: "25"})], "fiscal": []}),
    (report_jobs.trim_footer, "row_idx int", {**{k: [(r,) for r in v] for k, v in KEPT.items()}, "flat": [(5,), (6,), (7,), (8,)]}),
    (report_jobs.drop_stray_rows, "row_idx int", {**{k: [(r,) for r in v] for k, v in KEPT.items()}, "flat": [(5,), (8,)]}),
    (report_jobs.backfill_label, "row_idx int, province_territory string",
     {"annual": by_row(4, *["North"] * 8, "Province not stated", "Total"), "monthly": by_row(6, *["North"] * 4, "Total"),
      "level": by_row(6, *["North"] * 3, "Province/territory not stated Total", "Total"), "flat": []}),
    (report_jobs.backfill_within_parent, "row_idx int, category_1 string, category_2 string, category_3 string",
     {"annual": by_row(4, ("Main", "Sub X", "Leaf a"), ("Main", "Sub X", "Leaf b"), ("Main", "Sub X", N), ("Main", "Sub Y", N), ("Main", N, N),
                       ("Other", "Other", N), ("Other", N, N), *[(N, N, N)] * 3), "level": []}),
    (report_jobs.subtotal_candidate_level, "row_idx int, candidate int",
     {"annual": by_row(4, N, N, 2, 2, 1, 2, 1, 0, 0, 0), "monthly": by_row(6, N, 2, 1, 0, 0), "level": by_row(6, N, N, 0, 0, 0)}),
    (report_jobs.flag_subtotals, "row_idx int, total_flag boolean",
     {"annual": by_row(4, False, False, True, False, True, False, True, True, False, False), "monthly": by_row(6, False, True, True, True, False),
      "level": by_row(6, False, False, True, False, False), "office": []}),
    (report_jobs.flag_blank_child, "row_idx int, total_flag boolean", {"office": by_row(3, False, False, True, False, True), "level": []}),
    (report_jobs.flag_grand_total, "row_idx int", {"annual": [(13,)], "monthly": [(10,)], "office": [(7,)], "level": [(10,)], "flat": [], "fiscal": []}),
    (report_jobs.strip_detail_suffix, "row_idx int, category_1 string", {"monthly": by_row(6, "Econ", "Econ - Total", "Econ - Total", N, N), "annual": []}),
    (report_jobs.disambiguate_levels, "row_idx int, category_2 string, category_3 string",
     {"annual": by_row(4, ("Sub X", "Leaf a"), ("Sub X", "Leaf b"), ("Sub X", N), ("Sub Y", N), (N, N), ("Other (subcategory)", N), *[(N, N)] * 4),
      "monthly": by_row(6, ("Same", "Same (subcategory)"), ("Same", N), *[(N, N)] * 3)}),
    (report_jobs.override_anomaly_row, "row_idx int, province_territory string, study_level string, total_flag boolean",
     {"level": [(9, "Province/territory not stated Total", "Education level not stated", False)], "monthly": []}),
    (report_jobs.unpivot_monthly, "row_idx int, year_month string, year int, month int, value bigint",
     {"flat": [(r, ym, y, m, v if ym == "2021-01" else 0) for r, v in ((5, 125), (8, 2)) for _, y, m, ym in MONTHS_2021_22], "annual": []}),
    (report_jobs.unpivot_annual, "row_idx int, year int, value bigint",
     {"annual": [(4 + i, y, v if y == 2019 else 0) for i, v in enumerate((1200, 2, 1200, 15, 1220, 30, 30, 1250, 5, 1255)) for y in range(2019, 2025)], "flat": []}),
    (report_jobs.extraction_profile, "stream string, first_period string, last_period string, periods int, report_rows bigint, fact_rows bigint",
     {"annual": [("imp", "2019", "2024", 6, 10, 60)], "monthly": [("pr", "2019-01", "2023-02", 10, 5, 50)], "flat": [("hc", "2021-01", "2022-03", 6, 2, 12)], "fiscal": []}),
    (report_jobs.suppression_profile, "stream string, suppressed bigint, blank bigint, numeric bigint, junk bigint",
     {"annual": [("imp", 1, 50, 9, 0)], "flat": [("hc", 1, 10, 1, 0)], "fiscal": []}),
]


@pytest.mark.parametrize(("query", "columns", "want"), CASES, ids=[c[0].__name__ for c in CASES])
def test_stage(spark, folder, query, columns, want):
    df = query(spark, folder)
    assert df.schema.simpleString() == spark.createDataFrame([], "workbook string, sheet string, " + columns).schema.simpleString()
    got = {name: [] for name in SHEETS}
    for r in df.collect():
        got[r.workbook[3:-5]].append(tuple(r)[2:])
    for name, rows in want.items():
        assert sorted(got[name], key=str) == sorted(rows, key=str), name


def test_documents_hold_all_nodes_and_links(spark, tiny_dir):
    """The one-row documents and those in parts, joined by hand, say the same."""
    flow_jobs.export_graph_documents(spark, tiny_dir)
    parts = {}
    for r in spark.read.schema("text string, graph string, part int").text(f"{output_root(spark)}/graph_parts").collect():
        parts.setdefault(r.graph, []).append((r.part, r.text))
    edges = {}
    for r in flow_jobs.order_edges(spark, tiny_dir).collect():
        edges.setdefault(r.graph, []).append((r.edge_order, r.source, r.target, r.province_territory, str(r.year)))
    for r in flow_jobs.sink_graph_json(spark, tiny_dir).collect():
        doc = json.loads(r.document)
        assert (len(doc["nodes"]), len(doc["links"])) == (r.n_nodes, r.n_links) and r.n_nodes > 1
        assert [(x["source"], x["target"], x["province_territory"], x["year"]) for x in doc["links"]] == [e[1:] for e in sorted(edges[r.graph])]
        assert json.loads("\n".join(text for _, text in sorted(parts[r.graph]))) == doc


def test_small_parts_make_the_same_document(spark):
    """A made-up graph with labels that are hard to write, one without edges, and parts of two rows."""
    from sheetfold.operators.flows import document_links, document_parts

    labels = ["R", 'say "hi", {all}', "two\nlines", "Québec 🙂", ',{"source":', "Z"]
    nodes = spark.createDataFrame([("g", i, x) for i, x in enumerate(labels)] + [("none", 0, "R")], "graph string, node_id int, label string")
    edges = [("g", i + 1, labels[i], labels[i + 1], i * 10, "N\\A", 2000 + i) for i in range(5)]
    ordered = spark.createDataFrame(edges, "graph string, edge_order bigint, source string, target string, value bigint, province_territory string, year int")
    colours = spark.createDataFrame([("g", i, x, "#fff") for i, x in enumerate(labels, start=1)], "graph string, rank int, label string, colour string")
    parts = document_parts(spark.createDataFrame([("g",), ("none",)], "graph string"), nodes, ordered, colours, part_rows=2)
    documents = {g: json.loads("\n".join(r.text for r in parts.where(parts.graph == g).orderBy("part").collect())) for g in ("g", "none")}
    assert documents["none"] == {"nodes": ["R"], "colors": {}, "links": []}
    assert documents["g"]["nodes"] == labels and documents["g"]["colors"] == dict.fromkeys(labels, "#fff")
    assert sorted(tuple(r) for r in document_links(parts).collect()) == [(g, n, s, t, v, p, str(y)) for g, n, s, t, v, p, y in edges]


def test_label_counts_are_close(spark, tiny_dir):
    found = rollup_jobs.label_cardinality_estimate(spark, tiny_dir).collect()
    assert {r.table_name for r in found} == set(FACT_TABLES.values()) and len(found) == 16
    for r in found:
        exact = read_table(spark, tiny_dir, r.table_name).select(ustrip(r.column_name).alias("t")).where("t IS NOT NULL").distinct().count()
        assert abs(r.estimate - exact) <= max(1, 0.05 * exact)


def test_only_absent_tables_are_skipped(spark, tmp_path):
    assert read_if_present(spark.read.parquet, str(tmp_path / "absent.parquet")) is None
    (tmp_path / "hc_facts.parquet").write_text("damaged on purpose for the test")
    with pytest.raises(Exception):
        rollup_jobs.scan_tagged_sources(spark, str(tmp_path)).collect()
