"""From sheets to published tables, and from release to release, on small made-up reports."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from sheetfold.operators.compare import release_changes, subtotal_levels
from sheetfold.operators.flows import document_parts, table_edges
from sheetfold.plans import flow_jobs, report_jobs
from sheetfold.plans.extract import FACT_ROW_COLUMNS, load_extraction
from tests.conftest import data_dir
from tests.sheets import Sheet, write_tables

TYPES = {"row_idx": "int", "total_flag": "boolean", "year": "int", "month": "int", "value": "bigint"}


def facts(spark, rows):
    """Extracted fact rows from dictionaries; fields left out are null."""
    schema = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in FACT_ROW_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in FACT_ROW_COLUMNS) for r in rows], schema)


def test_release_changes(spark):
    def fact(month, label, value):
        return {"workbook": month, "sheet": "T", "stream": "hc", "country_citizenship": label, "year": 2020, "month": 1, "value": value}

    found = facts(spark, [fact("2020-01", "Same", 5), fact("2020-01", "Gone", 0), fact("2020-01", "Moved", 3),
                          fact("2020-03", "Same", 2), fact("2020-03", " Same ", 3), fact("2020-03", "Moved", 4), fact("2020-03", None, 7),
                          fact("2020-04", "", 7), fact("2020-04", "Same", 5), fact("2020-04", "Moved", 4)])
    releases = spark.createDataFrame([("r", "hc", m, m, "T") for m in ("2020-01", "2020-03", "2020-04")],
                                     "report string, stream string, release_month string, workbook string, sheet string")
    got = {(r.old_release, r.new_release, r.label_1, r.old_value, r.new_value, r.change) for r in release_changes(found, releases).collect()}
    assert got == {("2020-01", "2020-03", "Gone", 0, None, "removed"), ("2020-01", "2020-03", "Moved", 3, 4, "revised"),
                   ("2020-01", "2020-03", None, None, 7, "added")}


def test_subtotal_levels(spark):
    def fact(labels, total, value):
        names = ["province_territory", "category_1", "category_2", "category_3"]
        return {"workbook": "w", "sheet": "T", "stream": "imp", "year": 2020, "total_flag": total, "value": value, **dict(zip(names, labels))}

    got = subtotal_levels(facts(spark, [
        fact(["North", "A", "x"], False, 2), fact(["North", "A", "A (subcategory)"], False, 3), fact(["North", "B"], False, 4),
        fact(["North", "A - Total"], True, 6), fact(["North Total"], True, 9), fact(["total"], True, 9), fact(["South"], True, 1)]))
    assert {(r.level, r.label_1, r.label_2, r.recomputed, r.published, r.gap) for r in got.collect()} == {
        (0, None, None, 9, 9, 0), (1, "North", None, 9, 9, 0), (2, "North", "A", 5, 6, 1), (1, "South", None, 0, 1, 1)}


def test_rows_are_passed_over_few_times(spark):
    """Report rows carry all their counts, so windows over the same order share a pass."""
    sheet = Sheet("in/hc.xlsx", "T").row(2, {1: "2020"}).row(4, {1: "Jan"}).row(5, {0: "Narnia", 1: "10"})
    rows = load_extraction(spark, write_tables([sheet], [("in/hc.xlsx", None, "hc")])).rows
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Window [") <= 7


def test_levels_and_colours_of_a_deep_graph(spark):
    """A made-up graph of six levels with a way back to its second one."""
    from sheetfold.operators import views as V

    names = "RABCDEF"
    links = [(names[i], names[i + 1]) for i in range(6)] + [("F", "B")]
    se = spark.createDataFrame([("g", "ALL", "ALL", a, b, 5, i, i) for i, (a, b) in enumerate(links)],
                               "graph string, province_slice string, year_slice string, source string, target string, value bigint, first_order bigint, last_order bigint")
    roots = spark.createDataFrame([("g", "R")], "graph string, root string")
    nodes = spark.createDataFrame([("g", c, i) for i, c in enumerate(names)], "graph string, label string, node_id int")
    colours = spark.createDataFrame([("g", "A", "#a")], "graph string, label string, colour string")
    values = V.node_values(se)
    assert {r.node: r.level for r in V.node_levels(se, values, nodes, roots, depth=6).collect()} == {c: i for i, c in enumerate(names)}
    assert {r.node: r.level for r in V.node_levels(se, values, nodes, roots).collect()} == {"R": 0, "A": 1, "B": 2, "C": 3, "D": 2, "E": 2, "F": 3}
    found = {r.node: r.colour for r in V.propagate_branch_color(se, values, colours, roots, depth=6).collect()}
    assert {found[c] for c in names[1:]} == {"#a"} and found["R"] != "#a"


@pytest.fixture(scope="module")
def annual_dir():
    sheet = Sheet("in/a.xlsx", "T1")
    for i, year in enumerate(range(2019, 2025)):
        sheet.put(3, 4 + i, str(year))
    for i, (labels, count) in enumerate([({3: "Leaf"}, "12"), ({2: "Sub"}, "12"), ({1: 'The "main" one'}, "12"),
                                         ({0: "North Total"}, "12"), ({0: "Total"}, "12"), ({0: "Later province"}, "7")]):
        sheet.row(4 + i, labels).put(4 + i, 4, count)
    return write_tables([sheet], [("in/a.xlsx", "T1", "imp"), ("in/none.xlsx", None, "hc")])


def test_footer_can_be_kept(spark, annual_dir):
    cut = {r.province_territory for r in report_jobs.extract_annual_hierarchy(spark, annual_dir).collect()}
    kept = report_jobs.extract_annual_untrimmed(spark, annual_dir).collect()
    assert cut == {"North", "Total"} and {r.province_territory for r in kept} == {"North", "Total", "Later province"}
    assert {r.total_flag for r in kept if r.province_territory == "Total"} == {True}


def test_wide_facts_give_the_same_edges(spark):
    columns = "province_territory string, category_1 string, category_2 string, category_3 string, total_flag boolean"
    long = spark.createDataFrame([("N", "A", "x", None, False, 2020, "1,000"), ("N", "A", "x", None, None, 2021, "2"),
                                  ("N", "A", None, None, True, 2020, "1000")], columns + ", year int, value string")
    wide = spark.createDataFrame([("N", "A", "x", None, False, 1000, None), ("N", "A", "x", None, None, 0, 2),
                                  ("N", "A", None, None, True, 1000, None)], columns + ", `2020` bigint, `2021` bigint")
    for keep in (False, True):
        a, b = (sorted(map(tuple, table_edges({"imp": t}, keep).collect())) for t in (long, wide))
        assert a == b
        assert sum(r[6] for r in a if r[3] == 1) == (2002 if keep else 1002)
    with pytest.raises(ValueError):
        table_edges({"imp": wide.drop("2020", "2021")})


def test_slice_edge_colours_follow_the_last_branch(spark):
    fp = flow_jobs.load_flows(spark, data_dir("sf0.001"))
    colour = {(r.graph, r.label): r.colour for r in fp.colours.collect()}
    root = {r.graph: r.root for r in fp.roots.collect()}
    slices = {}
    for r in fp.slice_edges.collect():
        slices.setdefault((r.graph, r.province_slice, r.year_slice), []).append(r)
    want = {}
    for key, edges in slices.items():
        out = {}
        for e in edges:
            out.setdefault(e.source, set()).add(e.target)
        for top in sorted((e for e in edges if e.source == root[key[0]] and (key[0], e.target) in colour), key=lambda e: e.first_order):
            near = {top.target}
            for _ in range(2):
                near |= {t for s in near for t in out.get(s, ())}
            for e in edges:
                if e.source in near or e is top:
                    want[(*key, e.source, e.target)] = colour[key[0], top.target]
    got = flow_jobs.color_slice_edges(spark, data_dir("sf0.001")).collect()
    assert got and len(got) == flow_jobs.prune_graph(spark, data_dir("sf0.001")).count()
    assert all(r.colour == want.get(tuple(r[:5]), "#ccc") for r in got)


def test_facts_of_one_stream_are_not_sorted_to_be_written(spark, annual_dir):
    _, facts = report_jobs.run_extraction(spark, annual_dir, ("imp",))
    assert {r.stream for r in facts.select("stream").distinct().collect()} == {"imp"}
    written = os.listdir(report_jobs.facts_path(spark, "imp") + "/stream=imp")
    assert "_SUCCESS" in written  # the folder was written as a whole
