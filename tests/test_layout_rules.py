"""Layouts are data: new ones need a rule and no code. All sheets here are made up for the tests."""

from __future__ import annotations

import pytest

from sheetfold.operators.rules import QUARTER_RULE, REPORT_RULES, LayoutRule, rule_table
from sheetfold.plans import report_jobs
from sheetfold.plans.extract import load_extraction
from sheetfold.session import output_root
from tests.sheets import Sheet, monthly_header, write_tables


def rows(df, *columns):
    return sorted((tuple(r) for r in df.selectExpr(*columns).collect()), key=str)


def visa_sheet():
    """A layout that no built-in rule knows: class and office labels, counts below month names, a closing line 'Total'."""
    s = Sheet("in/visas.xlsx", "V")
    periods = monthly_header(s, year_row=1, first_col=3, years=(2020, 2021), months=2, month_row=4)
    for i, (labels, count) in enumerate([({1: "Rome"}, "7"), ({1: "Oslo"}, " -- "), ({0: "Work Total"}, "9"), ({0: "Class"}, None), ({0: "Total"}, "9"), ({0: "Note"}, "5")]):
        s.row(5 + i, labels)
        if count:
            s.put(5 + i, periods[(2020, 2)], count)
    return s


def flat_sheet():
    s = Sheet("in/flat.xlsx", "F")
    s.row(2, {1: "2021", 3: "2021 Total", 4: "2022"}).row(3, {1: "Q1", 2: " q1 total", 4: "Q1", 5: "Q4 Total"}).row(4, {1: "Jan", 4: "Jan"})
    return s.row(5, {0: "Country A", 1: "10", 2: "1,010", 3: "99", 5: "--"}).row(6, {0: "Total", 2: "5"})


def test_a_new_layout_is_a_new_row(spark):
    rule = LayoutRule("visas", "visas", ("class", "office"), min_years=2, month_offset=3, depth=2, header_labels=("CLASS",), total_suffix_level=0,
                      fill_parents=True, subtotals="children", padded_token_counts=False)
    folder = write_tables([visa_sheet()], [("in/visas.xlsx", None, "visas")])
    got = report_jobs.extract_by_rules(spark, folder, rule_table(spark, [rule]))
    assert rows(got.where("year = 2020 AND month = 2"), "row_idx", "label_1", "label_2", "total_flag", "value") == [
        (5, "Work", "Rome", False, 7), (6, "Work", "Oslo", False, 0), (7, "Work", None, True, 9), (9, "Total", None, True, 9)]
    assert got.count() == 4 * 4 and got.where("label_3 IS NOT NULL OR quarter IS NOT NULL").count() == 0


def test_one_sheet_under_two_layouts(spark):
    folder = write_tables([flat_sheet()], [("in/flat.xlsx", "F", "hc")])
    got = report_jobs.extract_with_layout_rules(spark, folder)
    assert dict(got.dtypes) == {
        "workbook": "string", "sheet": "string", "layout": "string", "row_idx": "int", "col_idx": "int", **{f"label_{k}": "string" for k in range(1, 5)},
        "total_flag": "boolean", "year": "int", "quarter": "int", "month": "int", "value": "bigint"}
    assert [r[1:] for r in rows(got, "workbook", "layout", "row_idx", "col_idx", "label_1", "total_flag", "year", "quarter", "month", "value")] == [
        ("hc", 5, 1, "Country A", False, 2021, None, 1, 10), ("hc", 5, 4, "Country A", False, 2022, None, 1, 0),
        ("hc_quarter", 5, 2, "Country A", False, 2021, 1, None, 1010), ("hc_quarter", 5, 5, "Country A", False, 2022, 4, None, 2)]


def test_sheets_without_a_header_are_listed_or_fail(spark):
    folder = write_tables([flat_sheet()], [("in/flat.xlsx", "F", "pr")])
    rules = rule_table(spark, REPORT_RULES)
    assert report_jobs.extract_by_rules(spark, folder, rules).count() == 0
    listed = spark.read.parquet(f"{output_root(spark)}/rejected_layouts")
    assert [tuple(r) for r in listed.collect()] == [("in/flat.xlsx", "F", "pr", "no_header")]
    with pytest.raises(ValueError, match="in/flat.xlsx"):
        report_jobs.extract_by_rules(spark, folder, rules, on_bad_header="raise")


def test_layouts_of_the_streams_equal_their_extraction(spark, tiny_dir):
    ruled = report_jobs.extract_with_layout_rules(spark, tiny_dir).where(f"layout <> '{QUARTER_RULE.layout}'")
    facts = load_extraction(spark, tiny_dir).facts
    key = ["workbook", "sheet", "row_idx", "year", "coalesce(month, 0)", "value"]
    assert rows(ruled, *key) == rows(facts, *key)


def test_cells_move_once_and_expand_last(spark, tiny_dir):
    """One scan of the bodies, one exchange of their cells, and none once rows are expanded by period."""
    plan = load_extraction(spark, tiny_dir).facts._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    expand = next(i for i, line in enumerate(lines) if "Generate inline" in line)
    assert not any("Exchange" in line for line in lines[:expand])
    assert sum("report_cells" in line for line in lines) == 1
    assert sum("Exchange hashpartitioning(sheet_id" in line for line in lines) == 1


def test_cells_are_packed_before_they_move(spark, tiny_dir):
    plan = load_extraction(spark, tiny_dir).facts._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("report_cells")]
    assert "ObjectHashAggregate" in above[above.rindex("Exchange hashpartitioning"):]
