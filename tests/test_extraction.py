"""Extraction of hand-built report sheets of every layout (worked examples)."""

from __future__ import annotations

import pytest

from sheetfold.plans import report_jobs
from tests.sheets import Sheet, monthly_header, write_tables


def _annual_sheet():
    s = Sheet("in/annual.xlsx", "T1")
    s.put(0, 0, "Table 2. Permits by province")
    for i, y in enumerate(range(2019, 2025)):
        s.put(3, 4 + i, str(y) + (".0" if y == 2021 else ""))
    s.put(3, 10, "Total")
    body = [
        ({3: "Leaf a"}, "1,200"), ({3: "Leaf b"}, " -- "), ({2: "Sub X"}, "1,200"), ({2: "Sub Y"}, "15"),
        ({1: "Main"}, "1 220".replace(" ", " ")), ({2: "Other"}, "30"), ({1: "Other"}, "30"),
        ({0: "North Total"}, "1,250"), ({0: "Province not stated Total"}, "5"), ({0: "Total"}, "1,255"),
        ({0: "Notes"}, None),
    ]
    for i, (labels, cell) in enumerate(body):
        r = 4 + i
        s.row(r, labels)
        if cell is not None:
            s.put(r, 4, cell)
    return s


def _monthly_sheet():
    s = Sheet("in/monthly.xlsx", "Data")
    s.put(0, 0, "Table 1")
    periods = monthly_header(s, year_row=2, first_col=4, years=range(2019, 2024), quarter_row=3, month_row=4)
    body = [({3: "Same"}, "10"), ({2: "Same"}, "10"), ({1: "Econ - Total"}, "10"), ({0: "North - Total"}, "10"),
            ({0: "Total"}, "10")]
    for i, (labels, cell) in enumerate(body):
        s.row(6 + i, labels).put(6 + i, periods[(2019, 1)], cell)
    s.put(11, 0, "Source: made-up footnote")
    return s


def _office_sheet():
    s = Sheet("in/office.xlsx", "Table 1")
    periods = monthly_header(s, year_row=1, first_col=2, years=range(2020, 2023), month_row=2)
    body = [({1: "North"}, "20"), ({1: "South"}, "--"), ({0: "Airport - Total"}, "20"),
            ({0: "Other Offices"}, "5"), ({0: "Total"}, "25")]
    for i, (labels, cell) in enumerate(body):
        s.row(3 + i, labels).put(3 + i, periods[(2020, 1)], cell)
    return s


def _level_sheet():
    s = Sheet("in/level.xlsx", "Report")
    periods = monthly_header(s, year_row=2, first_col=2, years=range(2019, 2023), months=2, quarter_row=3,
                             month_row=5)
    body = [({1: "Secondary"}, "10"), ({1: "Post Secondary"}, "1,000"), ({0: "North Total"}, "1,010"),
            ({0: "Province/territory not stated Total"}, "--"), ({0: "Total"}, "1,010")]
    for i, (labels, cell) in enumerate(body):
        s.row(6 + i, labels).put(6 + i, periods[(2019, 1)], cell)
    return s


def _flat_sheet():
    s = Sheet("in/flat.xlsx", "TR - HC CITZ")
    s.put(0, 0, "Humanitarian permits").put(1, 0, "by country")
    periods = monthly_header(s, year_row=2, first_col=1, years=[2021, 2022], months=3, quarter_row=3, month_row=4)
    s.row(5, {0: "Country A", periods[(2021, 1)]: "125"})
    s.put(6, 0, None)
    s.row(7, {0: "Country of Citizenship", 1: "Jan"})
    s.row(8, {0: " Country B ", periods[(2021, 1)]: "--"})
    s.row(9, {0: "Total", periods[(2021, 1)]: "125"})
    s.row(10, {0: "Notes"})
    return s


@pytest.fixture(scope="module")
def folder():
    sheets = [_annual_sheet(), _monthly_sheet(), _office_sheet(), _level_sheet(), _flat_sheet()]
    nohdr = Sheet("in/fiscal.xlsx", "S")
    nohdr.row(2, {2: "FY2019-20", 3: "FY2020-21"}).row(4, {0: "North", 2: "5"})
    sheets.append(nohdr)
    manifest = [
        ("in/annual.xlsx", "T1", "imp"), ("in/monthly.xlsx", None, "pr"), ("in/monthly.xlsx", None, "pr"),
        ("in/office.xlsx", "Table 1", "asylum"), ("in/level.xlsx", "Report", "study"),
        ("in/flat.xlsx", "TR - HC CITZ", "hc"), ("in/fiscal.xlsx", "S", "pr"), ("in/never.xlsx", None, "tfw"),
    ]
    return write_tables(sheets, manifest)


def _first_period(df, period_col, value):
    return {r.row_idx: r for r in df.filter(df[period_col] == value).collect()}


def test_annual_hierarchy(spark, folder):
    df = report_jobs.extract_annual_hierarchy(spark, folder)
    rows = _first_period(df, "year", 2019)
    got = [(r.province_territory, r.category_1, r.category_2, r.category_3, r.total_flag, r.value)
           for _, r in sorted(rows.items())]
    assert got == [
        ("North", "Main", "Sub X", "Leaf a", False, 1200),
        ("North", "Main", "Sub X", "Leaf b", False, 2),
        ("North", "Main", "Sub X", None, True, 1200),
        ("North", "Main", "Sub Y", None, False, 15),
        ("North", "Main", None, None, True, 1220),
        ("North", "Other", "Other (subcategory)", None, False, 30),
        ("North", "Other", None, None, True, 30),
        ("North", None, None, None, True, 1250),
        ("Province not stated", "Not stated", None, None, False, 5),
        ("Total", None, None, None, True, 1255),
    ]
    assert df.count() == 60
    assert sorted({r.year for r in df.collect()}) == list(range(2019, 2025))
    assert df.filter(df.year != 2019).filter(df.value != 0).count() == 0


def test_monthly_hierarchy(spark, folder):
    df = report_jobs.extract_monthly_hierarchy(spark, folder)
    rows = _first_period(df, "year_month", "2019-01")
    got = [(r.province_territory, r.category_1, r.category_2, r.category_3, r.total_flag, r.value)
           for _, r in sorted(rows.items())]
    assert got == [
        ("North", "Econ", "Same", "Same (subcategory)", False, 10),
        ("North", "Econ - Total", "Same", None, True, 10),
        ("North", "Econ - Total", None, None, True, 10),
        ("North", None, None, None, True, 10),
        ("Total", None, None, None, True, 10),
    ]
    # 5 years x 2 months per report row; quarter and year totals are not periods.
    assert df.count() == 5 * 10
    assert {r.sheet for r in df.collect()} == {"Data"}


def test_office_report(spark, folder):
    df = report_jobs.extract_office_report(spark, folder)
    rows = _first_period(df, "year_month", "2020-01")
    got = [(r.claim_office_type, r.province_territory, r.total_flag, r.value) for _, r in sorted(rows.items())]
    assert got == [
        ("Airport", "North", False, 20),
        ("Airport", "South", False, 2),
        ("Airport - Total", None, True, 20),
        ("Other Offices", None, False, 5),
        ("Total", None, True, 25),
    ]


def test_level_report(spark, folder):
    df = report_jobs.extract_level_report(spark, folder)
    rows = _first_period(df, "year_month", "2019-01")
    got = [(r.province_territory, r.study_level, r.total_flag, r.value) for _, r in sorted(rows.items())]
    assert got == [
        ("North", "Secondary", False, 10),
        ("North", "Post Secondary", False, 1000),
        ("North", None, True, 1010),
        ("Province/territory not stated Total", "Education level not stated", False, 2),
        ("Total", None, True, 1010),
    ]


def test_flat_monthly(spark, folder):
    df = report_jobs.extract_flat_monthly(spark, folder)
    rows = _first_period(df, "year_month", "2021-01")
    assert [(r.country_citizenship, r.value) for _, r in sorted(rows.items())] == [("Country A", 125), ("Country B", 2)]
    assert df.count() == 2 * 6


def test_layouts_and_rejections(spark, folder):
    lay = {(r.workbook, r.stream): r for r in report_jobs.infer_sheet_layouts(spark, folder).collect()}
    annual = lay[("in/annual.xlsx", "imp")]
    assert (annual.year_row, annual.first_data_col, annual.depth, annual.periods) == (3, 4, 4, 6)
    assert (annual.first_year, annual.last_year) == (2019, 2024)
    monthly = lay[("in/monthly.xlsx", "pr")]
    assert (monthly.year_row, monthly.month_row, monthly.first_data_col, monthly.periods) == (2, 4, 4, 10)
    level = lay[("in/level.xlsx", "study")]
    assert (level.year_row, level.month_row, level.periods) == (2, 5, 8)
    rejected = {(r.workbook, r.reason) for r in report_jobs.reject_bad_sheets(spark, folder).collect()}
    assert rejected == {("in/fiscal.xlsx", "no_header")}


def test_extract_all_sheets_audit(spark, folder):
    audit = {(r.workbook, r.sheet, r.stream): (r.status, r.fact_rows)
             for r in report_jobs.extract_all_sheets(spark, folder).collect()}
    assert audit == {
        ("in/annual.xlsx", "T1", "imp"): ("ok", 60),
        ("in/monthly.xlsx", None, "pr"): ("ok", 50),
        ("in/office.xlsx", "Table 1", "asylum"): ("ok", 5 * 6),
        ("in/level.xlsx", "Report", "study"): ("ok", 5 * 8),
        ("in/flat.xlsx", "TR - HC CITZ", "hc"): ("ok", 12),
        ("in/fiscal.xlsx", "S", "pr"): ("rejected", 0),
        ("in/never.xlsx", None, "tfw"): ("missing", 0),
    }
