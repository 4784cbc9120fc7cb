"""Column builders on small made-up values, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheetfold import functions as S


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_count(spark):
    vals = ["1,234", "1\u202f234", "1\u00a0234", "--", " -- ", "", None, "abc", "nan", "None",
            "1234.0", "12.5", "-12.5", "3.1%", "x", "n/a", "1 234", "\t7\t"]
    assert _one(spark, S.clean_count, vals) == [1234, 1234, 1234, 2, 2, 0, 0, 0, 0, 0,
                                                1234, 12, -12, 0, 0, 0, 0, 7]


def test_fact_value(spark):
    vals = ["1,234", "12.0", "7.5", "", "--", None, " 15 ", "1e3"]
    assert _one(spark, S.fact_value, vals) == [1234, 12, 7, 0, 0, 0, 15, 0]
    assert _one(spark, S.parse_fact_value, ["", "x", "5"]) == [None, None, 5]


def test_years_and_months(spark):
    vals = ["2019", " 2019.0 ", "1899", "2100", "2019 Total", "FY2019-20", "Q1", "2019.5"]
    assert _one(spark, S.is_year, vals) == [True, True, False, True, False, False, False, False]
    assert _one(spark, S.header_year, vals) == [2019, 2019, 1899, 2100, 2019, None, None, 2019]
    assert _one(spark, S.month_number, ["Jan", " Dec ", "jan", "January", "Q1 Total", None]) == [
        1, 12, None, None, None, None]


def test_total_suffixes(spark):
    vals = ["North TOTAL", "total", " Total ", "Subtotal", "North - Total", None, "North Total"]
    assert _one(spark, S.strip_total_suffix, vals) == [
        "North", "Total", "Total", "Subtotal", "North -", None, "North"]
    assert _one(spark, lambda c: S.strip_total_suffix(c, strip_dash=True), vals) == [
        "North", "Total", "Total", "Subtotal", "North", None, "North"]
    assert _one(spark, S.strip_dash_total, ["Econ - Total", "Econ-total", "Econ Total", "Econ"]) == [
        "Econ", "Econ", "Econ Total", "Econ"]


def test_labels(spark):
    vals = ["  a\t", " nan", "NaN", "", None, "Île", "None"]
    assert _one(spark, S.normalize_label, vals) == ["a", None, None, None, None, "Île", "None"]


def test_format_compact(spark):
    vals = [0, 999, 1000, 1150, 1252, 999_999, 2_500_000, 1_000_000, 12_345_678]
    assert _one(spark, S.format_compact, vals, "bigint") == [
        "0", "999", "1k", "1.2k", "1.3k", "1000k", "2.5M", "1M", "12.3M"]
    assert _one(spark, S.format_grouped, [1234567, 12], "bigint") == ["1,234,567", "12"]


def test_share_percent(spark):
    df = spark.createDataFrame([(1217, 1252), (2, 1202), (30, 0), (5, 1252), (1, 3)], "v bigint, p bigint")
    got = [r[0] for r in df.select(S.share_percent("v", "p")).collect()]
    assert got == [97.2, 0.2, 0.0, 0.4, 33.3]
