"""Small inputs made up for the tests, each for one rule that is easy to break."""

import pytest
from pyspark.sql import functions as F

from sheetfold.functions.numbers import count_kind
from sheetfold.operators.hierarchy import backfill_office, with_rules
from sheetfold.operators.rules import rule_table


@pytest.mark.parametrize(("text", "kind"), [(",", "junk"), ("  ", "blank"), (None, "blank"), ("1,234", "numeric"), (" -- ", "suppressed")])
def test_kinds_of_counts(spark, text, kind):
    assert spark.createDataFrame([(text,)], "t string").select(count_kind(F.col("t"))).first()[0] == kind


def test_office_suffix_after_no_break_spaces(spark):
    rows = [("w", "s", 1, "asylum", i, label) for i, label in enumerate([None, "Airport - Total"])]
    df = spark.createDataFrame(rows, "workbook string, sheet string, sheet_id long, layout string, row_idx int, label_0 string")
    assert [r.key_label for r in backfill_office(with_rules(df, rule_table(spark))).orderBy("row_idx").collect()] == ["Airport", "Airport - Total"]
