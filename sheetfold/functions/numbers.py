"""Numeric Column builders: displayed counts, fact value text and compact formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetfold.functions.text import _c, ustrip

# A decimal number: optional sign, digits, optional fraction; group 1 is its integer part.
DECIMAL_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]*)?$"

# Digits alone, few enough for a 64-bit integer.
PLAIN_COUNT = "^[0-9]{1,18}$"

# Thousands separators found in published reports: comma, narrow and plain no-break space.
THOUSANDS_SEPARATORS = ",  "

# Token that hides a count between 1 and 4, and the count it stands for.
SUPPRESSED_TOKEN = "--"
SUPPRESSED_VALUE = 2

# Cell text meaning "no value" in exported reports.
EMPTY_COUNT_TOKENS = ("", "nan", "None")


def _cast_if(matches: Column, text: Column) -> Column:
    """``text`` as a count where ``matches`` holds, else null. A cast that fails costs many times one that does not."""
    return F.when(matches, text.try_cast("bigint"))


def truncate_decimal(text_col) -> Column:
    """Integer part of decimal text (truncation toward zero), or null if not a number."""
    t = _c(text_col)
    return F.coalesce(_cast_if(t.rlike(PLAIN_COUNT), t), _cast_if(t.rlike(DECIMAL_PATTERN), F.regexp_extract(t, DECIMAL_PATTERN, 1)),
                      _cast_if(t.rlike("[0-9]"), t))


def count_text(col) -> Column:
    """Displayed count text with separators removed and white space trimmed."""
    return ustrip(F.translate(_c(col), THOUSANDS_SEPARATORS, ""))


def clean_count(col, trim_before_token: bool = True) -> Column:
    """Turn a report cell into a count.

    Separators are removed and the text trimmed; the suppression token gives 2;
    empty, 'nan', 'None' or null give 0; a decimal number is truncated toward zero;
    anything else gives 0. With ``trim_before_token=False`` the suppression token is
    matched before trimming, so a padded token gives 0 (the annual reports' behaviour).
    """
    t = count_text(col)
    digits = F.replace(_c(col), F.lit(","), F.lit(""))  # most counts need no more cleaning
    raw_token = F.translate(_c(col), THOUSANDS_SEPARATORS, "") if not trim_before_token else t
    return F.coalesce(
        _cast_if(digits.rlike(PLAIN_COUNT), digits),
        F.when(raw_token == SUPPRESSED_TOKEN, F.lit(SUPPRESSED_VALUE).cast("bigint")),
        truncate_decimal(t), F.lit(0).cast("bigint"))


def count_kind(col) -> Column:
    """Classify a report cell as 'suppressed', 'blank', 'numeric' or 'junk'."""
    t = count_text(col)
    return (
        F.when(_c(col).isNull() | (ustrip(col) == ""), F.lit("blank"))
        .when(t == SUPPRESSED_TOKEN, F.lit("suppressed"))
        .when(t.rlike(DECIMAL_PATTERN), F.lit("numeric"))
        .otherwise(F.lit("junk"))
    )


def fact_value_text(col) -> Column:
    """Fact value text with commas removed and white space trimmed."""
    return ustrip(F.regexp_replace(_c(col), ",", ""))


def parse_fact_value(col) -> Column:
    """Parse fact value text into a count, or null when it is empty or not a number."""
    return truncate_decimal(fact_value_text(col))


def fact_value(col) -> Column:
    """Parse fact value text into a count; empty or unparsable text gives 0."""
    return F.coalesce(parse_fact_value(col), F.lit(0).cast("bigint"))


def _one_decimal(value: Column, unit: int) -> Column:
    """value / unit rounded half up to one decimal, '.0' removed."""
    tenths = F.floor((value * 10 + F.lit(unit // 2)) / F.lit(unit)).cast("bigint")
    whole = F.floor(tenths / 10).cast("bigint").cast("string")
    frac = (tenths % 10).cast("int")
    return F.when(frac == 0, whole).otherwise(F.concat(whole, F.lit("."), frac.cast("string")))


def format_compact(col) -> Column:
    """Write a non-negative count compactly: 999, 1k, 1.3k, 1000k, 2.5M."""
    v = _c(col).cast("bigint")
    return (
        F.when(v >= 1_000_000, F.concat(_one_decimal(v, 1_000_000), F.lit("M")))
        .when(v >= 1_000, F.concat(_one_decimal(v, 1_000), F.lit("k")))
        .otherwise(v.cast("string"))
    )


def format_grouped(col) -> Column:
    """Integer with commas every three digits."""
    return F.format_number(_c(col).cast("bigint"), 0)


def share_percent(value, parent_value) -> Column:
    """100 * value / parent rounded half up to one decimal; 0.0 when the parent is not positive."""
    v = _c(value).cast("bigint")
    p = _c(parent_value).cast("bigint")
    tenths = F.floor((v * 2000 + p) / (p * 2))
    return F.when(p > 0, (tenths / 10.0).cast("double")).otherwise(F.lit(0.0))


def one_decimal_text(col) -> Column:
    """A double written with exactly one decimal."""
    return F.format_string("%.1f", _c(col))
