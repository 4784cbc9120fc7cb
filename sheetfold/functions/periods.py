"""Period Column builders: header years, month names and YYYY-MM text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetfold.functions.text import _c, ustrip

# Month abbreviations as printed on report headers, January first; matching is case sensitive.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Range of integers accepted as a year when looking for a header row.
YEAR_MIN, YEAR_MAX = 1900, 2100

_INTEGER_TEXT = r"^[+-]?[0-9]+(\.0)?$"
_LEADING_YEAR = r"^[0-9]{4}"


def integer_text(col) -> Column:
    """Trimmed text read as an integer, allowing a trailing '.0'; null otherwise."""
    t = ustrip(col)
    return F.when(t.rlike(_INTEGER_TEXT), F.regexp_replace(t, r"\.0$", "").try_cast("int"))


def is_year(col) -> Column:
    """True when the trimmed text is an integer from 1900 to 2100 (optionally '.0')."""
    return F.coalesce(integer_text(col).between(YEAR_MIN, YEAR_MAX), F.lit(False))


def header_year(col) -> Column:
    """Loose header year: the integer if the text is one, else its leading four digits."""
    t = ustrip(col)
    return F.coalesce(
        integer_text(col),
        F.when(t.rlike(_LEADING_YEAR), F.substring(t, 1, 4).cast("int")),
    )


def month_number(col) -> Column:
    """1 to 12 for a trimmed 'Jan' to 'Dec' (case sensitive), else null."""
    t = ustrip(col)
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(MONTH_ABBREVIATIONS, start=1))):
        expr = F.when(t == name, F.lit(i)).otherwise(expr)
    return expr


def year_month(year, month) -> Column:
    """YYYY-MM text from integer year and month."""
    return F.format_string("%04d-%02d", _c(year), _c(month))


def period_year(col) -> Column:
    """Integer year of YYYY-MM text."""
    return F.split_part(_c(col), F.lit("-"), F.lit(1)).try_cast("int")


def period_month(col) -> Column:
    """Integer month of YYYY-MM text."""
    return F.split_part(_c(col), F.lit("-"), F.lit(2)).try_cast("int")
