"""String Column builders: white space, label cleaning and suffix handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space (str.isspace), in code point order.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex class matching the same characters.
WS_CLASS = r"[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Label text that pandas-era exports wrote for a missing value.
MISSING_LABEL_TOKENS = ("", "nan", "NaN")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ustrip(col) -> Column:
    """Trim all Unicode white space at both ends (spaces, tabs, no-break spaces)."""
    return F.btrim(_c(col), F.lit(PY_WHITESPACE))


def blank_to_null(col) -> Column:
    """Trimmed text, or null when it is empty after trimming."""
    t = ustrip(col)
    return F.when(t != "", t)


def is_blank(col) -> Column:
    """True for null text or text that is empty after trimming."""
    return _c(col).isNull() | (ustrip(col) == "")


def normalize_label(col, tokens=MISSING_LABEL_TOKENS) -> Column:
    """Trim a fact label; empty text and the missing-value tokens become null."""
    t = ustrip(col)
    return F.when(~t.isin(*tokens), t)


def strip_total_suffix(col, strip_dash: bool = False) -> Column:
    """Remove a trailing ' Total' (any case) from a province label.

    A bare 'total' becomes 'Total'; null stays null. With ``strip_dash`` a trailing
    '-' with white space around it is removed as well ('North - Total' -> 'North').
    """
    t = ustrip(col)
    stripped = F.regexp_replace(t, r"(?i)" + WS_CLASS + r"+total$", "")
    if strip_dash:
        stripped = ustrip(F.regexp_replace(stripped, WS_CLASS + r"*-" + WS_CLASS + r"*$", ""))
    return F.when(_c(col).isNull(), F.lit(None).cast("string")).when(
        F.lower(t) == "total", F.lit("Total")
    ).otherwise(stripped)


def strip_dash_total(col, case_sensitive: bool = False) -> Column:
    """Remove a final '-' plus 'Total' (white space around the dash allowed), then trim."""
    flags = "" if case_sensitive else "(?i)"
    return ustrip(F.regexp_replace(ustrip(col), flags + WS_CLASS + r"*-" + WS_CLASS + r"*Total$", ""))


def is_total_label(col) -> Column:
    """True where the trimmed label equals 'total' in any case."""
    return F.coalesce(F.lower(ustrip(col)) == "total", F.lit(False))


def in_ci(col, *words) -> Column:
    """True where the trimmed label equals one of ``words`` ignoring case."""
    return F.coalesce(F.lower(ustrip(col)).isin(*[w.lower() for w in words]), F.lit(False))
