"""Column builders shared by the operators. All are native Spark expressions."""

from sheetfold.functions.numbers import (
    clean_count,
    count_kind,
    fact_value,
    format_compact,
    format_grouped,
    one_decimal_text,
    parse_fact_value,
    share_percent,
)
from sheetfold.functions.periods import (
    MONTH_ABBREVIATIONS,
    header_year,
    integer_text,
    is_year,
    month_number,
    period_month,
    period_year,
    year_month,
)
from sheetfold.functions.text import (
    PY_WHITESPACE,
    blank_to_null,
    in_ci,
    is_blank,
    is_total_label,
    normalize_label,
    strip_dash_total,
    strip_total_suffix,
    ustrip,
)

__all__ = [
    "MONTH_ABBREVIATIONS",
    "PY_WHITESPACE",
    "blank_to_null",
    "clean_count",
    "count_kind",
    "fact_value",
    "format_compact",
    "format_grouped",
    "header_year",
    "in_ci",
    "integer_text",
    "is_blank",
    "is_total_label",
    "is_year",
    "month_number",
    "normalize_label",
    "one_decimal_text",
    "parse_fact_value",
    "period_month",
    "period_year",
    "share_percent",
    "strip_dash_total",
    "strip_total_suffix",
    "ustrip",
    "year_month",
]
