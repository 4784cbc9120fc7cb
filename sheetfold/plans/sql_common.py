"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect).

Each reference query states a job's result directly from the input tables, so it
can check the Spark job without repeating its code path.
"""

from __future__ import annotations

from sheetfold.functions.text import PY_WHITESPACE

WS = PY_WHITESPACE.replace("'", "''")


def trim_sql(col: str) -> str:
    """Unicode white-space trim."""
    return f"trim({col}, '{WS}')"


def label_sql(col: str) -> str:
    """Trimmed label; '', 'nan' and 'NaN' become null."""
    t = trim_sql(col)
    return f"(CASE WHEN {t} IN ('', 'nan', 'NaN') THEN NULL ELSE {t} END)"


def parsed_value_sql(col: str) -> str:
    """Fact value text parsed as a decimal and truncated, null when not a number."""
    t = trim_sql(f"replace({col}, ',', '')")
    return f"TRY_CAST(NULLIF(regexp_extract({t}, '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1), '') AS BIGINT)"


def value_sql(col: str) -> str:
    """Fact value text parsed as a decimal and truncated, 0 when not a number."""
    return f"coalesce({parsed_value_sql(col)}, 0)"
