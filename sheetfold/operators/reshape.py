"""Reshaping: wide report rows to long facts, long-format checks and source unions."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR_COLUMN = re.compile(r"^[0-9]{4}$")


def expand_periods(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row per report row and period column of its sheet, with what the row's ``cells`` hold there in ``cell``."""
    per = layouts.select("sheet_id", "workbook", "sheet", "stream", "layout", "periods")
    out = rows.join(per, "sheet_id").select("*", F.inline("periods")).drop("periods")
    return out.withColumn("cell", F.try_element_at("cells", F.col("col_idx")))


def unpivot_periods(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row per report row and period column of its sheet, with the count in ``value``.

    The counts lie packed in each row's ``cells``; a column that is missing there counts 0, so rows whose
    every cell is blank still give a row per period. This is the last step: nothing has to move afterwards.
    """
    return expand_periods(rows, layouts).withColumn("value", F.coalesce("cell", F.lit(0).cast("bigint")))


def ensure_long_format(df: DataFrame, id_columns: list | None = None) -> DataFrame:
    """Accept a fact table in long form (year and value columns) as is, or unpivot
    its four-digit year columns into year and value; fail when neither exists."""
    cols = df.columns
    if "year" in cols and "value" in cols:
        return df
    years = [c for c in cols if YEAR_COLUMN.match(c)]
    if not years:
        raise ValueError("table has neither year and value columns nor four-digit year columns")
    ids = id_columns if id_columns is not None else [c for c in cols if c not in years]
    long = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in years]).unpivot(
        ids, years, "year", "value"
    )
    return long.withColumn("year", F.col("year").cast("int"))


def union_sources(tables: dict) -> DataFrame:
    """Stack tables by column name, tagging each with its key as ``stream``;
    a column a table lacks is null in its rows."""
    frames = [df.select(F.lit(name).alias("stream"), "*") for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
