"""Named Parquet tables of a data folder and the fact table schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STREAMS = ("hc", "imp", "tfw", "pr", "asylum", "study")

# Fact table of each program stream.
FACT_TABLES = {s: f"{s}_facts" for s in STREAMS}

# Column order of each stream's fact table, as published.
FACT_COLUMNS = {
    "hc": ["country_citizenship", "year_month", "year", "month", "value"],
    "imp": ["province_territory", "category_1", "category_2", "category_3", "total_flag", "year", "value"],
    "tfw": ["province_territory", "category_1", "category_2", "total_flag", "year", "value"],
    "pr": ["province_territory", "category_1", "category_2", "category_3", "total_flag",
           "year_month", "year", "month", "value"],
    "asylum": ["province_territory", "claim_office_type", "total_flag", "year_month", "year", "month", "value"],
    "study": ["province_territory", "study_level", "total_flag", "year_month", "year", "month", "value"],
}

_TYPES = {"total_flag": T.BooleanType(), "year": T.IntegerType(), "month": T.IntegerType()}


def fact_schema(stream: str, value_type: T.DataType = T.StringType()) -> T.StructType:
    """Explicit schema of a stream's fact table; counts are text unless told otherwise."""
    fields = []
    for c in FACT_COLUMNS[stream]:
        dt = value_type if c == "value" else _TYPES.get(c, T.StringType())
        fields.append(T.StructField(c, dt, True))
    return T.StructType(fields)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_facts(spark: SparkSession, data_dir: str, stream: str) -> DataFrame:
    """Read a stream's fact table."""
    return read_table(spark, data_dir, FACT_TABLES[stream])


def read_if_present(read, *args) -> DataFrame | None:
    """What ``read(*args)`` returns, or None where its path does not exist. Tables that exist but cannot be read still fail."""
    try:
        return read(*args)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
