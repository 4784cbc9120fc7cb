"""Stream-by-year detail totals kept current while fact rows arrive as streams.

The six fact tables are read as file streams, conformed, stripped of subtotal rows
and aggregated by (stream, year). Spark keeps the running sums in its state store
under the checkpoint folder; each micro-batch rewrites the complete (small) totals
table, so a restart resumes from the checkpoint and late rows for an earlier year
update that year's total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.operators.rollup import conform_schema, filter_detail_rows
from sheetfold.sources.tables import FACT_TABLES, STREAMS
from sheetfold.streaming.common import job_folder, stream_table


def detail_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming aggregate of detail values by stream and year."""
    frames = [conform_schema(stream_table(spark, data_dir, FACT_TABLES[s]), s) for s in STREAMS]
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f)
    detail = filter_detail_rows(u).filter(F.col("year").isNotNull())
    return detail.groupBy("stream", "year").agg(F.sum("value").cast("bigint").alias("value"))


def run_totals(spark: SparkSession, data_dir: str, folder: str | None = None) -> str:
    """Process every fact row that has arrived (available-now trigger) and return the
    folder of the current totals table."""
    folder = folder or job_folder(spark, "stream_year_totals", data_dir)
    out = f"{folder}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (detail_totals_stream(spark, data_dir).writeStream.outputMode("complete")
         .option("checkpointLocation", f"{folder}/checkpoint")
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()
    return out


def streaming_stream_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail totals by stream and year after all fact rows have arrived."""
    out = run_totals(spark, data_dir)
    return spark.read.parquet(out).select("stream", "year", "value")
