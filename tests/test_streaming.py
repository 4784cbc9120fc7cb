"""Streaming jobs: results after stops and restarts equal the batch results."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from sheetfold.plans import rollup_jobs
from sheetfold.sources.tables import FACT_TABLES
from sheetfold.streaming import totals
from tests.conftest import data_dir


def _halves(path: str):
    t = pq.read_table(path)
    step = (t.num_rows + 1) // 2
    return t.slice(0, step), t.slice(step)


def test_stream_year_totals_survive_restart(spark):
    src = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = list(FACT_TABLES.values())
    for n in names:
        first, _ = _halves(os.path.join(src, f"{n}.parquet"))
        pq.write_table(first, os.path.join(work, f"{n}.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    totals.run_totals(spark, work, folder)
    # After a stop, the remaining rows arrive as further files of each table.
    for n in names:
        _, second = _halves(os.path.join(src, f"{n}.parquet"))
        pq.write_table(second, os.path.join(work, f"{n}_late.parquet"))
    totals.run_totals(spark, work, folder)
    got = {(r.stream, r.year): r.value for r in spark.read.parquet(f"{folder}/totals").collect()}
    want = {(r.stream, r.year): r.value for r in rollup_jobs.stream_year_totals(spark, src).collect()}
    assert got == want
