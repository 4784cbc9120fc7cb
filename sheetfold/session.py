"""Spark session settings the jobs rely on, shared folders and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.sheetfold.output.dir"

# Settings every job assumes: adaptive execution (runtime broadcast of small join
# sides, skew splitting, partition coalescing), UTC timestamps and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "sheetfold", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's default settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Only a session that runs in one process on one machine gets a folder of its own where
    the setting is missing; on a cluster, executors could not read each other's files there.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        master = sc.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sheetfold-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder where jobs write their tables: the output setting if given, else a folder
    under the shared checkpoint folder."""
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    return d.rstrip("/") if d else checkpoint_dir(spark) + "/sheetfold-output"


class Scratch:
    """Intermediate tables of one job, in a new folder under the shared checkpoint folder.

    Storing a table cuts its lineage, so a lost executor does not recompute it, and gives
    the planner its real size: joins against it are broadcast only while it is below the
    broadcast threshold and are sort-merge joins beyond it.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/sheetfold-stage/{job}-{uuid.uuid4().hex}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Compute ``df`` once, write it as Parquet and read it back."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables this object stored, once nothing reads them any more; all without names."""
        for path in [f"{self.root}/{n}" for n in names] or [self.root]:
            p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Store one intermediate table and read it back (see ``Scratch``)."""
    return Scratch(df.sparkSession, name).store(df, name)
