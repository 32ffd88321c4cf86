"""Session-level helpers: the shared working folder and scan parallelism."""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without one
    gets a fresh private folder; on a cluster the setting is required.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.sparkContext._jsc.sc().getCheckpointDir()
    if hasattr(path, "isDefined"):
        path = path.get() if path.isDefined() else None
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="quaywise-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job ``name``."""
    return posixpath.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the cluster's shared storage and read back.

    Later steps then start from stored rows: a lost executor costs no earlier
    step, and rows that are read twice are the same both times.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def rows_at_once(spark: SparkSession, most: int) -> Iterator[None]:
    """Python steps of jobs that are started meanwhile get at most so many rows at a time; a smaller setting is left alone."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= most:
        spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def standing_table(spark: SparkSession, root: str, name: str) -> str:
    """Where the table ``name``, derived from the stored tables in ``root``, is kept from run to run."""
    source = hashlib.md5(posixpath.normpath(root).encode()).hexdigest()[:12]
    return posixpath.join(shared_dir(spark), "tables", f"{name}-{source}")


def table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def widen(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores.

    Large inputs already arrive in many splits and are left alone; a small
    file stored as one row group would otherwise run its Python step in a
    single task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
