"""Spark session and storage-location helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "draftlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Executors and the driver must all reach it, so no folder is guessed: a
    session without the setting gets an error that names it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root


_made: set[str] = set()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run's output."""
    path = os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    _made.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`scratch_path` named in this process, once nothing reads it."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this process")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _made.remove(path)


def materialize(df, purpose: str, made: list[str] | None = None):
    """Write ``df`` as Parquet in a new folder below the checkpoint root and read it back.

    This ends the lineage like a checkpoint, but the result is a columnar
    table in the shared folder: scans are vectorised, and a lost executor
    re-reads files instead of recomputing the plan.  The path is added to
    ``made``, for callers that :func:`discard` their tables.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    if made is not None:
        made.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # a known schema needs no job to read it from the files
