"""Storing an intermediate result where every executor can read it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results: the session's ``spark.checkpoint.dir``.

    A session in local mode that names none gets a fresh temporary folder for
    its lifetime.  On a cluster a missing setting is an error, since a folder
    on one machine's disk would be invisible to the others.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="emporia-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_shared_path(spark: SparkSession, name: str) -> str:
    """A path of its own under the shared folder, removed when the driver's JVM ends."""
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from it.

    Used where one intermediate result feeds several branches or rounds, so
    that it is computed once and every branch starts from a plain scan.  One
    pass writes the table, the copy survives the loss of an executor, and the
    scans that read it back get column pruning and file statistics.
    """
    folder = new_shared_path(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
