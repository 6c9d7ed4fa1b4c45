"""Writing tables as immutable snapshots under a base folder.

Each run writes complete new tables into a fresh folder
``<base>/<run_id>/<table>``; nothing earlier is modified or removed, so a
rerun never appends copies to an earlier result and a failed run leaves the
previous snapshot intact.  A run that has written all its tables is marked as
complete; readers take the newest marked run.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession


COMPLETE = "_COMPLETE"


def default_base(spark: SparkSession, name: str) -> str:
    """``<spark.sql.warehouse.dir>/<name>``: Spark's own location for stored tables."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def new_run_folder(base: str) -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet into the not yet existing ``folder`` (fails if it exists).

    Rows are brought together by ``partition_by`` first, large partitions split,
    so that no task writes a small file for every partition.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(folder)
    return folder


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def mark_complete(spark: SparkSession, run: str) -> None:
    """Make ``run`` visible to readers, once all its tables are written."""
    path, fs = _file_system(spark, f"{run}/{COMPLETE}")
    fs.create(path).close()


def latest_run_folder(spark: SparkSession, base: str) -> str | None:
    """The newest ``run=`` folder under ``base`` that is marked as complete, or None."""
    pattern, fs = _file_system(spark, f"{base.rstrip('/')}/run=*/{COMPLETE}")
    runs = [s.getPath().getParent().getName() for s in fs.globStatus(pattern) or []]
    return f"{base.rstrip('/')}/{max(runs)}" if runs else None


def complete_runs(spark: SparkSession, base: str) -> list[str]:
    """All ``run=`` folders that are marked as complete; ``base`` may hold wildcards."""
    pattern, fs = _file_system(spark, f"{base.rstrip('/')}/run=*/{COMPLETE}")
    return sorted(s.getPath().getParent().toString() for s in fs.globStatus(pattern) or [])


def read_current(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` of the newest complete run under ``base``."""
    run = latest_run_folder(spark, base)
    if run is None:
        raise FileNotFoundError(f"no complete run under {base}")
    return spark.read.parquet(f"{run}/{name}")
