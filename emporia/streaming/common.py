"""Helpers shared by the streaming jobs: file streams and idempotent partition writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emporia.sources.store import default_base, new_run_folder


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in folder ``path`` (or the single export file ``path``)."""
    p, fs = _fs_path(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        parent = p.getParent().toString()
        name = p.getName()
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def overwrite_partitions(df: DataFrame, folder: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` under ``folder`` (others untouched).

    Re-running the same write replaces the same partitions with the same rows,
    which makes a replayed micro-batch harmless.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(folder)
    )


def job_folder(spark: SparkSession, folder: str | None, name: str) -> str:
    """The folder of a streaming job: the given one (to resume) or a new one under the warehouse."""
    return folder or new_run_folder(default_base(spark, name))
