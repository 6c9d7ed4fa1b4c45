"""Checks that fail a job at execution time instead of producing wrong rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require(df: DataFrame, condition: F.Column, message: str | F.Column) -> DataFrame:
    """Rows of ``df``; the job fails with ``message`` on any row where ``condition`` is false."""
    return df.filter(F.when(condition, F.lit(True)).otherwise(F.raise_error(F.lit(message))))


def unique_key(df: DataFrame, key: str, what: str) -> DataFrame:
    """``df`` unchanged, failing when ``key`` is null or repeated.

    The duplicate count is a distributed aggregate reduced to one row and
    broadcast back, so the check never gathers keys on one machine.
    """
    dups = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .agg(F.count_if((F.col("__n") > 1) | F.col(key).isNull()).alias("__dups"))
    )
    checked = df.crossJoin(F.broadcast(dups))
    return require(checked, F.col("__dups") == 0, f"{what}: {key} is not unique").drop("__dups")
