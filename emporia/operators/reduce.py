"""Reductions to one row per key and exact quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_by: list[str], keep: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order_by`` (compared left to right).

    A null ranks below any value.  Done as ``max(struct(order_by..., keep...))``
    per key, which aggregates partially on the map side (sort-based, as the
    buffer is a struct): a hot key costs one row per map task in the shuffle
    and is never gathered into one window partition.
    """
    fields = list(dict.fromkeys(order_by + keep))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("__best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"__best.{c}").alias(c) for c in keep])


def interpolated_quantiles(values: Column, probs: list[float]) -> Column:
    """Exact quantiles with linear interpolation at position p*(n-1) (an aggregate).

    Spark's ``percentile`` keeps one counter per distinct value and merges them
    across tasks, so its memory follows the number of distinct values (days,
    cents), not the number of rows.
    """
    return F.percentile(values, [float(p) for p in probs])
