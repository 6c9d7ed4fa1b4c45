"""Generic data-quality operators, each one distributed aggregation or anti join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_duplicates(df: DataFrame, keys: list[str], count_name: str = "duplicate_count") -> DataFrame:
    """Key values held by two or more rows, with the number of rows holding them.

    A partial aggregation per key (map-side combine) followed by one shuffle on
    the key; a hot key costs one row per map task, not one row per record.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, total_rows, missing_rows.

    All columns are counted in a single pass (one aggregate with a conditional
    count per column); the one-row result is then unpivoted.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__total")] + [
        F.count_if(F.col(c).isNull()).alias(f"__m{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("pos"), F.col(f"__m{i}").alias("missing"))
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.col("__total").alias("total_rows"), F.inline(pairs)).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "pos",
        "total_rows",
        F.col("missing").alias("missing_rows"),
    )


def conditional_counts(df: DataFrame, checks: dict[str, Column], name_col: str, count_col: str) -> DataFrame:
    """One row per named predicate with the number of rows where it holds (nulls do not hold).

    Every predicate is counted in the same single scan of ``df``.
    """
    names = list(checks)
    wide = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"__c{i}") for i, pred in enumerate(checks.values())])
    pairs = F.array(
        *[F.struct(F.lit(n).alias(name_col), F.col(f"__c{i}").alias(count_col)) for i, n in enumerate(names)]
    )
    return wide.select(F.inline(pairs))


def orphan_count(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, check_name: str) -> DataFrame:
    """Rows of ``child`` whose key matches no ``parent`` key (a null key is an orphan).

    An anti join needs no distinct parent keys, and without that step adaptive
    execution can split a key that holds much of the child rows.
    """
    parents = parent.select(F.col(parent_key).alias("__pk"))
    orphans = child.join(parents, F.col(child_key) == F.col("__pk"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
        F.lit(check_name).alias("check_name"), "orphan_rows"
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
