"""Connected components of a large graph by repeatedly replacing edges with stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.lineage import materialize


def _to_smallest(edges: DataFrame, keep) -> DataFrame:
    """Connect neighbours of each ``a`` to the smallest node among them and ``a``; ``keep`` says which."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(smallest, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long) but the roots; the root is a component's smallest node.

    Each round first links the larger neighbours of every node to its smallest
    neighbour, then the smaller ones, which at least halves the distance to the
    root.  Every round starts from a stored table and ends when nothing changes,
    which two sums over all edges tell.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, F.col("b") > F.col("a")).where("a <> b").distinct()
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        smallest = down.groupBy("a").agg(F.min("b").alias("b"))
        linked = _to_smallest(down, F.lit(True)).where("a <> b")
        edges = materialize(linked.union(smallest).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
