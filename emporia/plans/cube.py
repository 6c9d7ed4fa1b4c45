"""The dashboard's headline figures, computed ahead for every choice of month, state and category.

A choice sets each of the three slicers to one value or leaves it unset.  Revenue adds up
over choices; orders and persons do not, as one may have several categories or months.
So the distinct (month, state, category) of each order and each person are gathered
first, which the calendar and the two lists bound, and every order or person then counts once in
each choice that its set meets.  Item lines are never multiplied by the eight choices.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import DELIVERED, dec2, divide
from emporia.operators.lineage import materialize
from emporia.plans.marts import refresh_reporting_marts
from emporia.sources.store import default_base, mark_complete, new_run_folder, read_current, write_snapshot

SLICERS = ("order_month", "customer_state", "category_name")


def choices(cell: Column) -> Column:
    """The up to eight choices that a (month, state, category) falls under, with ``chosen`` telling the slicers set.

    A value that is missing cannot be chosen, so it counts only where its slicer is not set.
    """
    found = []
    for chosen in range(1 << len(SLICERS)):
        is_set = [bool(chosen >> i & 1) for i in range(len(SLICERS))]
        values = [(cell[s] if on else F.when(F.lit(False), cell[s])).alias(s) for s, on in zip(SLICERS, is_set)]
        present = F.lit(True)
        for s, on in zip(SLICERS, is_set):
            present = present & cell[s].isNotNull() if on else present
        found.append(F.when(present, F.struct(*values, F.lit(chosen).alias("chosen"))))
    return F.array_compact(F.array(*found))


def members_per_choice(sales: DataFrame, member: str, name: str) -> DataFrame:
    """How many distinct values of ``member`` each choice has."""
    sets = sales.where(F.col(member).isNotNull()).groupBy(member).agg(F.collect_set(F.struct(*SLICERS)).alias("cells"))
    each = sets.select(F.explode(F.array_distinct(F.flatten(F.transform("cells", choices)))).alias("choice"))
    return each.groupBy("choice").agg(F.count(F.lit(1)).alias(name))


def sales_cube(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, orders, persons and order value of delivered sales per choice, from the reporting tables."""
    sold = orders.where(F.col("order_status") == DELIVERED).select("order_id", "customer_id", "order_month")
    sold = sold.join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    lines = items.select("order_id", "product_id", "price").join(sold, "order_id")
    lines = lines.join(products.select("product_id", "category_name"), "product_id", "left")
    sales = materialize(lines.groupBy("order_id", "customer_unique_id", *SLICERS).agg(F.sum("price").alias("price")))
    cells = sales.groupBy(*SLICERS).agg(F.sum("price").alias("price"))
    revenue = cells.select(F.explode(choices(F.struct(*SLICERS))).alias("choice"), "price").groupBy("choice").agg(F.sum("price").alias("total_revenue"))
    counts = members_per_choice(sales, "order_id", "total_orders"), members_per_choice(sales, "customer_unique_id", "unique_customers")
    parts = revenue.unionByName(counts[0], allowMissingColumns=True).unionByName(counts[1], allowMissingColumns=True)
    figures = parts.groupBy("choice").agg(*[F.max(c).alias(c) for c in ("total_revenue", "total_orders", "unique_customers")])
    return figures.select(
        "choice.*",
        F.col("total_revenue").cast("decimal(18,2)").alias("total_revenue"),
        "total_orders",
        F.coalesce("unique_customers", F.lit(0)).alias("unique_customers"),
        dec2(divide("total_revenue", "total_orders")).alias("average_order_value"),
    ).drop("chosen")


def store_cube(spark: SparkSession, marts: str, target: str) -> DataFrame:
    """Compute the cube from the newest reporting tables under ``marts`` and store it under ``target`` for the dashboard."""
    tables = [read_current(spark, marts, name) for name in ("fact_orders", "fact_order_items", "dim_customers", "dim_products")]
    run = new_run_folder(target)
    folder = write_snapshot(sales_cube(*tables), f"{run}/dashboard_cube")
    mark_complete(spark, run)
    return spark.read.parquet(folder)


def dashboard_cube(spark: SparkSession, source, marts: str | None = None, target: str | None = None) -> DataFrame:
    """Headline figures for every choice of month, state and category; null means that the slicer is not set.

    ``marts`` is the base folder of stored reporting tables.  Without it they are
    refreshed from the export ``source`` first, in a folder of their own.
    """
    if marts is None:
        marts = f"{default_base(spark, 'emporia_marts')}-{uuid.uuid4().hex}"
        refresh_reporting_marts(spark, source, target=marts)
    return store_cube(spark, marts, target or default_base(spark, "emporia_cube"))
