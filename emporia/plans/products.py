"""Product and category analyses over delivered item lines.

Item lines of delivered orders are first reduced to (product_id, order_id)
rows -- an order often repeats one product over several lines -- and only
then meet the product table for the category.  A product absent from the
product table keeps a null category, which forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import DELIVERED, dec2, divide, money, money_per, to_dec
from emporia.plans.clean import product_categories
from emporia.plans.customers import top_share
from emporia.sources.tables import Tables, tables_from


def product_order_pairs(t: Tables) -> DataFrame:
    """product_id, order_id, units, cents for delivered orders."""
    delivered = t.shop_orders.filter(F.col("order_status") == F.lit(DELIVERED)).select("order_id")
    lines = t.order_items.join(delivered, "order_id", "left_semi")
    return lines.groupBy("product_id", "order_id").agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("cents"))


def with_category(t: Tables, products: DataFrame) -> DataFrame:
    """``products`` with the category of each product_id, null for unknown products."""
    return products.join(product_categories(t).select("product_id", "category_name"), "product_id", "left")


def delivered_product_orders(t: Tables) -> DataFrame:
    """``product_order_pairs`` with the product's category."""
    return with_category(t, product_order_pairs(t))


def category_measures(t: Tables) -> DataFrame:
    """Per category: products_sold, units_sold, total_orders, cents."""
    return delivered_product_orders(t).groupBy("category_name").agg(
        F.countDistinct("product_id").alias("products_sold"),
        F.sum("units").alias("units_sold"),
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("cents").alias("cents"),
    )


def top_products(t: Tables, n: int, *order: str) -> DataFrame:
    """The ``n`` products with the highest values of ``order`` (ties by product_id), with category and measures.

    Products are summed before they meet their categories, so the join sees
    ``n`` rows, however many item lines a product has.
    """
    sums = product_order_pairs(t).groupBy("product_id").agg(
        F.sum("units").alias("units_sold"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("cents").alias("cents"),
    )
    by = [*[F.col(c).desc() for c in order], F.col("product_id").asc()]
    return with_category(t, sums.orderBy(*by).limit(n)).orderBy(*by).limit(n)


def prod_kpis(spark: SparkSession, source) -> DataFrame:
    """Distinct products and categories sold, units, average item price and revenue."""
    t = tables_from(spark, source)
    k = delivered_product_orders(t).agg(
        F.countDistinct("product_id").alias("products_sold"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units_sold"),
        F.countDistinct("category_name").alias("categories_sold"),
        F.sum("cents").alias("cents"),
    )
    return k.select(
        "products_sold",
        "units_sold",
        "categories_sold",
        money_per("cents", "units_sold").alias("average_item_price"),
        money(F.coalesce("cents", F.lit(0))).alias("total_revenue"),
    )


def cat_performance(spark: SparkSession, source) -> DataFrame:
    """Per category: products, units, orders, revenue, average item price, revenue per order."""
    t = tables_from(spark, source)
    return category_measures(t).select(
        "category_name",
        "products_sold",
        "units_sold",
        "total_orders",
        money("cents").alias("revenue"),
        money_per("cents", "units_sold").alias("average_item_price"),
        money_per("cents", "total_orders").alias("revenue_per_order"),
    ).orderBy(F.col("revenue").desc(), F.col("category_name").asc_nulls_last())


def cat_top10_revenue(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The ``n`` categories with the highest revenue (ties by name, null last)."""
    t = tables_from(spark, source)
    top = category_measures(t).orderBy(F.col("cents").desc(), F.col("category_name").asc_nulls_last()).limit(n)
    return top.select("category_name", "units_sold", "total_orders", money("cents").alias("revenue"))


def cat_top10_units(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The ``n`` categories with the most units (ties by revenue, then name, null last)."""
    t = tables_from(spark, source)
    top = category_measures(t).orderBy(
        F.col("units_sold").desc(), F.col("cents").desc(), F.col("category_name").asc_nulls_last()
    ).limit(n)
    return top.select(
        "category_name",
        "units_sold",
        "total_orders",
        money("cents").alias("revenue"),
        money_per("cents", "units_sold").alias("average_item_price"),
    )


def cat_contribution(spark: SparkSession, source) -> DataFrame:
    """Each category's revenue share and the running share from the largest down.

    Categories are a bounded list, so the running sum is a window over a
    handful of rows.
    """
    from pyspark.sql import Window

    t = tables_from(spark, source)
    c = category_measures(t).select("category_name", "cents")
    total = c.agg(F.sum("cents").alias("__total"))
    running = Window.orderBy(F.col("cents").desc(), F.col("category_name").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    c = c.crossJoin(F.broadcast(total)).withColumn("__run", F.sum("cents").over(running))
    return c.select(
        "category_name",
        money("cents").alias("revenue"),
        dec2(divide(to_dec("cents") * F.lit(100), to_dec("__total")), 10).alias("revenue_share_pct"),
        dec2(divide(to_dec("__run") * F.lit(100), to_dec("__total")), 10).alias("cumulative_revenue_share_pct"),
    ).orderBy(F.col("revenue").desc(), F.col("category_name").asc_nulls_last())


def _product_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "product_id",
        "category_name",
        "units_sold",
        "total_orders",
        money("cents").alias("revenue"),
        money_per("cents", "units_sold").alias("average_item_price"),
    )


def prod_top20_revenue(spark: SparkSession, source, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest revenue (ties by product_id)."""
    t = tables_from(spark, source)
    return _product_rows(top_products(t, n, "cents"))


def prod_top20_units(spark: SparkSession, source, n: int = 20) -> DataFrame:
    """The ``n`` products with the most units (ties by revenue, then product_id)."""
    t = tables_from(spark, source)
    return _product_rows(top_products(t, n, "units_sold", "cents"))


def _product_cents(t: Tables) -> DataFrame:
    delivered = t.shop_orders.filter(F.col("order_status") == F.lit(DELIVERED)).select("order_id")
    lines = t.order_items.join(delivered, "order_id", "left_semi")
    return lines.groupBy("product_id").agg(F.sum("price").alias("cents"))


def prod_top20_share(spark: SparkSession, source, n: int = 20) -> DataFrame:
    """Share of delivered item revenue held by the ``n`` highest-revenue products."""
    t = tables_from(spark, source)
    s = top_share(_product_cents(t), "product_id", n)
    return s.select(
        money(F.coalesce("__top", F.lit(0))).alias("top_20_product_revenue"),
        money(F.coalesce("__total", F.lit(0))).alias("total_revenue"),
        dec2(divide(to_dec("__top") * F.lit(100), to_dec("__total")), 10).alias("top_20_revenue_share_pct"),
    )


def prod_consistency(spark: SparkSession, source) -> DataFrame:
    """Distinct products sold and the sum of their revenues."""
    t = tables_from(spark, source)
    p = _product_cents(t).agg(F.count(F.lit(1)).alias("products_sold"), F.sum("cents").alias("cents"))
    return p.select("products_sold", money(F.coalesce("cents", F.lit(0))).alias("total_revenue"))
