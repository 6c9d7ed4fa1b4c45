"""Star-schema tables for the dashboard, the dashboard's slicer queries and the KPI reconciliation.

Dimensions: date, customers, products.  Facts: orders, order items (money in
currency units, purchase month) and reviews (one per order).  The two
order-level facts are stored partitioned by purchase month so dashboard
date slicers prune whole partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import DELIVERED, amount, calendar_days, dec2, divide, money, money_per, month_start, pct, to_dec
from emporia.operators.checks import union_all
from emporia.plans.clean import product_categories
from emporia.plans.facts import (
    customer_rows,
    deliveries,
    delivered_item_lines,
    delivered_order_sales,
    latest_review_per_order,
)
from emporia.sources.store import default_base, mark_complete, new_run_folder, write_snapshot
from emporia.sources.tables import Tables, tables_from

# --- dimensions and facts ------------------------------------------------------


def date_dimension(t: Tables) -> DataFrame:
    """One row per day between the first and last purchase date (the span of the data)."""
    bounds = t.shop_orders.agg(
        F.min(F.to_date("order_purchase_timestamp")).alias("__a"), F.max(F.to_date("order_purchase_timestamp")).alias("__b")
    )
    days = bounds.select(F.explode(F.sequence("__a", "__b")).alias("date"))
    return days.select(
        "date",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        F.trunc("date", "MM").alias("month_start"),
        F.date_format("date", "EEEE").alias("day_of_week"),
    )


def customer_dimension(t: Tables) -> DataFrame:
    return t.shop_customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state", "customer_zip_code_prefix"
    )


def product_dimension(t: Tables) -> DataFrame:
    return product_categories(t)


def order_fact(t: Tables) -> DataFrame:
    o = t.shop_orders
    has_delivery = F.col("order_delivered_customer_date").isNotNull()
    return o.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        F.to_date("order_purchase_timestamp").alias("order_purchase_date"),
        month_start("order_purchase_timestamp").alias("order_month"),
        F.when(has_delivery, calendar_days("order_purchase_timestamp", "order_delivered_customer_date")).alias(
            "delivery_days"
        ),
        F.when(has_delivery, F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")).alias(
            "is_on_time"
        ),
    )


def order_item_fact(t: Tables) -> DataFrame:
    months = t.shop_orders.select("order_id", month_start("order_purchase_timestamp").alias("order_month"))
    return t.order_items.join(months, "order_id", "left").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        amount("price").alias("price"),
        amount("freight_value").alias("freight_value"),
        "order_month",
    )


def dim_date(spark: SparkSession, source) -> DataFrame:
    """Calendar days from the first to the last purchase date, with year, month and weekday."""
    return date_dimension(tables_from(spark, source))


def dim_customers(spark: SparkSession, source) -> DataFrame:
    """Customer dimension keyed by customer_id, values as stored."""
    return customer_dimension(tables_from(spark, source))


def dim_products(spark: SparkSession, source) -> DataFrame:
    """Product dimension with the readable category."""
    return product_dimension(tables_from(spark, source))


def stored_by_month(spark: SparkSession, fact: DataFrame, name: str) -> DataFrame:
    """Write ``fact`` partitioned by ``order_month`` as a new run under the warehouse folder and read it back."""
    run = new_run_folder(default_base(spark, f"emporia_{name}"))
    folder = write_snapshot(fact, f"{run}/{name}", ["order_month"])
    mark_complete(spark, run)
    return spark.read.schema(fact.schema).parquet(folder).select(*fact.columns)


def fact_orders(spark: SparkSession, source) -> DataFrame:
    """One row per order with purchase date and month, delivery days and on-time flag; stored by month."""
    return stored_by_month(spark, order_fact(tables_from(spark, source)), "fact_orders")


def fact_order_items(spark: SparkSession, source) -> DataFrame:
    """Every item line with money in currency units and its order's purchase month; stored by month."""
    return stored_by_month(spark, order_item_fact(tables_from(spark, source)), "fact_order_items")


def fact_reviews(spark: SparkSession, source) -> DataFrame:
    """One review per order, the latest by the reduction rule."""
    return latest_review_per_order(tables_from(spark, source))


def refresh_reporting_marts(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write the six star-schema tables as a new complete snapshot; report rows written per table.

    ``target`` is the base folder of the marts (default: ``emporia_marts`` in
    Spark's warehouse folder).  Each run writes a new ``run=...`` folder with
    all six tables and marks it as complete at the end.  ``store.read_current``
    opens the newest complete one, so a rerun replaces what readers see, and a run
    that stops halfway is never read.  Facts are partitioned by ``order_month``.
    """
    t = tables_from(spark, source)
    run = new_run_folder(target or default_base(spark, "emporia_marts"))
    marts = [
        ("dim_date", date_dimension(t), None),
        ("dim_customers", customer_dimension(t), None),
        ("dim_products", product_dimension(t), None),
        ("fact_orders", order_fact(t), ["order_month"]),
        ("fact_order_items", order_item_fact(t), ["order_month"]),
        ("fact_reviews", latest_review_per_order(t), None),
    ]
    counts = []
    for name, df, parts in marts:
        folder = write_snapshot(df, f"{run}/{name}", parts)
        counts.append(
            spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("mart_name"), "row_count"
            )
        )
    mark_complete(spark, run)
    return union_all(counts)


# --- dashboard -----------------------------------------------------------------


def _date_filter(df: DataFrame, date_from, date_to) -> DataFrame:
    d = F.to_date("order_purchase_timestamp")
    if date_from is not None:
        df = df.filter(d >= F.lit(date_from).cast("date"))
    if date_to is not None:
        df = df.filter(d <= F.lit(date_to).cast("date"))
    return df


def sliced_sales(t: Tables, category=None, state=None, date_from=None, date_to=None) -> DataFrame:
    """Order-grain delivered sales under the slicers: order_id, person, state, month, cents.

    Without a category slicer the order-grain fact is used directly; with one,
    item lines of that category are summed per order first.
    """
    if category is None:
        sales = delivered_order_sales(t)
    else:
        lines = delivered_item_lines(t, "inner").filter(F.col("category_name") == F.lit(category))
        sales = lines.groupBy(
            "order_id", "customer_unique_id", "customer_state", "order_purchase_timestamp", "order_month"
        ).agg(F.sum("price").alias("item_cents"))
    if state is not None:
        sales = sales.filter(F.col("customer_state") == F.lit(state))
    return _date_filter(sales, date_from, date_to)


def dashboard_kpis(spark: SparkSession, source, category=None, state=None, date_from=None, date_to=None) -> DataFrame:
    """Revenue, orders, persons and average order value under the category, state and date slicers."""
    s = sliced_sales(tables_from(spark, source), category, state, date_from, date_to)
    k = s.agg(
        F.sum("item_cents").alias("cents"),
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("customer_unique_id").alias("unique_customers"),
    )
    return k.select(
        money(F.coalesce("cents", F.lit(0))).alias("total_revenue"),
        "total_orders",
        "unique_customers",
        money_per("cents", "total_orders").alias("average_order_value"),
    )


def dashboard_monthly(spark: SparkSession, source, category=None, state=None, date_from=None, date_to=None) -> DataFrame:
    """Monthly revenue and orders under the slicers."""
    s = sliced_sales(tables_from(spark, source), category, state, date_from, date_to)
    m = s.groupBy("order_month").agg(F.sum("item_cents").alias("cents"), F.count(F.lit(1)).alias("total_orders"))
    return m.select("order_month", money("cents").alias("revenue"), "total_orders").orderBy("order_month")


def dashboard_top10_states(
    spark: SparkSession, source, category=None, state=None, date_from=None, date_to=None, n: int = 10
) -> DataFrame:
    """Top ``n`` customer states by revenue under the slicers."""
    s = sliced_sales(tables_from(spark, source), category, state, date_from, date_to)
    g = s.groupBy("customer_state").agg(F.sum("item_cents").alias("cents"), F.count(F.lit(1)).alias("total_orders"))
    top = g.orderBy(F.col("cents").desc(), F.col("customer_state").asc_nulls_last()).limit(n)
    return top.select("customer_state", money("cents").alias("revenue"), "total_orders")


def dashboard_top10_categories(
    spark: SparkSession, source, category=None, state=None, date_from=None, date_to=None, n: int = 10
) -> DataFrame:
    """Top ``n`` categories by revenue under the slicers (unknown products form a null group)."""
    t = tables_from(spark, source)
    lines = delivered_item_lines(t, "inner")
    if category is not None:
        lines = lines.filter(F.col("category_name") == F.lit(category))
    if state is not None:
        lines = lines.filter(F.col("customer_state") == F.lit(state))
    lines = _date_filter(lines, date_from, date_to)
    g = lines.groupBy("category_name").agg(F.sum("price").alias("cents"), F.count(F.lit(1)).alias("units_sold"))
    top = g.orderBy(F.col("cents").desc(), F.col("category_name").asc_nulls_last()).limit(n)
    return top.select("category_name", money("cents").alias("revenue"), "units_sold")


def dashboard_delivery(spark: SparkSession, source, state=None, date_from=None, date_to=None) -> DataFrame:
    """On-time rate, average delivery days and average latest review score under state and date slicers."""
    t = tables_from(spark, source)
    d = deliveries(t).join(customer_rows(t).select("customer_id", "customer_state"), "customer_id")
    if state is not None:
        d = d.filter(F.col("customer_state") == F.lit(state))
    d = _date_filter(d, date_from, date_to)
    d = d.join(latest_review_per_order(t).select("order_id", "review_score"), "order_id", "left")
    k = d.agg(
        F.count(F.lit(1)).alias("valid_delivered_orders"),
        F.count_if(F.col("is_on_time")).alias("__on_time"),
        F.sum("delivery_days").alias("__days"),
        F.sum("review_score").alias("__score"),
        F.count("review_score").alias("__reviewed"),
    )
    return k.select(
        "valid_delivered_orders",
        pct("__on_time", "valid_delivered_orders").alias("on_time_rate_pct"),
        dec2(divide(to_dec("__days"), "valid_delivered_orders"), 10).alias("avg_delivery_days"),
        dec2(divide(to_dec("__score"), "__reviewed"), 10).alias("avg_review_score"),
    )


# --- reconciliation --------------------------------------------------------------


def kpi_reconciliation(spark: SparkSession, source) -> DataFrame:
    """The same totals rebuilt from month, customer, product and category grain must agree.

    Item lines are summed per order and product once.  These sums are counted under their
    month, person and product together, and the categories are built from the product
    sums, so no line meets its category.  Every figure is an exact integer (cents or
    counts), so equality is exact.
    """
    t = tables_from(spark, source)
    delivered = t.shop_orders.filter(F.col("order_status") == F.lit(DELIVERED))
    orders = delivered.select("order_id", "customer_id", month_start("order_purchase_timestamp").alias("month"))
    orders = orders.join(customer_rows(t).select("customer_id", "customer_unique_id", F.lit(True).alias("known")), "customer_id", "left")
    cells = t.order_items.groupBy("order_id", "product_id").agg(F.sum("price").alias("cents")).join(orders, "order_id")

    grains = {"month_revenue": F.col("month").cast("string"), "customer_revenue": F.col("customer_unique_id"), "product_revenue": F.col("product_id")}
    keys = F.array(*[F.struct(F.lit(name).alias("check_name"), key.alias("key")) for name, key in grains.items()])
    counted = cells.select("cents", "known", F.inline(keys)).where("check_name <> 'customer_revenue' or known")
    groups = counted.groupBy("check_name", "key").agg(F.sum("cents").alias("cents"))
    categories = (
        groups.where("check_name = 'product_revenue'")
        .join(product_categories(t).select("product_id", "category_name"), F.col("key") == F.col("product_id"), "left")
        .groupBy(F.lit("category_revenue").alias("check_name"), F.col("category_name").alias("key"))
        .agg(F.sum("cents").alias("cents"))
    )
    names = spark.createDataFrame([(name,) for name in [*grains, "category_revenue"]], "name string")
    observed = groups.unionByName(categories).groupBy("check_name").agg(F.sum("cents").alias("o"))
    totals = cells.agg(F.sum("cents").alias("all"), F.sum(F.when(F.col("known"), F.col("cents"))).alias("known"))
    expected = F.when(F.col("name") == "customer_revenue", F.col("known")).otherwise(F.col("all"))
    revenue = names.join(observed, F.col("name") == F.col("check_name"), "left").crossJoin(F.broadcast(totals)).select(
        F.col("name").alias("check_name"), money(F.coalesce(expected, F.lit(0))).alias("expected_value"), money(F.coalesce("o", F.lit(0))).alias("observed_value")
    )
    split = deliveries(t).agg(
        F.count(F.lit(1)).cast("decimal(18,2)").alias("expected_value"),
        (F.count_if(F.col("is_on_time")) + F.count_if(~F.col("is_on_time"))).cast("decimal(18,2)").alias("observed_value"),
    )
    checks = revenue.unionByName(split.select(F.lit("delivery_split").alias("check_name"), "*"))
    return checks.withColumn("is_equal", F.col("expected_value") == F.col("observed_value"))
