"""Shared fact frames the analyses start from.

Item lines are aggregated to order grain (item count, revenue in cents) before
they meet the orders: the aggregate is already hash-partitioned by order_id, so
the join with the orders needs no second shuffle of the items, and every
"distinct orders" measure downstream becomes a plain row count.  Revenue stays
in whole cents (64-bit sums) until the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions import DELIVERED, amount, calendar_days, month_start
from emporia.operators.reduce import latest_per_key
from emporia.plans.clean import product_categories
from emporia.sources.tables import Tables, tables_from

STABLE_START = "2017-01-01"


def delivered_orders(t: Tables) -> DataFrame:
    """Orders whose status is exactly 'delivered', with their purchase month."""
    o = t.shop_orders
    return o.filter(F.col("order_status") == F.lit(DELIVERED)).withColumn(
        "order_month", month_start("order_purchase_timestamp")
    )


def customer_rows(t: Tables) -> DataFrame:
    return t.shop_customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state"
    )


def item_totals(t: Tables) -> DataFrame:
    """One row per order_id of order_items: item_count and item_cents (repeats counted)."""
    return t.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("price").alias("item_cents")
    )


def delivered_order_sales(t: Tables, with_customer: bool = True) -> DataFrame:
    """One row per delivered order that has item lines.

    Columns: order_id, customer_id, order_purchase_timestamp, order_month,
    item_count, item_cents and, when ``with_customer``, the person, city and
    state of its customer row (orders without one are dropped).
    """
    orders = delivered_orders(t).select("order_id", "customer_id", "order_purchase_timestamp", "order_month")
    sales = orders.join(item_totals(t), "order_id")
    if with_customer:
        sales = sales.join(customer_rows(t), "customer_id")
    return sales


def delivered_person_orders(t: Tables) -> DataFrame:
    """Delivered orders with their person (inner join on the customer row); items not needed."""
    orders = delivered_orders(t).select("order_id", "customer_id", "order_purchase_timestamp", "order_month")
    return orders.join(customer_rows(t), "customer_id")


def delivered_item_lines(t: Tables, customer_join: str | None = "left", with_category: bool = True) -> DataFrame:
    """Every item line of a delivered order (repeats kept) with money in currency units.

    ``customer_join``: 'left' keeps items of orders without customer row (person
    null), 'inner' drops them, None skips the customer columns.  The category is
    joined by product_id and is null when the product is unknown.
    """
    orders = delivered_orders(t).select("order_id", "customer_id", "order_purchase_timestamp", "order_month")
    lines = t.order_items.join(orders, "order_id")
    if customer_join is not None:
        lines = lines.join(customer_rows(t), "customer_id", customer_join)
    if with_category:
        lines = lines.join(product_categories(t).select("product_id", "category_name"), "product_id", "left")
    return lines


def delivered_items(spark, source) -> DataFrame:
    """The shared sales fact: each item line of a delivered order with person, month and category."""
    t = tables_from(spark, source)
    return delivered_item_lines(t, "left").select(
        "order_id",
        "order_item_id",
        "product_id",
        "customer_unique_id",
        "customer_state",
        "order_purchase_timestamp",
        "order_month",
        "category_name",
        amount("price").alias("price"),
        amount("freight_value").alias("freight_value"),
    )


def deliveries(t: Tables) -> DataFrame:
    """Delivered orders with purchase and customer-delivery timestamps (valid deliveries).

    delivery_days counts calendar-day boundaries from purchase to delivery;
    is_on_time compares full timestamps (delivered <= estimated).
    """
    return (
        delivered_orders(t)
        .filter(F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull())
        .withColumn("delivery_days", calendar_days("order_purchase_timestamp", "order_delivered_customer_date"))
        .withColumn(
            "is_on_time", F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")
        )
    )


def latest_review_per_order(t: Tables) -> DataFrame:
    """One review per order_id: latest answer, then latest creation, then greatest review_id."""
    return latest_per_key(
        t.reviews,
        "order_id",
        ["review_answer_timestamp", "review_creation_date", "review_id", "review_score"],
        ["review_id", "review_score", "review_creation_date", "review_answer_timestamp"],
    )


def latest_reviews(spark, source) -> DataFrame:
    """Reviews reduced to one per order by the latest-answer rule (orphan orders included)."""
    return latest_review_per_order(tables_from(spark, source))
