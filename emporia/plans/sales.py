"""Sales analyses: headline figures, monthly and yearly trends, growth, concentration in time.

Revenue is the sum of item prices of delivered orders (freight excluded).
Orders and persons are counted from order-grain rows, so no distinct count
runs over item lines.  Month-level results hold one row per calendar month of
the data, so windows over them (growth, running totals) are tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import dec2, divide, money, money_per, month_index, pct, to_dec
from emporia.plans.facts import STABLE_START, delivered_order_sales, delivered_orders, item_totals
from emporia.sources.tables import Tables, tables_from


def _since(df: DataFrame, start: str | None) -> DataFrame:
    if start is None:
        return df
    return df.filter(F.col("order_purchase_timestamp") >= F.lit(start).cast("timestamp_ntz"))


def monthly_revenue_cents(t: Tables, start: str | None = None) -> DataFrame:
    """order_month, cents: delivered item revenue per purchase month (no customer join)."""
    sales = _since(delivered_order_sales(t, with_customer=False), start)
    return sales.groupBy("order_month").agg(F.sum("item_cents").alias("cents"))


def _headline(df: DataFrame, *group) -> DataFrame:
    return df.groupBy(*group).agg(
        F.sum("item_cents").alias("cents"),
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("customer_unique_id").alias("total_customers"),
    )


def sales_kpi_summary(spark: SparkSession, source) -> DataFrame:
    """Revenue, orders, persons and average order value over delivered orders with items."""
    t = tables_from(spark, source)
    h = _headline(delivered_order_sales(t))
    return h.select(
        money(F.coalesce("cents", F.lit(0))).alias("total_revenue"),
        "total_orders",
        "total_customers",
        money_per("cents", "total_orders").alias("average_order_value"),
    )


def sales_delivered_orders(spark: SparkSession, source) -> DataFrame:
    """Delivered orders counted in the orders table, items or customer row not required."""
    t = tables_from(spark, source)
    return delivered_orders(t).agg(F.count(F.lit(1)).alias("total_orders"))


def sales_monthly(spark: SparkSession, source) -> DataFrame:
    """Per purchase month: revenue, delivered orders, distinct persons, average order value."""
    t = tables_from(spark, source)
    h = _headline(delivered_order_sales(t), "order_month")
    return h.select(
        "order_month",
        money("cents").alias("revenue"),
        "total_orders",
        "total_customers",
        money_per("cents", "total_orders").alias("average_order_value"),
    )


def sales_yearly(spark: SparkSession, source) -> DataFrame:
    """Per purchase year: revenue, delivered orders, distinct persons, average order value."""
    t = tables_from(spark, source)
    sales = delivered_order_sales(t).withColumn("order_year", F.year("order_purchase_timestamp"))
    h = _headline(sales, "order_year")
    return h.select(
        F.col("order_year").cast("int"),
        money("cents").alias("revenue"),
        "total_orders",
        "total_customers",
        money_per("cents", "total_orders").alias("average_order_value"),
    )


def _with_previous(df: DataFrame, value: str) -> DataFrame:
    """Add the previous present month's value and whether it is the previous calendar month."""
    w = Window.orderBy("order_month")
    return df.withColumn("__prev", F.lag(value).over(w)).withColumn(
        "__adjacent", (month_index("order_month") - F.lag(month_index("order_month")).over(w)) == 1
    )


def sales_mom_revenue(spark: SparkSession, source, start: str = STABLE_START) -> DataFrame:
    """Month-over-month revenue growth from ``start``; null unless the previous row is the previous month."""
    t = tables_from(spark, source)
    m = _with_previous(monthly_revenue_cents(t, start), "cents")
    growth = F.when(F.col("__adjacent"), divide(to_dec(F.col("cents") - F.col("__prev")) * F.lit(100), "__prev"))
    return m.select(
        "order_month",
        money("cents").alias("revenue"),
        money("__prev").alias("previous_month_revenue"),
        dec2(growth, 10).alias("mom_growth_pct"),
    )


def sales_mom_orders(spark: SparkSession, source, start: str = STABLE_START) -> DataFrame:
    """Month-over-month growth of delivered order counts (orders table, items not required)."""
    t = tables_from(spark, source)
    counts = _since(delivered_orders(t), start).groupBy("order_month").agg(F.count(F.lit(1)).alias("total_orders"))
    m = _with_previous(counts, "total_orders")
    growth = F.when(
        F.col("__adjacent"), divide(to_dec(F.col("total_orders") - F.col("__prev")) * F.lit(100), "__prev")
    )
    return m.select(
        "order_month",
        "total_orders",
        F.col("__prev").alias("previous_month_orders"),
        dec2(growth, 10).alias("mom_order_growth_pct"),
    )


def sales_cumulative(spark: SparkSession, source) -> DataFrame:
    """Monthly revenue and the running total over all months, earliest first."""
    t = tables_from(spark, source)
    running = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    m = monthly_revenue_cents(t).withColumn("__run", F.sum("cents").over(running))
    return m.select(
        "order_month", money("cents").alias("monthly_revenue"), money("__run").alias("cumulative_revenue")
    ).orderBy("order_month")


def sales_best_month(spark: SparkSession, source) -> DataFrame:
    """The purchase month with the highest revenue (earliest on ties)."""
    t = tables_from(spark, source)
    m = monthly_revenue_cents(t).orderBy(F.col("cents").desc(), F.col("order_month").asc()).limit(1)
    return m.select("order_month", money("cents").alias("revenue"))


def sales_lowest_month_stable(spark: SparkSession, source, start: str = STABLE_START) -> DataFrame:
    """The purchase month from ``start`` on with the lowest revenue (earliest on ties)."""
    t = tables_from(spark, source)
    m = monthly_revenue_cents(t, start).orderBy(F.col("cents").asc(), F.col("order_month").asc()).limit(1)
    return m.select("order_month", money("cents").alias("revenue"))


def sales_month_contribution(spark: SparkSession, source) -> DataFrame:
    """Each purchase month's percentage of total delivered revenue."""
    t = tables_from(spark, source)
    m = monthly_revenue_cents(t)
    total = m.agg(F.sum("cents").alias("__total"))
    return m.crossJoin(F.broadcast(total)).select(
        "order_month",
        money("cents").alias("revenue"),
        dec2(divide(to_dec("cents") * F.lit(100), to_dec("__total")), 10).alias("revenue_contribution_pct"),
    )


def sales_consistency(spark: SparkSession, source) -> DataFrame:
    """Total delivered revenue versus the sum of monthly revenues; the difference must be 0."""
    t = tables_from(spark, source)
    sales = delivered_order_sales(t, with_customer=False)
    total = sales.agg(F.coalesce(F.sum("item_cents"), F.lit(0)).alias("__total"))
    months = sales.groupBy("order_month").agg(F.sum("item_cents").alias("cents"))
    by_month = months.agg(F.coalesce(F.sum("cents"), F.lit(0)).alias("__months"))
    return total.crossJoin(by_month).select(
        money("__total").alias("total_revenue"),
        money("__months").alias("sum_of_monthly_revenue"),
        money(F.col("__total") - F.col("__months")).alias("difference"),
    )


def orders_items_payments(spark: SparkSession, source) -> DataFrame:
    """Per order: item count and revenue, and payment total, each summed before the join.

    Both sides are reduced to one row per order_id first, so neither multiplies
    the other; a full outer join keeps orders seen on either side.
    """
    t = tables_from(spark, source)
    items = t.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("price").alias("__item_cents")
    )
    pays = t.payments.groupBy("order_id").agg(F.sum("payment_value").alias("__pay_cents"))
    return items.join(pays, "order_id", "full").select(
        "order_id",
        F.coalesce("item_count", F.lit(0)).alias("item_count"),
        money("__item_cents").alias("item_revenue"),
        money("__pay_cents").alias("payment_total"),
    )


def sales_total_revenue(spark: SparkSession, source) -> DataFrame:
    """Sum of item prices of delivered orders (no customer row needed), freight excluded."""
    t = tables_from(spark, source)
    s = delivered_order_sales(t, with_customer=False).agg(F.sum("item_cents").alias("cents"))
    return s.select(money(F.coalesce("cents", F.lit(0))).alias("total_revenue"))


def sales_total_customers(spark: SparkSession, source) -> DataFrame:
    """Distinct persons with a delivered order (items not needed)."""
    from emporia.plans.facts import delivered_person_orders

    t = tables_from(spark, source)
    return delivered_person_orders(t).agg(F.countDistinct("customer_unique_id").alias("total_customers"))


def sales_aov(spark: SparkSession, source) -> DataFrame:
    """Average order value: delivered item revenue / delivered orders having items (not a mean price)."""
    t = tables_from(spark, source)
    s = delivered_order_sales(t, with_customer=False).agg(
        F.sum("item_cents").alias("cents"), F.count(F.lit(1)).alias("orders")
    )
    return s.select(money_per("cents", "orders").alias("average_order_value"))


def payments_by_type_monthly(spark: SparkSession, source) -> DataFrame:
    """Per purchase month and payment type of delivered orders: payments, and what their orders paid and cost in all.

    Payments and items are both summed per order before they meet.  An order paid
    with two types counts in both rows' order totals.
    """
    t = tables_from(spark, source)
    orders = delivered_orders(t).select("order_id", "order_month")
    paid = t.payments.join(orders, "order_id").groupBy("order_id", "order_month", "payment_type").agg(
        F.count(F.lit(1)).alias("records"), F.sum("payment_value").alias("cents"), F.sum("payment_installments").alias("installments")
    )
    # A window over one order holds one row per payment type.
    paid = paid.withColumn("order_cents", F.sum("cents").over(Window.partitionBy("order_id")))
    sums = paid.join(item_totals(t), "order_id", "left").groupBy("order_month", "payment_type").agg(
        F.sum("records").alias("payment_records"),
        F.count(F.lit(1)).alias("paid_orders"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("cents", "installments", "order_cents", "item_cents")],
    )
    return sums.select(
        "order_month",
        "payment_type",
        "payment_records",
        "paid_orders",
        money("cents").alias("payment_value"),
        dec2(divide(to_dec("installments"), to_dec("payment_records")), 10).alias("avg_installments"),
        money("order_cents").alias("order_payment_total"),
        money("item_cents").alias("item_revenue"),
        money(F.col("order_cents") - F.col("item_cents")).alias("difference"),
    )
