"""Delivery operations: speed, punctuality, lateness, trends and review scores.

A valid delivery is a delivered order with purchase and customer-delivery
timestamps.  Days are calendar-day boundaries (time of day ignored); on time
compares full timestamps, so a delivery at 01:00 on the estimated day is late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import calendar_days, dec2, divide, month_start, pct, to_dec
from emporia.plans.facts import customer_rows, delivered_orders, deliveries, latest_review_per_order
from emporia.sources.tables import tables_from

ON_TIME, LATE = "On Time", "Late"


def _status() -> F.Column:
    return F.when(F.col("is_on_time"), F.lit(ON_TIME)).otherwise(F.lit(LATE))


def _avg2(c) -> F.Column:
    return dec2(divide(to_dec(F.sum(c)), F.count(c)), 10)


def ops_delivery_kpis(spark: SparkSession, source) -> DataFrame:
    """Valid deliveries: count, average, minimum and maximum delivery days."""
    d = deliveries(tables_from(spark, source))
    return d.agg(
        F.count(F.lit(1)).alias("valid_delivered_orders"),
        _avg2("delivery_days").alias("avg_delivery_days"),
        F.min("delivery_days").cast("int").alias("min_delivery_days"),
        F.max("delivery_days").cast("int").alias("max_delivery_days"),
    )


def ops_on_time(spark: SparkSession, source) -> DataFrame:
    """Valid deliveries on time versus late, with their share."""
    d = deliveries(tables_from(spark, source))
    g = d.groupBy(_status().alias("delivery_status")).agg(F.count(F.lit(1)).alias("total_orders"))
    total = g.agg(F.sum("total_orders").alias("__valid"))
    return g.crossJoin(F.broadcast(total)).select(
        "delivery_status", "total_orders", pct("total_orders", "__valid").alias("order_share_pct")
    )


def ops_late_severity(spark: SparkSession, source) -> DataFrame:
    """Late deliveries: count, average and maximum calendar days past the estimate."""
    d = deliveries(tables_from(spark, source)).filter(~F.col("is_on_time"))
    d = d.withColumn("late_days", calendar_days("order_estimated_delivery_date", "order_delivered_customer_date"))
    return d.agg(
        F.count(F.lit(1)).alias("late_orders"),
        _avg2("late_days").alias("avg_late_days"),
        F.max("late_days").cast("int").alias("max_late_days"),
    )


def ops_monthly(spark: SparkSession, source) -> DataFrame:
    """Per purchase month: valid deliveries, average days, on-time and late counts, on-time rate."""
    d = deliveries(tables_from(spark, source))
    g = d.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("valid_delivered_orders"),
        _avg2("delivery_days").alias("avg_delivery_days"),
        F.count_if(F.col("is_on_time")).alias("on_time_orders"),
        F.count_if(~F.col("is_on_time")).alias("late_orders"),
    )
    return g.withColumn("on_time_rate_pct", pct("on_time_orders", "valid_delivered_orders")).orderBy("order_month")


def ops_by_state(spark: SparkSession, source) -> DataFrame:
    """Per customer state: valid deliveries, average days, late orders, on-time rate (worst first)."""
    t = tables_from(spark, source)
    d = deliveries(t).join(customer_rows(t).select("customer_id", "customer_state"), "customer_id")
    g = d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("valid_delivered_orders"),
        _avg2("delivery_days").alias("avg_delivery_days"),
        F.count_if(~F.col("is_on_time")).alias("late_orders"),
        F.count_if(F.col("is_on_time")).alias("__on_time"),
    )
    return g.select(
        "customer_state",
        "valid_delivered_orders",
        "avg_delivery_days",
        "late_orders",
        pct("__on_time", "valid_delivered_orders").alias("on_time_rate_pct"),
    ).orderBy(F.col("on_time_rate_pct").asc(), "customer_state")


def ops_review_by_status(spark: SparkSession, source) -> DataFrame:
    """Latest-review scores of on-time versus late deliveries (unreviewed orders left out)."""
    t = tables_from(spark, source)
    reviews = latest_review_per_order(t).select("order_id", "review_score")
    d = deliveries(t).join(reviews, "order_id")
    g = d.groupBy(_status().alias("delivery_status")).agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        _avg2("review_score").alias("avg_review_score"),
        F.count_if(F.col("review_score") >= 4).alias("__positive"),
    )
    return g.select(
        "delivery_status", "reviewed_orders", "avg_review_score",
        pct("__positive", "reviewed_orders").alias("positive_review_rate_pct"),
    )


def ops_consistency(spark: SparkSession, source) -> DataFrame:
    """Valid deliveries versus on-time plus late; the difference must be 0."""
    d = deliveries(tables_from(spark, source))
    g = d.agg(
        F.count(F.lit(1)).alias("valid_delivered_orders"),
        F.count_if(F.col("is_on_time")).alias("on_time_orders"),
        F.count_if(~F.col("is_on_time")).alias("late_orders"),
    )
    return g.withColumn(
        "difference", F.col("valid_delivered_orders") - F.col("on_time_orders") - F.col("late_orders")
    )


def seller_delivery_performance(spark: SparkSession, source) -> DataFrame:
    """Per seller: delivered items and orders, days from shipping limit to carrier hand-over, late shares.

    Item lines are summed per seller and order first, so that an order counts once
    in the delivery share and a large seller enters partial sums only.
    """
    t = tables_from(spark, source)
    dates = ["order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    lines = t.order_items.join(delivered_orders(t).select("order_id", *dates), "order_id")
    carrier, delivered, estimated = map(F.col, dates)
    per_order = lines.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(carrier).alias("handed"),
        F.sum(calendar_days("shipping_limit_date", carrier)).alias("delay"),
        F.count_if(carrier > F.col("shipping_limit_date")).alias("late_handed"),
        F.max(delivered > estimated).alias("late"),
    )
    total = lambda c: to_dec(F.sum(c))
    return per_order.groupBy("seller_id").agg(
        F.sum("items").alias("delivered_items"),
        F.count(F.lit(1)).alias("delivered_orders"),
        dec2(divide(total("delay"), total("handed")), 10).alias("avg_handover_delay_days"),
        pct(F.when(F.sum("handed") > 0, F.sum("late_handed")), F.sum("handed")).alias("late_handover_pct"),
        pct(F.count_if("late"), F.count("late")).alias("late_delivery_pct"),
    )


def carrier_delivery_performance(spark: SparkSession, source) -> DataFrame:
    """Per hand-over month and customer state: transit days, and late deliveries that the seller did not cause.

    Sellers are in time if the carrier had the order by the earliest shipping limit of
    its items, which are reduced to one row per order before they meet the orders.
    """
    t = tables_from(spark, source)
    carrier, delivered = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    limits = t.order_items.groupBy("order_id").agg(F.min("shipping_limit_date").alias("limit"))
    orders = delivered_orders(t).where(carrier.isNotNull() & delivered.isNotNull()).join(limits, "order_id", "left")
    timely = F.coalesce(carrier <= F.col("limit"), F.lit(False))
    grouped = orders.join(customer_rows(t).select("customer_id", "customer_state"), "customer_id").groupBy(
        month_start(carrier).alias("handover_month"), "customer_state"
    )
    return grouped.agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        dec2(divide(to_dec(F.sum(calendar_days(carrier, delivered))), F.count(F.lit(1))), 10).alias("avg_transit_days"),
        F.count_if(delivered < carrier).alias("delivered_before_handover"),
        F.count_if(timely).alias("timely_handovers"),
        F.count_if(timely & (delivered > F.col("order_estimated_delivery_date"))).alias("late_after_timely_handover"),
    ).withColumn("carrier_late_pct", pct("late_after_timely_handover", "timely_handovers"))
