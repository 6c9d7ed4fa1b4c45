"""What customers buy together, whether they come back, and what a cohort brings in over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import calendar_days, dec2, divide, money, money_per, month_index, pct, to_dec
from emporia.operators.lineage import materialize
from emporia.plans.facts import STABLE_START, customer_rows, delivered_item_lines, delivered_orders, delivered_person_orders, item_totals, latest_review_per_order
from emporia.sources.tables import tables_from


def cross_sell_categories(spark: SparkSession, source) -> DataFrame:
    """For every two categories with common buyers, in both directions: how many buy both, and how far above chance that is.

    Each person's lines are reduced to the set of their categories, which the list of
    categories bounds, so a person with thousands of items costs no more than one with
    each category once.  Pairs are formed within these sets and counted in each task
    before they are exchanged.
    """
    lines = delivered_item_lines(tables_from(spark, source), "inner").where("category_name is not null")
    persons = lines.groupBy("customer_unique_id").agg(F.collect_set("category_name").alias("bought"))
    # Each category is paired with itself as well, which counts its buyers; a null pair counts the persons.
    pairs = persons.select(F.explode("bought").alias("category_name"), "bought").select("category_name", F.explode("bought").alias("other_category"))
    everyone = persons.select(F.lit(None).cast("string").alias("category_name"), F.lit(None).cast("string").alias("other_category"))
    counts = materialize(pairs.unionByName(everyone).groupBy("category_name", "other_category").agg(F.count(F.lit(1)).alias("shared_buyers")))
    own = counts.where("category_name = other_category").select("category_name", F.col("shared_buyers").alias("buyers"))
    others = own.toDF("other_category", "other_buyers")
    total = counts.where("category_name is null").select(F.col("shared_buyers").alias("persons"))
    rows = counts.where("category_name <> other_category").join(own, "category_name").join(others, "other_category").crossJoin(F.broadcast(total))
    shared, buyers, other = (F.col(c).cast("double") for c in ("shared_buyers", "buyers", "other_buyers"))
    return rows.select(
        "category_name",
        "other_category",
        "buyers",
        "other_buyers",
        "shared_buyers",
        (100 * shared / buyers).alias("shared_pct"),
        (shared * F.col("persons") / (buyers * other)).alias("lift"),
    )


def second_purchase_by_first_experience(spark: SparkSession, source) -> DataFrame:
    """Share of customers who buy again, by how their first order was delivered and reviewed.

    Only a person's two earliest orders are looked at.  Spark applies that limit in each
    task before it exchanges orders, so a person with very many costs no more than others.
    """
    t = tables_from(spark, source)
    orders = delivered_orders(t).join(customer_rows(t).select("customer_id", "customer_unique_id"), "customer_id")
    earliest = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    bought = F.struct("order_purchase_timestamp", "order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    ranked = orders.select("customer_unique_id", bought.alias("bought"), F.row_number().over(earliest).alias("place")).where("place <= 2")
    two = ranked.groupBy("customer_unique_id").agg(*[F.max(F.when(F.col("place") == i, F.col("bought"))).alias(n) for i, n in ((1, "first"), (2, "second"))])
    firsts = two.where("first.order_delivered_customer_date is not null").select(
        F.col("first.order_id").alias("order_id"),
        F.when(F.expr("first.order_delivered_customer_date <= first.order_estimated_delivery_date"), "On Time").otherwise("Late").alias("delivery_status"),
        F.col("second").isNotNull().alias("again"),
        calendar_days("first.order_purchase_timestamp", "second.order_purchase_timestamp").alias("days"),
    )
    reviewed = firsts.join(latest_review_per_order(t).select("order_id", "review_score"), "order_id", "left")
    group = F.when(F.col("review_score") >= 4, "Positive").when(F.col("review_score").isNotNull(), "Other").otherwise("None")
    counted = reviewed.groupBy("delivery_status", group.alias("review_group")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("again").alias("repeat_customers"), F.sum("days").alias("days")
    )
    return counted.select(
        "delivery_status",
        "review_group",
        "customers",
        "repeat_customers",
        pct("repeat_customers", "customers").alias("repeat_rate_pct"),
        dec2(divide(to_dec("days"), "repeat_customers"), 10).alias("avg_days_to_second"),
    )


def cohort_lifetime_value(spark: SparkSession, source) -> DataFrame:
    """Running revenue per acquired customer of each first-purchase cohort, months without sales included."""
    t = tables_from(spark, source)
    orders = delivered_person_orders(t).select("order_id", "customer_unique_id", "order_month")
    sales = orders.join(item_totals(t), "order_id", "left")
    # Months of each person: at most as many rows as the calendar has months.
    months = sales.groupBy("customer_unique_id", "order_month").agg(F.coalesce(F.sum("item_cents"), F.lit(0)).alias("cents"))
    persons = months.groupBy("customer_unique_id").agg(
        F.min("order_month").alias("cohort_month"), F.collect_list(F.struct("order_month", "cents")).alias("months")
    )
    each = persons.select("cohort_month", F.inline("months"))
    active = each.groupBy("cohort_month", "order_month").agg(
        F.sum("cents").alias("cents"), F.count_if(F.col("cohort_month") == F.col("order_month")).alias("joined")
    )
    # From here on one row per cohort: its size and its revenue by month.
    cohorts = active.groupBy("cohort_month").agg(
        F.sum("joined").alias("cohort_size"), F.map_from_entries(F.collect_list(F.struct("order_month", "cents"))).alias("revenue")
    )
    last = active.agg(F.max("order_month").alias("last_month"))
    grid = cohorts.where(F.col("cohort_month") >= F.lit(STABLE_START).cast("date")).crossJoin(F.broadcast(last))
    offsets = F.sequence(F.lit(0), (month_index("last_month") - month_index("cohort_month")).cast("int"))
    sums = F.transform(offsets, lambda m: F.coalesce(F.col("revenue")[F.add_months("cohort_month", m)], F.lit(0)))
    rows = grid.select("cohort_month", "cohort_size", F.posexplode(sums).alias("months_since_first", "cents"))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since_first")
    return rows.withColumn("running", F.sum("cents").over(so_far)).select(
        "cohort_month",
        "months_since_first",
        "cohort_size",
        money("cents").alias("revenue"),
        money("running").alias("cumulative_revenue"),
        money_per("running", "cohort_size").alias("lifetime_value"),
    )
