"""Exploratory analysis of the delivered sales frame: profile, trends, customer types, categories, states.

The sales frame holds every item line of a delivered order whose customer row
exists.  Results are unrounded doubles, as chart inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import amount, calendar_days, dec2, money
from emporia.plans.clean import product_categories
from emporia.plans.facts import STABLE_START, delivered_item_lines, delivered_orders, latest_review_per_order
from emporia.sources.tables import Tables, tables_from

FRAME_COLUMNS = [
    "order_id",
    "customer_unique_id",
    "order_purchase_timestamp",
    "customer_state",
    "product_id",
    "category_name",
    "price",
    "freight_value",
]
MONEY = ("price", "freight_value")


def sales_frame(t: Tables, with_category: bool = True) -> DataFrame:
    """Delivered item lines with a customer row: person, state, category (if asked for), price, freight."""
    lines = delivered_item_lines(t, "inner", with_category)
    return lines.select(
        "order_id",
        "order_item_id",
        "customer_unique_id",
        "order_purchase_timestamp",
        "order_month",
        "customer_state",
        "product_id",
        *(["category_name"] if with_category else []),
        amount("price").alias("price"),
        amount("freight_value").alias("freight_value"),
    )


def with_categories(f: DataFrame, t: Tables) -> DataFrame:
    """Sales frame ``f``, made without categories, with the category of each line's product."""
    return f.join(product_categories(t).select("product_id", "category_name"), "product_id", "left")


def eda_sales_frame(spark: SparkSession, source) -> DataFrame:
    """The analysis frame of delivered item lines requiring a customer row."""
    return sales_frame(tables_from(spark, source)).select(*FRAME_COLUMNS)


def eda_validation(spark: SparkSession, source) -> DataFrame:
    """Rows, distinct orders, persons and products, revenue and nulls of the sales frame."""
    return validation(sales_frame(tables_from(spark, source)))


def validation(f: DataFrame) -> DataFrame:
    v = f.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.countDistinct("customer_unique_id").alias("distinct_customers"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.sum("price").alias("__rev"),
        F.count_if(F.col("category_name").isNull()).alias("null_category_rows"),
        F.count_if(F.col("customer_state").isNull()).alias("null_state_rows"),
    )
    return v.select(
        "row_count",
        "distinct_orders",
        "distinct_customers",
        "distinct_products",
        dec2(F.coalesce("__rev", F.lit(0))).alias("total_revenue"),
        "null_category_rows",
        "null_state_rows",
    )


def eda_profile(spark: SparkSession, source) -> DataFrame:
    """Per frame column: non-null and distinct counts, a most frequent value; numeric summary for money."""
    return profile(sales_frame(tables_from(spark, source)))


def amount_summary(f: DataFrame) -> DataFrame:
    """Mean, standard deviation, least and greatest value of the money columns of ``f``, in one pass over its rows."""
    amounts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.avg(F.col(c).cast("double")).alias("mean"),
            F.stddev_samp(F.col(c).cast("double")).alias("std"),
            F.min(F.col(c)).cast("double").alias("min"),
            F.max(F.col(c)).cast("double").alias("max"),
        )
        for c in MONEY
    ]
    return f.agg(F.array(*amounts).alias("amounts")).select(F.inline("amounts"))


def profile(f: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """The profile of sales frame ``f``.

    All eight columns are unpivoted into (column, value) pairs and counted in
    one aggregation.  All figures follow from these counts, so the frame is
    worked out once for the whole profile.  A frame that is stored, and so read
    again at little cost, can bring its ``amount_summary`` as ``summary``; only the last
    digits of means and deviations depend on it.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in FRAME_COLUMNS]
    )
    counts = (
        f.select(F.inline(pairs))
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("amount", F.when(F.col("column_name").isin(*MONEY), F.col("value").try_cast("decimal(12,2)")))
    )
    n, paid = F.col("n"), F.col("amount")
    per_col = counts.groupBy("column_name").agg(
        F.sum("n").alias("non_null_count"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.max_by("value", F.struct("n", F.col("value"))).alias("most_frequent"),
        F.percentile(paid.cast("double"), [0.25, 0.5, 0.75], n).alias("__q"),
        F.min(paid).cast("double").alias("min"),
        F.max(paid).cast("double").alias("max"),
        F.sum(paid * n).alias("__sum"),
        F.sum(paid * paid * n).alias("__squares"),
    )
    if summary is None:
        rows, total = F.col("non_null_count"), F.col("__sum")
        # Exact decimals up to the division, so that nearly equal amounts lose no digits.
        variance = (rows * F.col("__squares") - total * total).cast("double") / rows / (rows - 1)
        per_col = per_col.withColumns({"mean": total.cast("double") / rows, "std": F.when(rows > 1, F.sqrt(variance))})
    else:
        per_col = per_col.drop("min", "max").join(summary, "column_name", "left")
    names = f.sparkSession.createDataFrame([(c, i) for i, c in enumerate(FRAME_COLUMNS)], "column_name string, pos int")
    return F.broadcast(names).join(per_col, "column_name", "left").orderBy("pos").select(
        "column_name",
        F.coalesce("non_null_count", F.lit(0)).cast("bigint").alias("non_null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        "most_frequent",
        "mean",
        "std",
        "min",
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
        "max",
    )


def eda_time_features(spark: SparkSession, source) -> DataFrame:
    """Purchase year, month and English weekday name for every sales-frame row."""
    f = sales_frame(tables_from(spark, source), with_category=False)
    return f.select(
        "order_id",
        "order_item_id",
        "order_purchase_timestamp",
        F.year("order_purchase_timestamp").cast("int").alias("order_year"),
        "order_month",
        F.date_format("order_purchase_timestamp", "EEEE").alias("order_day_of_week"),
    )


def monthly(f: DataFrame) -> DataFrame:
    m = f.groupBy("order_month").agg(F.sum("price").alias("__rev"), F.countDistinct("order_id").alias("orders"))
    return m.select(
        "order_month",
        F.col("__rev").cast("double").alias("revenue"),
        "orders",
        (F.col("__rev").cast("double") / F.col("orders")).alias("aov"),
    )


def eda_monthly(spark: SparkSession, source) -> DataFrame:
    """Monthly revenue, orders and average order value of the sales frame (unrounded)."""
    return monthly(sales_frame(tables_from(spark, source), with_category=False)).orderBy("order_month")


def eda_monthly_stable(spark: SparkSession, source, start: str = STABLE_START) -> DataFrame:
    """The monthly series from ``start`` on."""
    return stable_months(monthly(sales_frame(tables_from(spark, source), with_category=False)), start)


def stable_months(months: DataFrame, start: str = STABLE_START) -> DataFrame:
    return months.filter(F.col("order_month") >= F.lit(start).cast("date")).orderBy("order_month")


def eda_top5_months(spark: SparkSession, source, n: int = 5) -> DataFrame:
    """The ``n`` months with the highest revenue (earlier month first on ties)."""
    return top_months(monthly(sales_frame(tables_from(spark, source), with_category=False)), n)


def top_months(months: DataFrame, n: int = 5) -> DataFrame:
    return months.orderBy(F.col("revenue").desc(), F.col("order_month").asc()).limit(n)


def eda_customer_types(spark: SparkSession, source) -> DataFrame:
    """One-time versus repeat persons of the sales frame, with person and revenue shares."""
    return customer_types(sales_frame(tables_from(spark, source), with_category=False))


def customer_types(f: DataFrame) -> DataFrame:
    per_order = f.groupBy("customer_unique_id", "order_id").agg(F.sum("price").alias("rev"))
    persons = per_order.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("rev")
    )
    typed = persons.groupBy(F.when(F.col("orders") == 1, "One-Time").otherwise("Repeat").alias("customer_type")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("rev").alias("__rev")
    )
    totals = typed.agg(F.sum("customers").alias("__p"), F.sum("__rev").alias("__r"))
    return typed.crossJoin(F.broadcast(totals)).select(
        "customer_type",
        "customers",
        F.col("__rev").cast("double").alias("revenue"),
        (F.col("customers") * 100.0 / F.col("__p")).alias("customer_share_pct"),
        (F.col("__rev").cast("double") * 100.0 / F.col("__r").cast("double")).alias("revenue_share_pct"),
    )


def categories(f: DataFrame) -> DataFrame:
    c = f.filter(F.col("category_name").isNotNull()).groupBy("category_name").agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("price").alias("__rev"),
    )
    return c.select(
        "category_name",
        "units_sold",
        "orders",
        F.col("__rev").cast("double").alias("revenue"),
        (F.col("__rev").cast("double") / F.col("units_sold")).alias("avg_item_price"),
    )


def eda_categories(spark: SparkSession, source) -> DataFrame:
    """Per category of the sales frame (null category left out): units, orders, revenue, mean price."""
    return categories(sales_frame(tables_from(spark, source))).orderBy(F.col("revenue").desc(), "category_name")


def eda_top10_categories(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """Chart inputs: the top ``n`` categories by revenue and by units."""
    return top_categories(categories(sales_frame(tables_from(spark, source))), n)


def top_categories(c: DataFrame, n: int = 10) -> DataFrame:
    out = []
    for ranking, measure in (("revenue", "revenue"), ("units", "units_sold")):
        top = c.orderBy(F.col(measure).desc(), F.col("category_name").asc()).limit(n)
        w = Window.orderBy(F.col(measure).desc(), F.col("category_name").asc())
        out.append(
            top.select(
                F.lit(ranking).alias("ranking"),
                F.row_number().over(w).cast("int").alias("position"),
                "category_name",
                "units_sold",
                "revenue",
            )
        )
    return out[0].unionByName(out[1])


def eda_states(spark: SparkSession, source) -> DataFrame:
    """Per customer state of the sales frame: persons, orders, revenue, average order value."""
    return states(sales_frame(tables_from(spark, source), with_category=False))


def states(f: DataFrame) -> DataFrame:
    s = f.groupBy("customer_state").agg(
        F.countDistinct("customer_unique_id").alias("customers"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("price").alias("__rev"),
    )
    return s.select(
        "customer_state",
        "customers",
        "orders",
        F.col("__rev").cast("double").alias("revenue"),
        (F.col("__rev").cast("double") / F.col("orders")).alias("aov"),
    ).orderBy(F.col("revenue").desc(), "customer_state")


def eda_top10_states(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """Chart input: the ``n`` customer states with the highest revenue in the sales frame."""
    return eda_states(spark, source).orderBy(F.col("revenue").desc(), "customer_state").limit(n)


def operations_frame(t: Tables) -> DataFrame:
    """Delivered orders with delivery and estimate timestamps, left-joined to their latest review score."""
    o = delivered_orders(t).filter(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    )
    reviews = latest_review_per_order(t).select("order_id", "review_score")
    return o.select(
        "order_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ).join(reviews, "order_id", "left")


def eda_operations_frame(spark: SparkSession, source) -> DataFrame:
    """Delivered orders with their timestamps and latest review score (null if unreviewed)."""
    return operations_frame(tables_from(spark, source))


def eda_delivery_reviews(spark: SparkSession, source) -> DataFrame:
    """Review scores of on-time versus late orders of the operations frame (unrounded)."""
    f = operations_frame(tables_from(spark, source)).filter(F.col("review_score").isNotNull())
    status = F.when(
        F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"), "On Time"
    ).otherwise("Late")
    return f.groupBy(status.alias("delivery_status")).agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
        (F.avg(F.when(F.col("review_score") >= 4, 1.0).otherwise(0.0)) * 100.0).alias("positive_review_rate_pct"),
    )
