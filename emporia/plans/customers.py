"""Customer analyses: purchase frequency, repeat buying, top persons, geography, RFM.

A person is ``customer_unique_id``; ``customer_id`` is one per order.  Person
frequency counts delivered orders from the orders table (items not needed);
revenue measures come from delivered orders that have items.  Every measure
is a grouped aggregation over order-grain rows; the only global ordering is
RFM's NTILE, done by :func:`emporia.operators.ranking.exact_ntile` without a
single-partition sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import dec2, divide, money, money_per, pct, to_dec
from emporia.operators.lineage import materialize
from emporia.operators.ranking import exact_ntile
from emporia.plans.facts import delivered_order_sales, delivered_orders, delivered_person_orders
from emporia.sources.tables import Tables, tables_from

ONE_TIME = "One-time Customer"
REPEAT = "Repeat Customer"


def person_order_counts(t: Tables) -> DataFrame:
    """customer_unique_id, total_orders: delivered orders per person (order_id is unique)."""
    return delivered_person_orders(t).groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("total_orders"))


def person_revenue(t: Tables) -> DataFrame:
    """customer_unique_id, orders, cents, first_ts, last_ts over delivered orders with items."""
    return delivered_order_sales(t).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("item_cents").alias("cents"),
        F.min("order_purchase_timestamp").alias("first_ts"),
        F.max("order_purchase_timestamp").alias("last_ts"),
    )


def cust_orders(spark: SparkSession, source) -> DataFrame:
    """Delivered orders per person, most active first."""
    t = tables_from(spark, source)
    return person_order_counts(t).orderBy(F.col("total_orders").desc(), "customer_unique_id")


def cust_frequency_dist(spark: SparkSession, source) -> DataFrame:
    """Number of persons with exactly n delivered orders, per n."""
    t = tables_from(spark, source)
    return (
        person_order_counts(t)
        .groupBy("total_orders")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy("total_orders")
    )


def _type(n) -> F.Column:
    return F.when(n == 1, F.lit(ONE_TIME)).otherwise(F.lit(REPEAT))


def cust_type_counts(spark: SparkSession, source) -> DataFrame:
    """One-time versus repeat persons."""
    t = tables_from(spark, source)
    return (
        person_order_counts(t)
        .groupBy(_type(F.col("total_orders")).alias("customer_type"))
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )


def cust_repeat_rate(spark: SparkSession, source) -> DataFrame:
    """Persons with a delivered order, those with more than one, and their share."""
    t = tables_from(spark, source)
    c = person_order_counts(t).agg(
        F.count(F.lit(1)).alias("total_customers"), F.count_if(F.col("total_orders") > 1).alias("repeat_customers")
    )
    return c.select(
        "total_customers", "repeat_customers", pct("repeat_customers", "total_customers").alias("repeat_purchase_rate_pct")
    )


def cust_revenue_by_type(spark: SparkSession, source) -> DataFrame:
    """Revenue of one-time versus repeat persons; the type counts orders without needing items."""
    t = tables_from(spark, source)
    typed = person_revenue(t).join(person_order_counts(t), "customer_unique_id")
    by_type = typed.groupBy(_type(F.col("total_orders")).alias("customer_type")).agg(
        F.count(F.lit(1)).alias("customer_count"), F.sum("cents").alias("cents")
    )
    total = by_type.agg(F.sum("cents").alias("__total"))
    return by_type.crossJoin(F.broadcast(total)).select(
        "customer_type",
        "customer_count",
        money("cents").alias("revenue"),
        money_per("cents", "customer_count").alias("avg_revenue_per_customer"),
        dec2(divide(to_dec("cents") * F.lit(100), to_dec("__total")), 10).alias("revenue_share_pct"),
    )


def cust_top20(spark: SparkSession, source, n: int = 20) -> DataFrame:
    """The ``n`` persons with the highest delivered item revenue (ties by id)."""
    t = tables_from(spark, source)
    top = person_revenue(t).orderBy(F.col("cents").desc(), F.col("customer_unique_id").asc()).limit(n)
    return top.select(
        "customer_unique_id",
        F.col("orders").alias("total_orders"),
        money("cents").alias("total_revenue"),
        money_per("cents", "orders").alias("average_order_value"),
    )


def top_share(per_key: DataFrame, key: str, n: int) -> DataFrame:
    """Sum of the ``n`` largest ``cents`` and the total, as one row (top-n, not a global window)."""
    top = per_key.orderBy(F.col("cents").desc(), F.col(key).asc()).limit(n).agg(F.sum("cents").alias("__top"))
    total = per_key.agg(F.sum("cents").alias("__total"))
    return top.crossJoin(total)


def cust_top20_share(spark: SparkSession, source, n: int = 20) -> DataFrame:
    """Share of delivered item revenue held by the ``n`` highest-revenue persons."""
    t = tables_from(spark, source)
    s = top_share(person_revenue(t), "customer_unique_id", n)
    return s.select(
        money(F.coalesce("__top", F.lit(0))).alias("top_20_customer_revenue"),
        money(F.coalesce("__total", F.lit(0))).alias("total_revenue"),
        dec2(divide(to_dec("__top") * F.lit(100), to_dec("__total")), 10).alias("top_20_revenue_share_pct"),
    )


def _geo(df: DataFrame, *group) -> DataFrame:
    return df.groupBy(*group).agg(
        F.countDistinct("customer_unique_id").alias("total_customers"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("item_cents").alias("cents"),
    )


def geo_state(spark: SparkSession, source) -> DataFrame:
    """Delivered sales by customer state: persons, orders, revenue, average order value."""
    t = tables_from(spark, source)
    g = _geo(delivered_order_sales(t), "customer_state")
    return g.select(
        "customer_state",
        "total_customers",
        "total_orders",
        money("cents").alias("revenue"),
        money_per("cents", "total_orders").alias("average_order_value"),
    ).orderBy(F.col("revenue").desc(), "customer_state")


def geo_city_top20(spark: SparkSession, source, n: int = 20) -> DataFrame:
    """The ``n`` (city, state) pairs with the highest delivered item revenue."""
    t = tables_from(spark, source)
    g = _geo(delivered_order_sales(t), "customer_city", "customer_state")
    top = g.orderBy(
        F.col("cents").desc(), F.col("customer_city").asc_nulls_last(), F.col("customer_state").asc_nulls_last()
    ).limit(n)
    return top.select(
        "customer_city",
        "customer_state",
        "total_customers",
        "total_orders",
        money("cents").alias("revenue"),
        money_per("cents", "total_orders").alias("average_order_value"),
    )


def cust_consistency(spark: SparkSession, source) -> DataFrame:
    """Persons with delivered items and the sum of their revenues."""
    t = tables_from(spark, source)
    p = person_revenue(t).agg(F.count(F.lit(1)).alias("total_customers"), F.sum("cents").alias("cents"))
    return p.select("total_customers", money(F.coalesce("cents", F.lit(0))).alias("total_revenue"))


# --- RFM ---------------------------------------------------------------------


def rfm_base(t: Tables) -> DataFrame:
    """Per person: first/last purchase, recency_days, frequency, monetary cents.

    analysis_date = day after the latest delivered purchase date (any delivered
    order); it is a one-row aggregate broadcast to every person.
    """
    analysis = delivered_orders(t).agg(
        F.date_add(F.max(F.to_date("order_purchase_timestamp")), 1).alias("analysis_date")
    )
    p = person_revenue(t).crossJoin(F.broadcast(analysis))
    return p.select(
        "customer_unique_id",
        F.col("first_ts").alias("first_purchase_date"),
        F.col("last_ts").alias("last_purchase_date"),
        F.datediff("analysis_date", F.to_date("last_ts")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("cents"),
    )


def rfm_metrics(spark: SparkSession, source) -> DataFrame:
    """Recency, frequency and monetary value of each person's delivered purchases."""
    t = tables_from(spark, source)
    return rfm_base(t).select(
        "customer_unique_id",
        "first_purchase_date",
        "last_purchase_date",
        "recency_days",
        "frequency",
        money("cents").alias("monetary"),
    )


def frequency_score(freq) -> F.Column:
    """1, 2, 3 orders score 1, 2, 3; 4-5 score 4; 6 or more score 5."""
    return (
        F.when(freq >= 6, 5).when(freq >= 4, 4).when(freq == 3, 3).when(freq == 2, 2).otherwise(1).cast("int")
    )


def rfm_scored(t: Tables, salts: int = 256) -> DataFrame:
    """RFM metrics with r, f, m scores: r and m are exact NTILE(5) buckets.

    The person-level metrics are materialized once; both rankings start from
    that copy and their score columns are joined back by person.
    """
    base = materialize(rfm_base(t))
    key = "customer_unique_id"
    r = exact_ntile(base.select(key, "recency_days"), "recency_days", key, 5, "r_score", descending=True, salts=salts)
    m = exact_ntile(base.select(key, "cents"), "cents", key, 5, "m_score", salts=salts)
    scored = base.join(r.select(key, "r_score"), key).join(m.select(key, "m_score"), key)
    scored = scored.withColumn("f_score", frequency_score(F.col("frequency")))
    return scored.withColumn(
        "rfm_total_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    ).withColumn(
        "rfm_code",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")),
    )


def segment(r, f, m) -> F.Column:
    """Customer segment from RFM scores; the first rule that holds wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 4), "Loyal Customers")
        .when((r >= 4) & f.between(2, 3), "Potential Loyalists")
        .when((r == 5) & (f == 1), "Recent Customers")
        .when((r <= 2) & (f >= 2), "At Risk")
        .when((f == 1) & (m == 5), "High-Value One-Time")
        .when((r <= 2) & (f == 1), "Inactive One-Time")
        .otherwise("Needs Attention")
    )


def scores_view(segmented: DataFrame) -> DataFrame:
    return segmented.select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        money("cents").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        "rfm_total_score",
        "rfm_code",
    )


def segments_view(segmented: DataFrame) -> DataFrame:
    return segmented.select("customer_unique_id", "r_score", "f_score", "m_score", "rfm_code", "customer_segment")


def summary_view(segmented: DataFrame) -> DataFrame:
    seg = segmented.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("cents").alias("cents"),
        F.sum("frequency").alias("__freq"),
        F.sum("recency_days").alias("__rec"),
    )
    totals = seg.agg(F.sum("customer_count").alias("__persons"), F.sum("cents").alias("__cents"))
    return seg.crossJoin(F.broadcast(totals)).select(
        "customer_segment",
        "customer_count",
        pct("customer_count", "__persons").alias("customer_share_pct"),
        money("cents").alias("revenue"),
        dec2(divide(to_dec("cents") * F.lit(100), to_dec("__cents")), 10).alias("revenue_share_pct"),
        money_per("cents", "customer_count").alias("avg_revenue_per_customer"),
        dec2(divide(to_dec("__freq"), "customer_count"), 10).alias("avg_frequency"),
        dec2(divide(to_dec("__rec"), "customer_count"), 10).alias("avg_recency_days"),
    )


def rfm_segmented(t: Tables, shared: bool = False) -> DataFrame:
    """Scored persons with their segment.

    With ``shared`` the table is materialized once, for a run that builds
    several views on it; a single view reads it straight from the plan.
    """
    s = rfm_scored(t).withColumn("customer_segment", segment(F.col("r_score"), F.col("f_score"), F.col("m_score")))
    return materialize(s) if shared else s


def rfm_scores(spark: SparkSession, source) -> DataFrame:
    """Per person R, F, M scores 1-5, their total and the three-digit code."""
    return scores_view(rfm_segmented(tables_from(spark, source)))


def rfm_segments(spark: SparkSession, source) -> DataFrame:
    """Each person's RFM scores and customer segment."""
    return segments_view(rfm_segmented(tables_from(spark, source)))


def rfm_segment_summary(spark: SparkSession, source) -> DataFrame:
    """Per segment: persons, revenue, their shares and average revenue, frequency, recency."""
    return summary_view(rfm_segmented(tables_from(spark, source)))
