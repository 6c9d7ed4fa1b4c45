"""Cohort retention: first-purchase month cohorts, active persons per month offset, retention rates.

Cohort month is the person's earliest delivered purchase month, assigned
before any date filter.  The grid (kept cohorts x offsets 0..M) has one row
per pair of calendar months of the data, so it is small whatever the number
of orders; only the counting of active persons runs over the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import month_index
from emporia.plans.facts import STABLE_START, delivered_person_orders
from emporia.sources.tables import Tables, tables_from


def cohort_orders(t: Tables) -> DataFrame:
    """Delivered orders with a customer row, with order_month, cohort_month and cohort_index.

    The cohort month is a per-person minimum (partial aggregation) joined back,
    rather than a window per person, so a very active person is never sorted
    inside one task.
    """
    o = delivered_person_orders(t).select("order_id", "customer_unique_id", "order_purchase_timestamp", "order_month")
    first = o.groupBy("customer_unique_id").agg(F.min("order_month").alias("cohort_month"))
    return o.join(first, "customer_unique_id").withColumn(
        "cohort_index", (month_index("order_month") - month_index("cohort_month")).cast("int")
    )


def cohort_assign(spark: SparkSession, source) -> DataFrame:
    """Each delivered order with its purchase month, the person's cohort month and the offset."""
    o = cohort_orders(tables_from(spark, source))
    return o.select("order_id", "customer_unique_id", "order_purchase_timestamp", "order_month", "cohort_month", "cohort_index")


def cohort_activity(t: Tables) -> DataFrame:
    """cohort_month, order_month, active_customers: persons by first month and by each month they ordered in.

    A person is reduced to the set of months with an order, which is as short as
    the calendar, so persons are counted without a distinct count per cell.
    """
    orders = delivered_person_orders(t).filter(F.col("customer_unique_id").isNotNull())
    persons = orders.groupBy("customer_unique_id").agg(
        F.min("order_month").alias("cohort_month"), F.collect_set("order_month").alias("months")
    )
    each = persons.select("cohort_month", F.explode("months").alias("order_month"))
    return each.groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("active_customers"))


def cohort_grid(t: Tables, start: str = STABLE_START) -> DataFrame:
    """cohort_month, cohort_index, active_customers, cohort_size, observable for kept cohorts.

    observable: the offset is at most the months from the cohort to the last
    order month of the data (that last month counts as observed).  The grid's
    range, sizes and cells all come from one row per cohort.
    """
    offset = (month_index("order_month") - month_index("cohort_month")).cast("int")
    cohorts = cohort_activity(t).groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct(offset, "active_customers"))).alias("active"),
        F.max(offset).alias("reach"),
        F.max(month_index("order_month")).alias("last"),
    )
    all_cohorts = Window.partitionBy()
    kept = cohorts.withColumns(
        {"reach": F.max("reach").over(all_cohorts), "last": F.max("last").over(all_cohorts)}
    ).filter(F.col("cohort_month") >= F.lit(start).cast("date"))
    cells = kept.withColumn("cohort_index", F.explode(F.sequence(F.lit(0), F.col("reach"))))
    persons = lambda index: F.coalesce(F.try_element_at("active", index), F.lit(0)).cast("bigint")
    return cells.select(
        "cohort_month",
        "cohort_index",
        persons(F.col("cohort_index")).alias("active_customers"),
        persons(F.lit(0)).alias("cohort_size"),
        (F.col("cohort_index") <= F.col("last") - month_index("cohort_month")).alias("observable"),
    )


def cohort_counts(spark: SparkSession, source, start: str = STABLE_START) -> DataFrame:
    """Active persons per kept cohort and month offset, zero-filled over offsets 0..M."""
    g = cohort_grid(tables_from(spark, source), start)
    return g.select("cohort_month", "cohort_index", "active_customers", "cohort_size").orderBy(
        "cohort_month", "cohort_index"
    )


def _rate() -> F.Column:
    return F.col("active_customers") * 100.0 / F.col("cohort_size")


def retention_matrix(spark: SparkSession, source, start: str = STABLE_START) -> DataFrame:
    """Retention rate per cohort and offset, unmasked (cells past the data's end are 0)."""
    g = cohort_grid(tables_from(spark, source), start)
    return g.select("cohort_month", "cohort_index", _rate().alias("retention_pct")).orderBy("cohort_month", "cohort_index")


def masked(t: Tables, start: str = STABLE_START) -> DataFrame:
    g = cohort_grid(t, start)
    return g.withColumn("retention_pct", F.when(F.col("observable"), _rate()))


def retention_masked(spark: SparkSession, source, start: str = STABLE_START) -> DataFrame:
    """Retention matrix with cells not yet observable set to null, observed zeros kept."""
    m = masked(tables_from(spark, source), start)
    return m.select("cohort_month", "cohort_index", "retention_pct").orderBy("cohort_month", "cohort_index")


def retention_average(spark: SparkSession, source, start: str = STABLE_START) -> DataFrame:
    """Per offset from 1: plain mean of the observable cohort rates."""
    m = masked(tables_from(spark, source), start).filter(F.col("cohort_index") >= 1)
    return m.groupBy("cohort_index").agg(F.avg("retention_pct").alias("avg_retention_pct")).orderBy("cohort_index")


def retention_weighted(spark: SparkSession, source, start: str = STABLE_START) -> DataFrame:
    """Per offset from 1: active persons / cohort persons over the cohorts observable there."""
    m = masked(tables_from(spark, source), start).filter(F.col("cohort_index") >= 1)
    obs = F.col("observable")
    w = m.groupBy("cohort_index").agg(
        F.sum(F.when(obs, F.col("active_customers"))).alias("__a"),
        F.sum(F.when(obs, F.col("cohort_size"))).alias("__s"),
        F.count_if(obs).alias("observable_cohorts"),
    )
    return w.select(
        "cohort_index",
        (F.col("__a") * 100.0 / F.nullif(F.col("__s"), F.lit(0))).alias("weighted_retention_pct"),
        "observable_cohorts",
    ).orderBy("cohort_index")


def retention_heatmap_data(spark: SparkSession, source, start: str = STABLE_START) -> DataFrame:
    """Masked rates from offset 1 on with the cohort labelled 'yyyy-MM'."""
    m = masked(tables_from(spark, source), start).filter(F.col("cohort_index") >= 1)
    return m.select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_label"), "cohort_index", "retention_pct"
    ).orderBy("cohort_label", "cohort_index")
