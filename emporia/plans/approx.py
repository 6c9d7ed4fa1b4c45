"""Cheap estimates for large scans: distinct counts by mergeable sketches, quantiles by rank sketches.

HLL sketches are built per month in one pass and can be stored and unioned
later; the quantile sketch has a fixed size, so neither grows with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.plans.facts import deliveries, delivered_order_sales
from emporia.sources.tables import tables_from

# HLL sketch size: 2^14 registers, relative standard error about 0.8 %.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000
DELIVERY_PROBS = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def approx_monthly_customers(spark: SparkSession, source) -> DataFrame:
    """Estimated distinct persons and orders per purchase month from HLL sketches."""
    s = delivered_order_sales(tables_from(spark, source))
    m = s.groupBy("order_month").agg(
        F.hll_sketch_agg("customer_unique_id", HLL_LG_K).alias("__p"),
        F.hll_sketch_agg("order_id", HLL_LG_K).alias("__o"),
    )
    return m.select(
        "order_month",
        F.hll_sketch_estimate("__p").alias("approx_customers"),
        F.hll_sketch_estimate("__o").alias("approx_orders"),
    ).orderBy("order_month")


def approx_delivery_quantiles(spark: SparkSession, source, probs=DELIVERY_PROBS) -> DataFrame:
    """Delivery-day percentiles from a fixed-size quantile sketch, with the exact delivery count."""
    d = deliveries(tables_from(spark, source))
    q = d.agg(
        F.percentile_approx("delivery_days", list(probs), QUANTILE_ACCURACY).alias("__v"),
        F.count(F.lit(1)).alias("exact_count"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("__v").alias("value_days"))
    return q.select(F.inline(pairs), "exact_count").select(
        F.col("p").cast("double").alias("p"), F.col("value_days").cast("int").alias("value_days"), "exact_count"
    )
