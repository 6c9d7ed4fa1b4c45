"""A delivery promise for new orders, learnt from how long earlier ones took.

The model is a small table: for each customer state and length of the shop's own estimate,
for each state, and for all orders, the number of days within which nine out of
ten earlier deliveries arrived.  An order gets the promise of the narrowest group with enough deliveries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import calendar_days
from emporia.operators.lineage import materialize
from emporia.plans.facts import customer_rows, delivered_orders
from emporia.sources.store import default_base, mark_complete, new_run_folder, write_snapshot
from emporia.sources.tables import Tables, tables_from

CUTOFF = dt.datetime(2018, 4, 1)
KEPT = 0.9  # share of promises to keep
SETTLED_DAYS = 60  # younger orders are left out: only their fast deliveries are known yet
ENOUGH = 300  # deliveries that a group needs for a promise of its own
GROUPS = ["customer_state", "estimate"]


def known_deliveries(t: Tables) -> DataFrame:
    """Delivered orders with their delivery and estimated days, customer state and tens of estimated days (0 to 12)."""
    orders = delivered_orders(t).where("order_delivered_customer_date is not null")
    states = customer_rows(t).select("customer_id", "customer_state")
    estimated = calendar_days("order_purchase_timestamp", "order_estimated_delivery_date")
    return orders.join(states, "customer_id", "left").select(
        "order_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        calendar_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        estimated.alias("estimated_days"),
        F.coalesce("customer_state", F.lit("")).alias("customer_state"),
        F.greatest(F.lit(0), F.least(F.lit(12), F.floor(estimated / 10))).cast("int").alias("estimate"),
    )


def learn_promises(deliveries: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The model (customer_state, estimate, groups, days) from what was delivered before ``cutoff``.

    ``groups`` tells how many of the two columns a row is for: 2, 1 (state) or 0 (all orders).
    """
    end = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    settled = F.lit((cutoff - dt.timedelta(days=SETTLED_DAYS)).isoformat(sep=" ")).cast("timestamp_ntz")
    past = deliveries.where((F.col("order_delivered_customer_date") < end) & (F.col("order_purchase_timestamp") < settled))
    within = F.expr(f"percentile_disc({KEPT}) within group (order by delivery_days)").cast("int")
    missing = F.grouping("customer_state") + F.grouping("estimate")
    sums = past.rollup(*GROUPS).agg((F.lit(2) - missing).alias("groups"), within.alias("days"), F.count(F.lit(1)).alias("deliveries"))
    return sums.where(((F.col("deliveries") >= ENOUGH) | (F.col("groups") == 0)) & F.col("days").isNotNull()).select(*GROUPS, "groups", "days")


def promise(model: DataFrame, orders: DataFrame) -> DataFrame:
    """``orders`` with ``promised_days``, at least 1; without any earlier delivery the shop's estimate is the promise."""
    for groups in (2, 1, 0):
        days = model.where(F.col("groups") == groups).select(*GROUPS[:groups], F.col("days").alias(f"days_{groups}"))
        # At most 13 rows for each state.
        orders = orders.join(F.broadcast(days), GROUPS[:groups], "left") if groups else orders.join(F.broadcast(days), F.lit(True), "left")
    days = F.coalesce("days_2", "days_1", "days_0", "estimated_days", F.lit(1))
    return orders.withColumn("promised_days", F.greatest(F.lit(1), days)).drop("days_2", "days_1", "days_0")


def delivery_promise_model(spark: SparkSession, source, cutoff: dt.datetime = CUTOFF, target: str | None = None) -> DataFrame:
    """Each delivery purchased from ``cutoff`` on: the days it took, the shop's estimate, and the learnt promise.

    The model and its quality (share of promises kept, mean promise and mean estimate) are
    stored in a new run under ``target`` (default: ``emporia_promises`` in the warehouse folder).
    """
    deliveries = known_deliveries(tables_from(spark, source))
    run = new_run_folder(target or default_base(spark, "emporia_promises"))
    model = spark.read.parquet(write_snapshot(learn_promises(deliveries, cutoff).coalesce(1), f"{run}/model"))
    new = deliveries.where(F.col("order_purchase_timestamp") >= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    scored = materialize(promise(model, new).select("order_id", "delivery_days", "estimated_days", "promised_days"))
    quality = scored.agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg((F.col("delivery_days") <= F.col("promised_days")).cast("double")).alias("kept"),
        F.avg("promised_days").alias("mean_promise"),
        F.avg("estimated_days").alias("mean_estimate"),
    )
    write_snapshot(quality, f"{run}/quality")
    mark_complete(spark, run)
    return scored
