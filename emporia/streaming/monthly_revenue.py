"""Monthly delivered revenue kept current while orders and item lines arrive as streams.

Orders and items are joined as two streams on order_id with no watermark, so
an item may arrive long before or after its order and still be matched (the
join state holds the unmatched side).  Each micro-batch of matched lines is
appended to a contribution store partitioned by (order_month, batch_id);
then the months it touched are recomputed from the store and their rows in
the result table, partitioned by order_month, are replaced.  Both writes
replace whole partitions, so a micro-batch replayed after a failure gives the
same tables; progress is resumed from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import DELIVERED, money, money_per, month_start
from emporia.sources.schemas import ORDER_ITEMS, SHOP_ORDERS
from emporia.sources.tables import read_table
from emporia.streaming.common import job_folder, overwrite_partitions, read_file_stream


def _month_rows(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("order_month").agg(
        F.sum("cents").alias("cents"),
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_unique_id").alias("total_customers"),
    )


def start_monthly_revenue(
    spark: SparkSession,
    orders_path: str,
    items_path: str,
    customers: DataFrame,
    folder: str,
    available_now: bool = True,
    max_files: int | None = None,
):
    """Start the stream; ``folder`` holds its checkpoint, contribution store and result table."""
    orders = (
        read_file_stream(spark, orders_path, SHOP_ORDERS, max_files)
        .filter(F.col("order_status") == F.lit(DELIVERED))
        .select("order_id", "customer_id", month_start("order_purchase_timestamp").alias("order_month"))
    )
    items = read_file_stream(spark, items_path, ORDER_ITEMS, max_files).select(
        F.col("order_id").alias("item_order_id"), "price"
    )
    people = customers.select("customer_id", "customer_unique_id")
    lines = orders.join(items, F.col("order_id") == F.col("item_order_id")).join(people, "customer_id")
    store, result = f"{folder}/contributions", f"{folder}/result"

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Kept for this call, as the batch is read twice and each reading would run the stateful plan again.
        contrib = batch.groupBy("order_month", "order_id", "customer_unique_id").agg(F.sum("price").alias("cents")).persist()
        overwrite_partitions(contrib.withColumn("batch_id", F.lit(batch_id)), store, ["order_month", "batch_id"])
        touched = contrib.select("order_month").distinct()
        recomputed = _month_rows(
            batch.sparkSession.read.parquet(store).join(F.broadcast(touched), "order_month", "left_semi")
        )
        overwrite_partitions(recomputed, result, ["order_month"])
        contrib.unpersist()

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The result table of the stream in ``folder``, in the sales_monthly layout."""
    r = spark.read.parquet(f"{folder}/result")
    return r.select(
        "order_month",
        money("cents").alias("revenue"),
        "total_orders",
        "total_customers",
        money_per("cents", "total_orders").alias("average_order_value"),
    ).orderBy("order_month")


def stream_monthly_revenue(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Stream the order and item exports of ``source`` through the job until caught up; return the result.

    Pass the same ``folder`` again to resume from saved progress.
    """
    folder = job_folder(spark, folder, "emporia_stream_monthly_revenue")
    customers = read_table(spark, source, "shop_customers")
    q = start_monthly_revenue(
        spark, f"{source}/shop_orders.parquet", f"{source}/order_items.parquet", customers, folder
    )
    q.awaitTermination()
    return read_monthly_revenue(spark, folder)
