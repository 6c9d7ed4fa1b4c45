"""One latest review per order, maintained while review rows arrive as a stream.

A streaming aggregation keeps, per order_id, the greatest
(answer timestamp, creation date, review_id, score) seen so far; its state has
one row per order.  Each micro-batch's changed orders are written to an update
store partitioned by (bucket, batch_id), bucket being a hash of order_id; the
touched buckets of the result table are then rebuilt from the store and
replaced.  Rows may arrive in any order, late, or repeated: the maximum does
not depend on arrival order and a replayed batch rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.reduce import latest_per_key
from emporia.sources.schemas import REVIEWS
from emporia.streaming.common import job_folder, overwrite_partitions, read_file_stream

ORDER = ["review_answer_timestamp", "review_creation_date", "review_id", "review_score"]
KEEP = ["review_id", "review_score", "review_creation_date", "review_answer_timestamp"]
BUCKETS = 64


def start_latest_reviews(
    spark: SparkSession, reviews_path: str, folder: str, available_now: bool = True, max_files: int | None = None
):
    """Start the stream; ``folder`` holds its checkpoint, update store and result table."""
    reviews = read_file_stream(spark, reviews_path, REVIEWS, max_files)
    best = latest_per_key(reviews, "order_id", ORDER, KEEP)
    store, result = f"{folder}/updates", f"{folder}/result"

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Kept for this call, as the batch is read twice and each reading would run the stateful plan again.
        updates = batch.withColumn("bucket", F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS)).cast("int")).persist()
        overwrite_partitions(updates.withColumn("batch_id", F.lit(batch_id)), store, ["bucket", "batch_id"])
        touched = updates.select("bucket").distinct()
        stored = batch.sparkSession.read.parquet(store).join(F.broadcast(touched), "bucket", "left_semi")
        rebuilt = latest_per_key(stored, "order_id", ORDER, KEEP + ["bucket"])
        overwrite_partitions(rebuilt, result, ["bucket"])
        updates.unpersist()

    writer = best.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/result").select("order_id", *KEEP)


def stream_latest_reviews(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Stream the review export of ``source`` through the job until caught up; return the result.

    Pass the same ``folder`` again to resume from saved progress.
    """
    folder = job_folder(spark, folder, "emporia_stream_latest_reviews")
    q = start_latest_reviews(spark, f"{source}/reviews.parquet", folder)
    q.awaitTermination()
    return read_latest_reviews(spark, folder)
