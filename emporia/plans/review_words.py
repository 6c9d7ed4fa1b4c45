"""Which words customers use in poor reviews rather than in good ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import DELIVERED
from emporia.operators.lineage import materialize
from emporia.sources.tables import tables_from

WORD = r"([\p{L}\p{M}]+)"


def review_complaint_words(spark: SparkSession, source) -> DataFrame:
    """Per word of the reviews: orders with a poor and with a good review that has it, and how strongly it marks poor ones.

    Scores of 1 to 3 are poor, 4 and 5 good.  ``complaint_score`` is the difference of the
    word's log odds among poor and among good reviews; above 0 it speaks for a complaint.
    ``late_poor_orders`` are those of the poor ones that arrived after the estimate.
    """
    t = tables_from(spark, source)
    late = t.shop_orders.where((F.col("order_status") == DELIVERED) & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")))
    text = F.lower(F.concat_ws(" ", "review_comment_title", "review_comment_message"))
    rows = t.reviews.where(F.col("review_score").between(1, 5)).select(
        "order_id", (F.col("review_score") <= 3).alias("poor"), F.array_distinct(F.regexp_extract_all(text, F.lit(WORD))).alias("words")
    )
    marked = rows.where(F.size("words") > 0).join(late.select("order_id", F.lit(True).alias("late")).distinct(), "order_id", "left")
    # The null word stands in every row and so counts all orders with words.
    words = marked.select("order_id", "poor", "late", F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("word"))
    orders = words.groupBy("word", "order_id").agg(F.max("poor").alias("poor"), F.max(~F.col("poor")).alias("good"), F.max("late").alias("late"))
    counts = materialize(
        orders.groupBy("word").agg(
            F.count_if("poor").alias("poor_orders"), F.count_if("good").alias("good_orders"), F.count_if(F.col("poor") & F.col("late")).alias("late_poor_orders")
        )
    )
    total = counts.where("word is null").select(F.col("poor_orders").alias("all_poor"), F.col("good_orders").alias("all_good"))

    def log_odds(part: str, whole: str):
        return F.log((F.col(part) + F.lit(0.5)) / (F.col(whole) - F.col(part) + F.lit(0.5)))

    score = log_odds("poor_orders", "all_poor") - log_odds("good_orders", "all_good")
    return counts.where("word is not null").crossJoin(F.broadcast(total)).select(
        "word", "poor_orders", "good_orders", "late_poor_orders", F.round(score, 4).cast("decimal(10,4)").alias("complaint_score")
    )
