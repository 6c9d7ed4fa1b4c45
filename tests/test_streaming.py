"""Streaming jobs resume from saved progress and end with the batch answer."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from emporia.plans import facts, sales
from emporia.sources.tables import load_tables, read_table
from emporia.streaming import latest_reviews as stream_reviews
from emporia.streaming import monthly_revenue as stream_revenue
from tests.conftest import data_dir


def land_in_parts(df, folder, parts, key):
    """Split ``df`` into ``parts`` arrival files by a hash of ``key``."""
    for p in range(parts):
        chunk = df.filter(F.pmod(F.xxhash64(key), F.lit(parts)) == p)
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part={p}"))


def test_monthly_revenue_stream_resumes_and_matches_batch(spark, scratch_dir):
    src = data_dir("odd")
    t = load_tables(spark, src)
    orders_in, items_in = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "items")
    os.makedirs(orders_in)
    os.makedirs(items_in)
    # Items arrive before their orders: all item files land first, orders in two steps.
    land_in_parts(t.order_items, os.path.join(items_in, "a"), 2, "order_id")
    land_in_parts(t.shop_orders.filter("order_purchase_timestamp >= '2018-01-01'"), os.path.join(orders_in, "a"), 1, "order_id")
    job = os.path.join(scratch_dir, "job")
    customers = read_table(spark, src, "shop_customers")

    def run():
        # Each landing step is its own subfolder of files; the stream reads them recursively.
        q = stream_revenue.start_monthly_revenue(spark, orders_in + "/*/*", items_in + "/*/*", customers, job)
        q.awaitTermination()

    run()
    land_in_parts(t.shop_orders.filter("order_purchase_timestamp < '2018-01-01'"), os.path.join(orders_in, "b"), 2, "order_id")
    run()
    got = stream_revenue.read_monthly_revenue(spark, job)
    want = sales.sales_monthly(spark, src)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_latest_review_stream_matches_batch_after_restart(spark, scratch_dir):
    src = data_dir("odd")
    reviews = load_tables(spark, src).reviews
    landing = os.path.join(scratch_dir, "reviews")
    job = os.path.join(scratch_dir, "job")
    land_in_parts(reviews.filter("review_creation_date >= '2018-01-01'"), os.path.join(landing, "a"), 2, "review_id")
    stream_reviews.start_latest_reviews(spark, landing + "/*/*", job).awaitTermination()
    # Older rows (and repeats) arrive later; the choice must be revised where they rank higher.
    land_in_parts(reviews.filter("review_creation_date < '2018-01-01'"), os.path.join(landing, "b"), 3, "review_id")
    land_in_parts(reviews.limit(50), os.path.join(landing, "c"), 1, "review_id")
    stream_reviews.start_latest_reviews(spark, landing + "/*/*", job).awaitTermination()
    got = stream_reviews.read_latest_reviews(spark, job)
    want = facts.latest_reviews(spark, src)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
