"""Cleaning views: money from cents to currency units, one readable category name.

The raw tables stay untouched; these are projections over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import amount, readable_category
from emporia.sources.tables import Tables, tables_from


def order_items_clean(t: Tables) -> DataFrame:
    return t.order_items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        amount("price").alias("price"),
        amount("freight_value").alias("freight_value"),
    )


def payments_clean(t: Tables) -> DataFrame:
    return t.payments.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        amount("payment_value").alias("payment_value"),
    )


def product_categories(t: Tables) -> DataFrame:
    """product_id, category_name, original_category_name and the seven attributes.

    The translation table is a list of category names (tens of rows).  No
    broadcast is forced: the planner broadcasts it when its measured size is
    under ``spark.sql.autoBroadcastJoinThreshold`` (products are then never
    shuffled for it) and falls back to a shuffle join if the list ever grows.
    """
    translation = t.category_translation.select(
        F.col("product_category_name").alias("__cat"),
        F.col("product_category_name_english").alias("__english"),
    )
    p = t.products
    return p.join(translation, p.product_category_name == F.col("__cat"), "left").select(
        "product_id",
        readable_category(F.col("__english"), p.product_category_name).alias("category_name"),
        p.product_category_name.alias("original_category_name"),
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def clean_order_items(spark: SparkSession, source) -> DataFrame:
    """Item lines with price and freight in currency units (DECIMAL(12,2))."""
    return order_items_clean(tables_from(spark, source))


def clean_payments(spark: SparkSession, source) -> DataFrame:
    """Payments with the value in currency units (DECIMAL(12,2))."""
    return payments_clean(tables_from(spark, source))


def clean_products(spark: SparkSession, source) -> DataFrame:
    """Products with category_name = English name, else original, else 'Unknown'."""
    return product_categories(tables_from(spark, source))
