"""Data-quality audit of the raw tables: keys, nulls, ranges, date order, orphans, translations.

Every check is built from the generic operators in
:mod:`emporia.operators.checks`; each is one grouped aggregation, one
conditional-count pass or one anti join, so a check costs a scan and at
most one shuffle whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import amount, dec2, divide, pct, to_dec
from emporia.operators.checks import (
    conditional_counts,
    key_duplicates,
    null_profile,
    orphan_count,
    union_all,
)
from emporia.sources.schemas import RAW_SCHEMAS
from emporia.sources.tables import Tables, tables_from


def dq_schema(spark: SparkSession, source) -> DataFrame:
    """Every column of the seven raw tables with type and position, as read (metadata only)."""
    t = tables_from(spark, source)
    rows = [
        (name, f.name, i + 1, f.dataType.simpleString().replace("timestamp_ntz", "timestamp"), f.nullable)
        for name, df in t.items()
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "table_name string, column_name string, ordinal_position int, data_type string, is_nullable boolean"
    return spark.createDataFrame(rows, schema).orderBy("table_name", "ordinal_position")


def dq_row_counts(spark: SparkSession, source) -> DataFrame:
    """Rows per raw table, repeats counted."""
    t = tables_from(spark, source)
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in t.items()]
    )


def dq_dup_single_keys(spark: SparkSession, source) -> DataFrame:
    """Values repeated in the key column of orders, customers, products and translations."""
    t = tables_from(spark, source)
    keyed = [
        ("shop_orders", t.shop_orders, "order_id"),
        ("shop_customers", t.shop_customers, "customer_id"),
        ("products", t.products, "product_id"),
        ("category_translation", t.category_translation, "product_category_name"),
    ]
    return union_all(
        [
            key_duplicates(df.select(F.col(k).alias("key_value")), ["key_value"]).select(
                F.lit(name).alias("table_name"), "key_value", "duplicate_count"
            )
            for name, df, k in keyed
        ]
    )


def dq_dup_order_items(spark: SparkSession, source) -> DataFrame:
    """(order_id, order_item_id) pairs held by more than one item row."""
    t = tables_from(spark, source)
    return key_duplicates(t.order_items, ["order_id", "order_item_id"]).orderBy(
        F.col("duplicate_count").desc(), "order_id", "order_item_id"
    )


def dq_dup_payments(spark: SparkSession, source) -> DataFrame:
    """(order_id, payment_sequential) pairs held by more than one payment row."""
    t = tables_from(spark, source)
    return key_duplicates(t.payments, ["order_id", "payment_sequential"])


def dq_dup_review_id(spark: SparkSession, source) -> DataFrame:
    """Review ids used by more than one review row, most used first."""
    t = tables_from(spark, source)
    return key_duplicates(t.reviews, ["review_id"]).orderBy(F.col("duplicate_count").desc(), "review_id")


def dq_multi_review_orders(spark: SparkSession, source) -> DataFrame:
    """Orders carrying more than one review row, most reviewed first."""
    t = tables_from(spark, source)
    return key_duplicates(t.reviews, ["order_id"], "review_count").orderBy(F.col("review_count").desc(), "order_id")


def dq_dup_review_order(spark: SparkSession, source) -> DataFrame:
    """(review_id, order_id) pairs repeated in the review table."""
    t = tables_from(spark, source)
    return key_duplicates(t.reviews, ["review_id", "order_id"])


def dq_null_profile(spark: SparkSession, source) -> DataFrame:
    """Rows and nulls of every column of every raw table (one pass per table)."""
    t = tables_from(spark, source)
    prof = union_all([null_profile(df, name) for name, df in t.items()])
    return prof.select(
        "table_name",
        "column_name",
        "total_rows",
        "missing_rows",
        pct("missing_rows", "total_rows").alias("missing_pct"),
    )


def dq_order_status_profile(spark: SparkSession, source) -> DataFrame:
    """Orders and their percentage per order status."""
    t = tables_from(spark, source)
    g = t.shop_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("total_orders"))
    total = g.agg(F.sum("total_orders").alias("__all"))
    return (
        g.crossJoin(F.broadcast(total))
        .select("order_status", "total_orders", pct("total_orders", "__all").alias("percentage_of_orders"))
        .orderBy(F.col("total_orders").desc(), "order_status")
    )


def dq_missing_dates_by_status(spark: SparkSession, source) -> DataFrame:
    """Per order status: orders lacking approval, carrier hand-over and delivery timestamps."""
    t = tables_from(spark, source)
    return t.shop_orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_approved_at").isNull()).alias("orders_without_approval_date"),
        F.count_if(F.col("order_delivered_carrier_date").isNull()).alias("orders_without_carrier_date"),
        F.count_if(F.col("order_delivered_customer_date").isNull()).alias("orders_without_delivery_date"),
    )


META = ["product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g"]
DIMENSIONS = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def dq_products_missing_meta(spark: SparkSession, source, n: int = 100) -> DataFrame:
    """The first ``n`` products by id lacking any of five metadata values."""
    t = tables_from(spark, source)
    missing = F.lit(False)
    for c in META:
        missing = missing | F.col(c).isNull()
    return t.products.filter(missing).orderBy("product_id").limit(n)


def dq_product_null_pattern(spark: SparkSession, source) -> DataFrame:
    """Products missing all descriptive metadata; products missing any dimension."""
    t = tables_from(spark, source)
    all_meta = F.lit(True)
    for c in META[:4]:
        all_meta = all_meta & F.col(c).isNull()
    any_dim = F.lit(False)
    for c in DIMENSIONS:
        any_dim = any_dim | F.col(c).isNull()
    return t.products.agg(
        F.count_if(all_meta).alias("products_missing_all_metadata"),
        F.count_if(any_dim).alias("products_missing_dimensions"),
    )


def dq_range_violations(spark: SparkSession, source) -> DataFrame:
    """Rows whose money or score values fall outside their valid range."""
    t = tables_from(spark, source)
    return union_all(
        [
            conditional_counts(
                t.order_items,
                {"price_nonpositive": F.col("price") <= 0, "freight_negative": F.col("freight_value") < 0},
                "check_name",
                "violating_rows",
            ),
            conditional_counts(
                t.payments,
                {"payment_negative": F.col("payment_value") < 0, "payment_zero": F.col("payment_value") == 0},
                "check_name",
                "violating_rows",
            ),
            conditional_counts(
                t.reviews,
                {"review_score_invalid": (F.col("review_score") < 1) | (F.col("review_score") > 5)},
                "check_name",
                "violating_rows",
            ),
        ]
    )


def dq_item_value_range(spark: SparkSession, source) -> DataFrame:
    """Minimum, maximum and mean item price and freight in raw cents."""
    t = tables_from(spark, source)
    return t.order_items.agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        dec2(divide(to_dec(F.sum("price")), F.count("price"))).alias("avg_price"),
        F.min("freight_value").alias("min_freight"),
        F.max("freight_value").alias("max_freight"),
    )


def dq_payment_types(spark: SparkSession, source) -> DataFrame:
    """Payment records and total raw value per payment type."""
    t = tables_from(spark, source)
    return (
        t.payments.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("payment_records"), F.sum("payment_value").alias("total_payment_value"))
        .orderBy(F.col("payment_records").desc(), "payment_type")
    )


def dq_review_scores(spark: SparkSession, source) -> DataFrame:
    """Review rows per score value, out-of-range values included."""
    t = tables_from(spark, source)
    return t.reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("review_count")).orderBy("review_score")


def dq_date_range(spark: SparkSession, source) -> DataFrame:
    """Earliest and latest purchase timestamp over all orders."""
    t = tables_from(spark, source)
    return t.shop_orders.agg(
        F.min("order_purchase_timestamp").alias("first_purchase_timestamp"),
        F.max("order_purchase_timestamp").alias("last_purchase_timestamp"),
    )


def dq_date_order_violations(spark: SparkSession, source) -> DataFrame:
    """Orders whose lifecycle timestamps are out of order (both sides present)."""
    t = tables_from(spark, source)
    o = t.shop_orders
    return conditional_counts(
        o,
        {
            "approval_before_purchase": F.col("order_approved_at") < F.col("order_purchase_timestamp"),
            "delivery_before_purchase": F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"),
            "delivery_before_carrier": F.col("order_delivered_customer_date") < F.col("order_delivered_carrier_date"),
        },
        "check_name",
        "violating_orders",
    )


def dq_orphans(spark: SparkSession, source) -> DataFrame:
    """Child rows whose parent row is missing, for the five foreign-key links."""
    t = tables_from(spark, source)
    return union_all(
        [
            orphan_count(t.shop_orders, t.shop_customers, "customer_id", "customer_id", "orders_without_customer"),
            orphan_count(t.order_items, t.shop_orders, "order_id", "order_id", "items_without_order"),
            orphan_count(t.order_items, t.products, "product_id", "product_id", "items_without_product"),
            orphan_count(t.payments, t.shop_orders, "order_id", "order_id", "payments_without_order"),
            orphan_count(t.reviews, t.shop_orders, "order_id", "order_id", "reviews_without_order"),
        ]
    )


def dq_blank_translation(spark: SparkSession, source) -> DataFrame:
    """Translation rows whose original or English name is null or only blanks."""
    t = tables_from(spark, source)

    def blank(c):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    return t.category_translation.filter(blank("product_category_name") | blank("product_category_name_english"))


def untranslated_categories(t: Tables) -> DataFrame:
    cats = t.products.select("product_category_name").filter(F.col("product_category_name").isNotNull()).distinct()
    known = t.category_translation.select("product_category_name")
    return cats.join(known, "product_category_name", "left_anti")


def dq_untranslated(spark: SparkSession, source) -> DataFrame:
    """Distinct product categories without a translation row."""
    t = tables_from(spark, source)
    return untranslated_categories(t).orderBy("product_category_name")


def dq_translation_coverage(spark: SparkSession, source) -> DataFrame:
    """Per untranslated category: its products and the distinct orders that bought them."""
    t = tables_from(spark, source)
    missing = untranslated_categories(t)
    # The untranslated set is usually a handful of names; adaptive execution
    # broadcasts it after measuring it, else the join stays a shuffle join.
    prods = t.products.select("product_id", "product_category_name").join(missing, "product_category_name")
    per_cat = prods.groupBy("product_category_name").agg(F.countDistinct("product_id").alias("product_count"))
    orders = (
        t.order_items.select("order_id", "product_id")
        .join(prods, "product_id")
        .groupBy("product_category_name")
        .agg(F.countDistinct("order_id").alias("order_count"))
    )
    return (
        per_cat.join(orders, "product_category_name", "left")
        .select("product_category_name", "product_count", F.coalesce("order_count", F.lit(0)).alias("order_count"))
        .orderBy(F.col("order_count").desc(), "product_category_name")
    )


def dq_core_join_preview(spark: SparkSession, source, n: int = 20) -> DataFrame:
    """``n`` rows of orders joined with customers, items, products and translations, by order and line.

    The first ``n`` joined rows come from at most ``n`` orders: the smallest order ids
    that have a customer and at least one item.  Those ids are found with joins of key
    columns only (a per-task top-``n``, no global sort); being ``n`` at most, they are
    broadcast, so that wide rows of other orders are dropped where they are read.
    """
    from emporia.plans.clean import product_categories

    t = tables_from(spark, source)
    first_ids = (
        t.shop_orders.select("order_id", "customer_id")
        .join(t.shop_customers.select("customer_id"), "customer_id", "left_semi")
        .join(t.order_items.select("order_id"), "order_id", "left_semi")
        .select("order_id")
        .orderBy("order_id")
        .limit(n)
    )
    joined = (
        t.shop_orders.join(F.broadcast(first_ids), "order_id", "left_semi")
        .join(t.shop_customers, "customer_id")
        .join(t.order_items.join(F.broadcast(first_ids), "order_id", "left_semi"), "order_id")
        .join(product_categories(t).select("product_id", "category_name", "original_category_name"), "product_id", "left")
    )
    return joined.select(
        "order_id",
        "order_item_id",
        "customer_unique_id",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        "product_id",
        "original_category_name",
        "category_name",
        "seller_id",
        amount("price").alias("price"),
        amount("freight_value").alias("freight_value"),
    ).orderBy("order_id", "order_item_id").limit(n)


def dq_money_preview(spark: SparkSession, source, n: int = 20) -> DataFrame:
    """``n`` item rows and ``n`` payment rows: raw cents beside corrected amounts."""
    t = tables_from(spark, source)
    items = (
        t.order_items.orderBy("order_id", "order_item_id")
        .limit(n)
        .select(
            F.lit("order_items").alias("table_name"),
            "order_id",
            F.col("order_item_id").alias("line"),
            F.col("price").alias("raw_value"),
            amount("price").alias("corrected_value"),
            F.col("freight_value").alias("raw_freight"),
            amount("freight_value").alias("corrected_freight"),
        )
    )
    pays = (
        t.payments.orderBy("order_id", "payment_sequential")
        .limit(n)
        .select(
            F.lit("payments").alias("table_name"),
            "order_id",
            F.col("payment_sequential").alias("line"),
            F.col("payment_value").alias("raw_value"),
            amount("payment_value").alias("corrected_value"),
            F.lit(None).cast("bigint").alias("raw_freight"),
            F.lit(None).cast("decimal(12,2)").alias("corrected_freight"),
        )
    )
    return items.unionByName(pays)


def review_text_profile(spark: SparkSession, source) -> DataFrame:
    """Per review score: share of reviews with a title, a message or either, and quartiles of message length.

    Reviews are counted per score and length first; the quartiles come from those counts.
    """
    t = tables_from(spark, source)
    written = lambda c: F.coalesce(F.col(c).rlike(r"[^ \t\n\r]"), F.lit(False))
    title, message = written("review_comment_title"), written("review_comment_message")
    length = F.when(message, F.length("review_comment_message"))
    counts = t.reviews.groupBy("review_score", title.alias("title"), length.alias("length")).agg(F.count(F.lit(1)).alias("n"))
    share = lambda rows: F.sum(F.when(rows, F.col("n")).otherwise(0)) * 100.0 / F.sum("n")
    has_message = F.col("length").isNotNull()
    quartile = lambda p: F.percentile("length", p, F.when(has_message, F.col("n")).otherwise(0))
    return counts.groupBy("review_score").agg(
        F.sum("n").alias("review_count"),
        share(F.col("title")).alias("title_pct"),
        share(has_message).alias("message_pct"),
        share(F.col("title") | has_message).alias("any_text_pct"),
        quartile(0.25).alias("length_q1"),
        quartile(0.5).alias("length_median"),
        quartile(0.75).alias("length_q3"),
    )
