"""Fixed schemas of the seven raw marketplace tables.

Column names keep the export's own spelling (``product_name_lenght``).  Ids
are strings, money columns are whole cents (BIGINT) and timestamps carry no
time zone, so they are read as TIMESTAMP_NTZ and never shifted by the session
time zone.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, L, T = StringType(), IntegerType(), LongType(), TimestampNTZType()


def _schema(*cols):
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SHOP_ORDERS = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", T),
    ("order_approved_at", T),
    ("order_delivered_carrier_date", T),
    ("order_delivered_customer_date", T),
    ("order_estimated_delivery_date", T),
)

SHOP_CUSTOMERS = _schema(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", S),
    ("customer_city", S),
    ("customer_state", S),
)

ORDER_ITEMS = _schema(
    ("order_id", S),
    ("order_item_id", I),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", T),
    ("price", L),
    ("freight_value", L),
)

PRODUCTS = _schema(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_lenght", I),
    ("product_description_lenght", I),
    ("product_photos_qty", I),
    ("product_weight_g", I),
    ("product_length_cm", I),
    ("product_height_cm", I),
    ("product_width_cm", I),
)

PAYMENTS = _schema(
    ("order_id", S),
    ("payment_sequential", I),
    ("payment_type", S),
    ("payment_installments", I),
    ("payment_value", L),
)

REVIEWS = _schema(
    ("review_id", S),
    ("order_id", S),
    ("review_score", I),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", T),
    ("review_answer_timestamp", T),
)

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S),
    ("product_category_name_english", S),
)

# Table name -> schema, in the order reports list the tables.
RAW_SCHEMAS = {
    "shop_orders": SHOP_ORDERS,
    "shop_customers": SHOP_CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
    "category_translation": CATEGORY_TRANSLATION,
}
