"""Declared schemas of the nine marketplace tables.

Every reader applies these instead of inferring types, so a renamed or missing
column fails at the scan, and identifiers, timestamps and money always arrive
with the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                  T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SHOP_ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", TS), ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS))

ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", TS), ("price", D), ("freight_value", D))

ORDER_REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I),
    ("review_comment_title", S), ("review_comment_message", S),
    ("review_creation_date", TS), ("review_answer_timestamp", TS), ("row_ordinal", L))

ORDER_PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", D))

CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
    ("customer_city", S), ("customer_state", S))

SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S))

PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
    ("product_description_lenght", I), ("product_photos_qty", I),
    ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
    ("product_width_cm", D))

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S), ("product_category_name_english", S))

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
    ("geolocation_city", S), ("geolocation_state", S))

# Table name -> declared schema, in the order the tables are usually listed.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_reviews": ORDER_REVIEWS,
    "order_payments": ORDER_PAYMENTS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "product_category_name_translation": CATEGORY_TRANSLATION,
    "geolocation": GEOLOCATION,
}

TABLE_NAMES = tuple(TABLE_SCHEMAS)
