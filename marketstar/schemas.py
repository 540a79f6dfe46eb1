"""Declared schemas, intended keys, references and text limits of the raw tables.

The raw tables are read with these schemas, never inferred. Keys and
references are not enforced by the storage format, so the validation jobs in
``marketstar.operators.checks`` report where the data breaks them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
SIZE = DecimalType(18, 4)
COORDINATE = DecimalType(38, 20)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "customers": _struct(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", StringType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
    ),
    "sellers": _struct(
        ("seller_id", StringType()),
        ("seller_zip_code_prefix", StringType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
    ),
    "products": _struct(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_name_lenght", IntegerType()),
        ("product_description_lenght", IntegerType()),
        ("product_photos_qty", IntegerType()),
        ("product_weight_g", SIZE),
        ("product_length_cm", SIZE),
        ("product_height_cm", SIZE),
        ("product_width_cm", SIZE),
    ),
    "category_translation": _struct(
        ("product_category_name", StringType()),
        ("product_category_name_english", StringType()),
    ),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", StringType()),
        ("geolocation_lat", COORDINATE),
        ("geolocation_lng", COORDINATE),
        ("geolocation_city", StringType()),
        ("geolocation_state", StringType()),
    ),
    "shop_orders": _struct(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", TimestampNTZType()),
        ("order_approved_at", TimestampNTZType()),
        ("order_delivered_carrier_date", TimestampNTZType()),
        ("order_delivered_customer_date", TimestampNTZType()),
        ("order_estimated_delivery_date", TimestampNTZType()),
    ),
    "order_items": _struct(
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("shipping_limit_date", TimestampNTZType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _struct(
        ("order_id", StringType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", IntegerType()),
        ("payment_value", MONEY),
    ),
    "order_reviews": _struct(
        ("review_id", StringType()),
        ("order_id", StringType()),
        ("review_score", IntegerType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", TimestampNTZType()),
        ("review_answer_timestamp", TimestampNTZType()),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Intended primary keys; geolocation declares none.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "category_translation": ("product_category_name",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
)

# Declared maximum text lengths in characters, per table and column.
COLUMN_LIMITS: dict[str, dict[str, int]] = {
    "customers": {
        "customer_id": 50,
        "customer_unique_id": 50,
        "customer_zip_code_prefix": 10,
        "customer_city": 100,
        "customer_state": 5,
    },
    "sellers": {
        "seller_id": 50,
        "seller_zip_code_prefix": 10,
        "seller_city": 100,
        "seller_state": 5,
    },
    "products": {"product_id": 50, "product_category_name": 100},
    "category_translation": {
        "product_category_name": 100,
        "product_category_name_english": 100,
    },
    "geolocation": {
        "geolocation_zip_code_prefix": 10,
        "geolocation_city": 100,
        "geolocation_state": 5,
    },
    "shop_orders": {"order_id": 50, "customer_id": 50, "order_status": 20},
    "order_items": {"order_id": 50, "product_id": 50, "seller_id": 50},
    "order_payments": {"order_id": 50, "payment_type": 30},
    "order_reviews": {"review_id": 50, "order_id": 50},
}

# Free-text columns that may hold commas, quotes and line breaks in CSV input.
MULTILINE_TABLES = frozenset({"order_reviews"})
