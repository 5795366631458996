"""Declared schemas of the marketplace tables.

Every column is nullable: the raw extracts carry NULLs in places the business
rules would not allow, and the reports define what happens to them.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()
TEXT = T.StringType()
INT = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _struct(
        ("order_id", ID),
        ("customer_id", ID),
        ("order_status", TEXT),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_items": _struct(
        ("order_id", ID),
        ("order_item_id", INT),
        ("product_id", ID),
        ("seller_id", ID),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _struct(
        ("order_id", ID),
        ("payment_sequential", INT),
        ("payment_type", TEXT),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ),
    "customers": _struct(
        ("customer_id", ID),
        ("customer_zip_code_prefix", TEXT),
        ("customer_city", TEXT),
        ("customer_state", TEXT),
    ),
    "products": _struct(
        ("product_id", ID),
        ("product_category_name", TEXT),
        ("product_photos_qty", INT),
        ("product_weight_g", INT),
    ),
    "sellers": _struct(
        ("seller_id", ID),
        ("seller_zip_code_prefix", TEXT),
        ("seller_city", TEXT),
        ("seller_state", TEXT),
    ),
    "category_translation": _struct(
        ("product_category_name", TEXT),
        ("product_category_name_english", TEXT),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
