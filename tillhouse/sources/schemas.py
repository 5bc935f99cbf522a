"""Schemas, required ID columns and export file names for the raw tables.

Timestamps, amounts and scores are read as strings, leaving parsing to the cleaning step.
"""


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_ORDER_COLUMN_TYPES = _string_columns(
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

PRODUCT_MEASURES = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

COLUMN_TYPES = {
    "raw_orders": _ORDER_COLUMN_TYPES,
    "raw_order_updates": {**_ORDER_COLUMN_TYPES, "exported_at": "timestamp_ntz"},
    "raw_customers": {
        **_string_columns("customer_id", "customer_unique_id"),
        "customer_zip_code_prefix": "bigint",
        **_string_columns("customer_city", "customer_state"),
    },
    "raw_order_items": {
        "order_id": "string",
        "order_item_id": "int",
        **_string_columns(
            "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"
        ),
    },
    "raw_products": {
        **_string_columns("product_id", "product_category_name"),
        **dict.fromkeys(PRODUCT_MEASURES, "int"),
    },
    "raw_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "string",
    },
    "raw_reviews": _string_columns(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "raw_sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        **_string_columns("seller_city", "seller_state"),
    },
    "raw_geolocation": {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        **_string_columns("geolocation_city", "geolocation_state"),
    },
    "raw_category_translation": _string_columns(
        "product_category_name", "product_category_name_english"
    ),
    "submissions": {
        "submission_id": "bigint",
        "submitted_at": "timestamp_ntz",
        **_string_columns(
            "seller_id",
            "seller_city",
            "seller_state",
            "order_id",
            "order_purchase_timestamp",
            "customer_zip_code_prefix",
            "product_id",
            "product_photos_qty",
            "product_weight_g",
            "product_length_cm",
            "geolocation_lat",
            "geolocation_lng",
            "price",
            "freight_value",
            "payment_installments",
            "review_score",
            "review_comment_message",
            "coupon_code",
        ),
    },
}

REQUIRED_IDS = {
    "raw_orders": ("order_id", "customer_id"),
    "raw_customers": ("customer_id",),
    "raw_order_items": ("order_id", "product_id", "seller_id"),
    "raw_products": ("product_id",),
    "raw_payments": ("order_id",),
    "raw_reviews": ("review_id", "order_id"),
    "raw_sellers": ("seller_id",),
    "raw_geolocation": ("geolocation_zip_code_prefix",),
}

# The column in each table that foreign keys reference.
PRIMARY_KEYS = {
    "raw_orders": "order_id",
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_sellers": "seller_id",
    "raw_geolocation": "geolocation_zip_code_prefix",
    "raw_category_translation": "product_category_name",
}

# File names of the marketplace's nine CSV exports.
EXPORT_FILES = {
    "raw_orders": "orders.csv",
    "raw_customers": "customers.csv",
    "raw_order_items": "order_items.csv",
    "raw_products": "products.csv",
    "raw_payments": "payments.csv",
    "raw_reviews": "reviews.csv",
    "raw_sellers": "sellers.csv",
    "raw_geolocation": "geolocation.csv",
    "raw_category_translation": "product_category_translation.csv",
}


def declared_schema(table: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMN_TYPES[table].items())
