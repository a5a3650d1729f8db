"""Explicit schemas for all sources, keyed by logical source name."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw marketplace extracts. Zip prefixes are strings to preserve leading zeros. All review columns are
# strings because malformed records have shifted columns; validation is left to staging.
RAW_SCHEMAS = {
    "customers": _schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "orders": _schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        order_approved_at=TIME,
        order_delivered_carrier_date=TIME,
        order_delivered_customer_date=TIME,
        order_estimated_delivery_date=TIME,
    ),
    "order_items": _schema(
        order_id=TEXT,
        order_item_id=LONG,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=MONEY,
        freight_value=MONEY,
    ),
    "order_payments": _schema(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=MONEY,
    ),
    "order_reviews": _schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=TEXT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TEXT,
        review_answer_timestamp=TEXT,
    ),
    "products": _schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    "sellers": _schema(
        seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
    ),
    "geolocation": _schema(
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
}

# Manually maintained lookup table that maps local category names to English.
LOOKUP_SOURCE = "category_translation"
LOOKUP_SCHEMA = _schema(product_category_name=TEXT, product_category_name_english=TEXT)

# All sources that the models depend on.
MODEL_SOURCES = (*RAW_SCHEMAS, LOOKUP_SOURCE)

# Parquet extracts add a warehouse arrival timestamp to orders, plus two change feeds of corrected rows.
_ARRIVAL_FIELDS = _schema(arrived_at=TIME).fields
_EDIT_FIELDS = _schema(edit_id=LONG, edited_at=TIME).fields + _ARRIVAL_FIELDS
EXTRACT_SCHEMAS = {
    **RAW_SCHEMAS,
    LOOKUP_SOURCE: LOOKUP_SCHEMA,
    "orders": StructType(RAW_SCHEMAS["orders"].fields + _ARRIVAL_FIELDS),
    "order_item_edits": StructType(RAW_SCHEMAS["order_items"].fields + _EDIT_FIELDS),
    "customer_edits": StructType(RAW_SCHEMAS["customers"].fields + _EDIT_FIELDS),
}
