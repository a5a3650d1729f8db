"""Staging views that conform each source to a fixed schema. Call a view with the raw DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from patronage.columns import DELIVERED_AT, ESTIMATED_DELIVERY_AT
from patronage.functions.parsing import parse_review_score_sql, parse_timestamp_sql
from patronage.models.view import View
from patronage.operators.latest import get_latest_per_key
from patronage.sources.schemas import LOOKUP_SCHEMA, MONEY, RAW_SCHEMAS, TIME


def _cast_sql(column: str, data_type: DataType) -> str:
    """Build a SQL cast, which is a no-op unless the source column was stored as a string."""
    return f"CAST({column} AS {data_type.simpleString()})"


def _build_select_exprs(schema: StructType, *derived_exprs: str) -> list[str]:
    """Build expressions that cast each schema field to its declared type, followed by `derived_exprs`."""
    return [
        *(
            f"{_cast_sql(field.name, field.dataType)} AS {field.name}"
            for field in schema
        ),
        *derived_exprs,
    ]


customers = View(
    "One row per checkout, with the person and the address given.",
    _build_select_exprs(RAW_SCHEMAS["customers"]),
)

orders = View(
    "One row per order. Full timestamps decide lateness, which is null if either is missing.",
    _build_select_exprs(
        RAW_SCHEMAS["orders"],
        f"{_cast_sql(DELIVERED_AT, TIME)} > {_cast_sql(ESTIMATED_DELIVERY_AT, TIME)} AS is_delivered_late",
    ),
)

ITEM_TOTAL_EXPR = (
    f"{_cast_sql('price', MONEY)} + {_cast_sql('freight_value', MONEY)} AS item_total"
)

order_items = View(
    "One row per unit sold, with its price plus freight.",
    _build_select_exprs(RAW_SCHEMAS["order_items"], ITEM_TOTAL_EXPR),
)

order_payments = View(
    "One row per payment; an order may have several.",
    _build_select_exprs(RAW_SCHEMAS["order_payments"]),
)

products = View(
    "One row per product, with its category and size.",
    _build_select_exprs(RAW_SCHEMAS["products"]),
)

sellers = View(
    "One row per seller, with the place that it ships from.",
    _build_select_exprs(RAW_SCHEMAS["sellers"]),
)

category_translation = View(
    "The English name of each product category.", _build_select_exprs(LOOKUP_SCHEMA)
)

geo_centroids = View(
    "One row per zip prefix: the mean of all its points, and the first of its place names by code point.",
    [
        "avg(geolocation_lat) AS geolocation_lat",
        "avg(geolocation_lng) AS geolocation_lng",
        "min(geolocation_city) AS geolocation_city",
        "min(geolocation_state) AS geolocation_state",
    ],
    group_by="geolocation_zip_code_prefix",
)

REVIEW_PARSE_EXPRS = {
    "review_score": parse_review_score_sql("review_score"),
    "review_creation_date": parse_timestamp_sql("review_creation_date"),
    "review_answer_timestamp": parse_timestamp_sql("review_answer_timestamp"),
}

# An order's latest review has the greatest struct value. Nulls sort lowest in each field.
REVIEW_SORT_KEY = (
    f"struct({REVIEW_PARSE_EXPRS['review_creation_date']} AS created, "
    f"{REVIEW_PARSE_EXPRS['review_answer_timestamp']} AS answered, review_id, review_score)"
)

order_reviews = View(
    "The latest review of each order, if its score is 1 to 5. A bad latest review hides older ones.",
    [
        f"max({REVIEW_SORT_KEY}).review_id AS review_id",
        f"{parse_review_score_sql(f'max({REVIEW_SORT_KEY}).review_score')} AS review_score",
        f"max({REVIEW_SORT_KEY}).created AS review_creation_date",
        f"max({REVIEW_SORT_KEY}).answered AS review_answer_timestamp",
    ],
    where="order_id IS NOT NULL",
    group_by="order_id",
    having="review_score IS NOT NULL",
)


def get_latest_reviews(raw_reviews_df: DataFrame) -> DataFrame:
    """Return the latest raw review for each order, without validating its score."""
    return get_latest_per_key(
        raw_reviews_df.filter(F.isnotnull("order_id")),
        ["order_id"],
        [F.expr(REVIEW_SORT_KEY)],
    )


def parse_reviews(raw_reviews_df: DataFrame) -> DataFrame:
    """Parse review scores and timestamps without deduplicating. Invalid values become null."""
    return raw_reviews_df.withColumns(
        {name: F.expr(sql) for name, sql in REVIEW_PARSE_EXPRS.items()}
    )
