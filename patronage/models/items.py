"""Item-level facts: each unit sold with its category, seller and purchase time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.columns import ORDER_LINE_KEY, PURCHASED_AT
from patronage.functions.keys import surrogate_key
from patronage.operators.lookup import join_lookup

ITEM_KEY = "order_item_key"


def with_item_key(items: DataFrame) -> DataFrame:
    """Add the order line's surrogate key as the first column."""
    return items.select(surrogate_key(*ORDER_LINE_KEY).alias(ITEM_KEY), "*")


def with_category(
    items: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add the local and English category names. Joining translations to products first saves a join on items."""
    categories = products.select("product_id", "product_category_name")
    return join_lookup(
        items,
        categories.join(translations, "product_category_name", "left"),
        "product_id",
        sample_from,
    )


def with_seller_state(
    items: DataFrame, sellers: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add the state that the item ships from."""
    return join_lookup(
        items, sellers.select("seller_id", "seller_state"), "seller_id", sample_from
    )


def enrich_items(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    sellers: DataFrame,
    in_bulk: bool = False,
) -> DataFrame:
    """Return one enriched row per staged item with a matching order. Unmatched lookups keep the row, with nulls.

    Products and sellers grow with the data, so there are no join hints: AQE broadcasts a side that is
    small at runtime, and otherwise splits the skewed partitions of hot products and sellers.
    Use `in_bulk` for a full stored table. It first finds the most frequent products and sellers, so their
    items avoid a shuffle in these two lookups.
    """
    order_times = orders.select("order_id", PURCHASED_AT)
    if in_bulk:
        items_with_state = with_seller_state(items, sellers, sample_from=items)
        enriched = with_category(
            items_with_state, products, translations, sample_from=items
        ).join(order_times, "order_id")
    else:
        enriched = with_seller_state(
            with_category(items.join(order_times, "order_id"), products, translations),
            sellers,
        )
    return with_item_key(
        enriched.select(
            *ORDER_LINE_KEY,
            "product_id",
            "seller_id",
            "price",
            "freight_value",
            "item_total",
            "product_category_name",
            "product_category_name_english",
            "seller_state",
            PURCHASED_AT,
        )
    )


def compute_item_totals(items: DataFrame) -> DataFrame:
    """Sum price plus freight per order, ignoring rows where either is null."""
    return items.groupBy("order_id").agg(F.sum("item_total").alias("items_total"))
