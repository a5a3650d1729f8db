"""Frequent itemset mining over the product categories that each customer buys.

Spark's FP-growth has no limit on itemset size, so a few accounts that buy everything would make it enumerate
every subset of the catalogue. This module instead extends only frequent itemsets, one category at a time,
up to a maximum size.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.models.marketplace import Marketplace
from patronage.models.orders import filter_valid_orders
from patronage.operators.frames import union_all
from patronage.operators.joins import null_safe_join
from patronage.scratch import materialize


def get_purchased_categories(market: Marketplace) -> DataFrame:
    """Return the distinct (customer, `category`) pairs in valid orders."""
    purchases = market.items.join(
        filter_valid_orders(market.customer_orders), "order_id"
    ).join(market.products, "product_id")
    return (
        purchases.select(
            CUSTOMER_UNIQUE_ID, F.col("product_category_name").alias("category")
        )
        .dropna()
        .distinct()
    )


def find_frequent_category_sets(
    purchases: DataFrame,
    min_support: float = 0.002,
    min_customers: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Return all frequent itemsets of two to `max_size` categories, with their support and lift."""
    purchases = materialize(purchases)
    basket_count = purchases.select(CUSTOMER_UNIQUE_ID).distinct().count()
    is_frequent = F.col("persons") >= max(
        min_customers, ceil(basket_count * Fraction(str(min_support)))
    )
    frequent_items = materialize(
        purchases.groupBy("category")
        .agg(F.count("*").alias("persons"))
        .filter(is_frequent)
    )

    # Keep only frequent categories to bound basket size. Group identical baskets so they are processed once.
    baskets = materialize(
        null_safe_join(purchases, frequent_items, ["category"], "left_semi")
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(F.sort_array(F.collect_list("category")).alias("rest"))
        .filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("persons"))
        # The baskets are small but explode into many itemsets, so AQE must not coalesce their partitions.
        .repartition(purchases.sparkSession.sparkContext.defaultParallelism)
    )
    prefixes = _extend_itemsets(
        baskets.withColumn("members", F.array().cast("array<string>"))
    )
    levels = []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(prefixes)
        frequent_itemsets = materialize(
            candidates.groupBy("members")
            .agg(F.sum("persons").alias("persons"))
            .filter(is_frequent)
        )
        levels.append(frequent_itemsets)
        if size < max_size:
            prefixes = materialize(
                null_safe_join(candidates, frequent_itemsets, ["members"], "left_semi")
            )

    support = F.col("persons") / basket_count
    return (
        union_all(levels)
        .withColumn("category", F.explode("members"))
        .join(
            frequent_items.select("category", support.alias("own_support")), "category"
        )
        .groupBy("members", "persons")
        .agg(F.product("own_support").alias("chance"))
        .select(
            F.array_join("members", "|").alias("categories"),
            F.size("members").alias("set_size"),
            "persons",
            support.alias("support"),
            (support / F.col("chance")).alias("lift"),
        )
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one category, producing a row for every later category in its sorted basket."""
    return itemsets.select(
        "*", F.posexplode("rest").alias("position", "category")
    ).select(
        F.array_append("members", F.col("category")).alias("members"),
        F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
        "persons",
    )
