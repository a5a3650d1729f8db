"""Product recommendations based on each customer's category affinity.

The model assumes a customer chooses a category from their purchase history, smoothed with a global prior, and then
a product by its popularity within that category. Each product belongs to two *candidate pools* (the `shelf` column),
its category's pool and the global pool, both sorted by popularity. A customer's best candidates are at the top of
the pools they have purchased from, so the exact top N is found without scoring every customer-product pair.

Pools are split into fixed-size blocks, so row size does not grow with the catalogue or with a customer's
history. A customer who has already purchased a pool's top products simply scans more blocks.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.functions.times import timestamp_ntz_literal
from patronage.learning.fitting import Metrics, save_metrics
from patronage.models.marketplace import Marketplace
from patronage.models.orders import filter_dated_orders, filter_valid_orders
from patronage.operators.joins import null_safe_join, compute_key_presence
from patronage.operators.latest import get_top_n_per_key
from patronage.operators.running import with_running_aggregates
from patronage.scratch import materialize_as_parquet
from patronage.sources.extract import export

# Weight of the global prior, expressed as a number of the customer's own purchases.
SMOOTHING_PURCHASES = 6
GLOBAL_POOL = "all"
# A customer's purchased slots in a block are stored as a bitmask in a single long.
BLOCK_SIZE = 64
# Each task generates candidates for about this many purchases and handles this many salt buckets of a hot block.
PURCHASES_PER_TASK = 100_000
BUCKETS_PER_TASK = 8


def recommend_products(
    marketplace: Marketplace, cutoff: datetime, folder: str, top_n: int = 10
) -> DataFrame:
    """Save and return recommendations of unpurchased products for every customer who bought before the cutoff.

    Later purchases are used only for evaluation, to compare hit counts against a best-seller baseline.
    """
    purchases = materialize_as_parquet(_get_first_purchases(marketplace, cutoff))
    history = purchases.filter("is_history")
    pools = _build_candidate_pools(history)
    recommendations = export(
        _rank_unpurchased_products(history, pools, top_n), f"{folder}/recommendations"
    )
    save_metrics(
        purchases.sparkSession,
        f"{folder}/quality",
        _count_hits(purchases, recommendations, pools, top_n),
    )
    return recommendations


def _get_first_purchases(marketplace: Marketplace, cutoff: datetime) -> DataFrame:
    """Return one row per customer and known product, with its pool and whether it was bought before the cutoff."""
    pool = F.concat_ws(":", F.lit("category"), "product_category_name")
    order_items = marketplace.items.join(
        filter_valid_orders(filter_dated_orders(marketplace.customer_orders)),
        "order_id",
    )
    return (
        null_safe_join(order_items, marketplace.products, ["product_id"])
        .groupBy(CUSTOMER_UNIQUE_ID, "product_id", pool.alias("shelf"))
        .agg((F.min(PURCHASED_AT) < timestamp_ntz_literal(cutoff)).alias("is_history"))
    )


def _build_candidate_pools(history: DataFrame) -> DataFrame:
    """Return each product's `block` and `slot` in both of its pools, with its share of pool sales and total sales."""
    buyer_counts = history.groupBy("product_id", "shelf").agg(
        F.count("*").alias("buyers")
    )
    pool_products = materialize_as_parquet(
        buyer_counts.withColumn(
            "shelf", F.explode(F.array("shelf", F.lit(GLOBAL_POOL)))
        )
    )
    ranked = with_running_aggregates(
        pool_products,
        ["shelf"],
        [F.desc("buyers"), "product_id"],
        sums={"place": F.lit(1)},
    )
    pool_sales = pool_products.groupBy("shelf").agg(F.sum("buyers").alias("sales"))
    total_sales = (
        pool_products.filter(F.col("shelf") == GLOBAL_POOL)
        .agg(F.sum("buyers"))
        .scalar()
    )
    return materialize_as_parquet(
        null_safe_join(ranked, pool_sales, ["shelf"]).select(
            "product_id",
            "shelf",
            F.floor(F.col("place") / BLOCK_SIZE).alias("block"),
            (F.col("place") % BLOCK_SIZE).cast("int").alias("slot"),
            (F.col("buyers") / F.col("sales")).alias("shelf_share"),
            (F.col("buyers") / total_sales).alias("overall_share"),
        )
    )


def _rank_unpurchased_products(
    history: DataFrame, pools: DataFrame, top_n: int
) -> DataFrame:
    """Return each customer's `top_n` highest-scoring unpurchased products, ranked by `pick_rank`."""
    candidates = _generate_block_candidates(history, pools, top_n)
    # A product is a candidate at most twice (once per pool), so lower-ranked blocks cannot affect the top N.
    top_blocks = get_top_n_per_key(
        candidates,
        [CUSTOMER_UNIQUE_ID],
        [F.get("offers", 0).asc_nulls_last()],
        2 * top_n,
        "block_rank",
    )
    sorted_product_ids = F.sort_array(F.flatten(F.collect_list("offers")))["product_id"]
    return (
        top_blocks.groupBy(CUSTOMER_UNIQUE_ID)
        .agg(F.slice(F.array_distinct(sorted_product_ids), 1, top_n).alias("picks"))
        .select(
            CUSTOMER_UNIQUE_ID, F.posexplode("picks").alias("position", "product_id")
        )
        .select(
            CUSTOMER_UNIQUE_ID, (F.col("position") + 1).alias("pick_rank"), "product_id"
        )
    )


def _generate_block_candidates(
    history: DataFrame, pools: DataFrame, top_n: int
) -> DataFrame:
    """Return the top unpurchased products per customer and relevant block as `offers`, highest score first.

    If a customer has purchased n products from a pool, its best unpurchased ones are in the first n + `top_n` positions.
    """
    purchased_masks = (
        history.select(CUSTOMER_UNIQUE_ID, "product_id")
        .join(pools, "product_id")
        .groupBy(CUSTOMER_UNIQUE_ID, "shelf", "block")
        .agg(F.expr("bit_or(shiftleft(1L, slot))").alias("taken"))
    )
    last_block = F.floor((F.col("owned") + top_n - 1) / BLOCK_SIZE)
    customer_blocks = (
        purchased_masks.groupBy(CUSTOMER_UNIQUE_ID, "shelf")
        .agg(F.sum(F.bit_count("taken")).alias("owned"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
        .join(purchased_masks, [CUSTOMER_UNIQUE_ID, "shelf", "block"], "left")
        .fillna(0, "taken")
    )
    sorted_products = F.sort_array(
        F.collect_list(F.struct("slot", "product_id", "shelf_share", "overall_share"))
    )
    blocks = pools.groupBy("shelf", "block").agg(sorted_products.alias("products"))
    category_purchases = F.when(
        F.col("shelf") != GLOBAL_POOL, F.col("owned")
    ).otherwise(0)

    def score_candidate(product: Column) -> Column:
        score = (
            category_purchases * product["shelf_share"]
            + SMOOTHING_PURCHASES * product["overall_share"]
        )
        return F.struct(
            (-score).alias("negated_score"), product["product_id"].alias("product_id")
        )

    top_products = F.slice("products", 1, F.bit_count("taken") + top_n)
    unpurchased = F.filter(
        top_products, lambda product: F.getbit("taken", product["slot"]) == 0
    )
    candidates = F.transform(F.slice(unpurchased, 1, top_n), score_candidate)
    num_partitions = max(
        history.count() // PURCHASES_PER_TASK,
        history.sparkSession.sparkContext.defaultParallelism,
    )
    return _join_block_products(customer_blocks, blocks, num_partitions).select(
        CUSTOMER_UNIQUE_ID, candidates.alias("offers")
    )


def _join_block_products(
    customer_blocks: DataFrame, blocks: DataFrame, num_partitions: int
) -> DataFrame:
    """Add each block's `products` to `customer_blocks` with a salted join across `num_partitions` partitions.

    The global pool's first block is a hot key shared by every customer, but the rows are too narrow before candidate
    generation for adaptive execution to split them. Customers are therefore salted, and blocks replicated per salt.
    """
    join_keys = ["shelf", "block", "lane"]
    salted = materialize_as_parquet(
        customer_blocks.withColumn(
            "lane",
            F.pmod(F.xxhash64(CUSTOMER_UNIQUE_ID), num_partitions * BUCKETS_PER_TASK),
        )
    )
    replicated_blocks = null_safe_join(
        salted.select(*join_keys).distinct(), blocks, ["shelf", "block"]
    )
    return salted.repartition(num_partitions, *join_keys).join(
        replicated_blocks.repartition(num_partitions, *join_keys), join_keys
    )


def _count_hits(
    purchases: DataFrame, recommendations: DataFrame, pools: DataFrame, top_n: int
) -> Metrics:
    """Count the returning customers who bought any new product, a recommended product, and a best seller."""
    history = purchases.filter("is_history")
    holdout = purchases.filter("NOT is_history")
    returning_history = null_safe_join(
        history,
        holdout.select(CUSTOMER_UNIQUE_ID).distinct(),
        [CUSTOMER_UNIQUE_ID],
        "left_semi",
    )
    best_sellers = _rank_unpurchased_products(
        returning_history, pools.filter(F.col("shelf") == GLOBAL_POOL), top_n
    )
    outcomes = {
        "returning_persons": returning_history,
        "hits": holdout.join(recommendations, [CUSTOMER_UNIQUE_ID, "product_id"]),
        "best_seller_hits": holdout.join(
            best_sellers, [CUSTOMER_UNIQUE_ID, "product_id"]
        ),
    }
    return (
        compute_key_presence([CUSTOMER_UNIQUE_ID], **outcomes)
        .agg(*(F.count_if(name).alias(name) for name in outcomes))
        .first()
        .asDict()
    )
