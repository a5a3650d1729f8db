"""Product centrality in the co-purchase graph.

Two products share one edge for each order that contains both. The edge list is quadratic in order size,
so it is never materialized: all computation runs on order-product memberships.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numbers import zero_if_null
from patronage.operators.joins import null_safe_join
from patronage.operators.skew import MIN_HOT_ROWS
from patronage.scratch import materialize, materialize_as_parquet
from patronage.session import run_parallel_jobs, get_shuffle_partitions

# Within one query the memberships are shuffled only once, but the plan grows with each iteration.
ITERATIONS_PER_QUERY = 5


def compute_copurchase_rank(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the degree (`partners`) and weighted PageRank (`centrality`) of each co-purchased product."""
    order_products = items.select("order_id", "product_id").dropna().distinct()
    order_sizes = (
        order_products.groupBy("order_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    baskets = materialize(
        order_sizes.withColumn("basket", F.monotonically_increasing_id())
    )
    basket_products = materialize(
        null_safe_join(order_products, baskets, ["order_id"]).drop("order_id")
    )

    # `home` is a product's primary (largest) basket. Assigning IDs by it packs a huge basket into few bitset words.
    product_stats = basket_products.groupBy("product_id").agg(
        F.count("*").alias("baskets"),
        F.sum(F.col("size") - 1).alias("weight"),
        F.max("size").alias("home_size"),
        F.max_by("basket", F.struct("size", "basket")).alias("home"),
    )
    sorted_products = materialize(product_stats).orderBy("home", "product_id")
    products = materialize_as_parquet(
        sorted_products.withColumn("product", F.monotonically_increasing_id() + 1)
    )
    members = materialize_as_parquet(
        basket_products.join(products, "product_id").select(
            "basket", "product", "home", "weight"
        )
    )

    ranks, partner_counts = run_parallel_jobs(
        items.sparkSession,
        partial(_pagerank, members, products, iterations, damping),
        partial(
            materialize_as_parquet, _count_partners_outside_primary_basket(members)
        ),
    )
    return (
        products.join(ranks, "product")
        .join(partner_counts, "product", "left")
        .select(
            "product_id",
            (F.col("home_size") - 1 + zero_if_null("away")).alias("partners"),
            "centrality",
        )
    )


def _pagerank(
    members: DataFrame, products: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank by summing rank / total edge weight per basket, then summing basket totals per product.

    This returns a product's own contribution to it once per basket. A synthetic single-product basket, keyed by the
    negated product ID and weighted by the negated basket count, cancels these self-loops.
    """
    product_count, membership_count, max_rows_per_key = products.agg(
        F.count("*"),
        zero_if_null(F.sum("baskets")),
        zero_if_null(F.max(F.greatest("baskets", "home_size"))),
    ).first()
    uniform_rank = 1 / max(product_count, 1)
    has_hot_key = max_rows_per_key >= max(
        membership_count / get_shuffle_partitions(members.sparkSession), MIN_HOT_ROWS
    )
    bipartite_edges = members.select(
        "basket", "product", "weight", F.lit(1).alias("factor")
    ).union(products.select(-F.col("product"), "product", "weight", -F.col("baskets")))
    contribution_sum = F.sum(F.col("centrality") / F.col("weight")).alias("total")
    updated_rank = (1 - damping) * uniform_rank + damping * F.sum(
        F.col("total") * F.col("factor")
    )

    def join_to_edges(values: DataFrame, join_key: str) -> DataFrame:
        """Join `values` to the edges, reusing the aggregation's partitioning unless a hot key has to be split."""
        if has_hot_key:
            return null_safe_join(bipartite_edges, values, [join_key])
        return bipartite_edges.join(values.hint("shuffle_hash"), join_key)

    ranks = products.select("product", F.lit(uniform_rank).alias("centrality"))
    for iteration in range(1, iterations + 1):
        basket_totals = (
            join_to_edges(ranks, "product").groupBy("basket").agg(contribution_sum)
        )
        ranks = (
            join_to_edges(basket_totals, "basket")
            .groupBy("product")
            .agg(updated_rank.alias("centrality"))
        )
        if iteration % ITERATIONS_PER_QUERY == 0:
            ranks = materialize_as_parquet(ranks)
    return ranks


def _count_partners_outside_primary_basket(members: DataFrame) -> DataFrame:
    """Return the exact count of each product's co-purchase partners outside its primary basket.

    Baskets are bitsets of 64-bit words, merged with bitwise OR. The primary basket, whose size is known, is only
    looked up and never expanded, so the cost stays linear even if it contains most of the catalogue.
    """
    basket_bitsets = members.groupBy(
        "basket", F.shiftright("product", 6).alias("word")
    ).agg(F.expr("bit_or(shiftleft(1L, CAST(product & 63 AS INT)))").alias("bits"))
    partner_bitsets = (
        null_safe_join(
            members.filter(F.col("basket") != F.col("home")), basket_bitsets, ["basket"]
        )
        .groupBy("product", "home", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    non_primary_bits = F.col("bits").bitwiseAND(
        F.bitwise_not(zero_if_null("home_bits"))
    )
    joined = null_safe_join(
        partner_bitsets,
        basket_bitsets.toDF("home", "word", "home_bits"),
        ["home", "word"],
        "left",
    )
    return joined.groupBy("product").agg(
        F.sum(F.bit_count(non_primary_bits)).alias("away")
    )
