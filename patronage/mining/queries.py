"""Mining jobs exposed as queries over the Parquet extract in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.mining import category_sets
from patronage.mining.copurchase import compute_copurchase_rank
from patronage.mining.identity import resolve_identities, with_resolved_identities
from patronage.models import marts
from patronage.models.marketplace import Marketplace


def person_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each `customer_unique_id` to its identity, following direct and transitive account merges."""
    market = Marketplace.from_extract(spark, data_dir)
    return resolve_identities(market.customers, market.source("customer_edits"))


def dim_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with merged accounts consolidated under their minimum ID."""
    market = with_resolved_identities(Marketplace.from_extract(spark, data_dir))
    return marts.dim_customers(
        market.people(marts.DIMENSION_FEATURES)
    ).withColumnRenamed(CUSTOMER_UNIQUE_ID, "identity_id")


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's degree and PageRank centrality in the co-purchase graph."""
    return compute_copurchase_rank(Marketplace.from_extract(spark, data_dir).items)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four categories often bought by the same customers, with their lift, for cross-selling."""
    market = Marketplace.from_extract(spark, data_dir)
    return category_sets.find_frequent_category_sets(
        category_sets.get_purchased_categories(market)
    )
