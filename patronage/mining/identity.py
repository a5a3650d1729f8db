"""Identity resolution for unique customer IDs linked by account merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.models.marketplace import Marketplace
from patronage.operators.components import connected_components
from patronage.operators.joins import null_safe_join
from patronage.scratch import materialize


def find_merged_identities(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each linked `customer_unique_id` with the minimum ID and the size of its connected component.

    Two IDs are linked if the same `customer_id` has ever belonged to both. Links are transitive.
    """
    original, edited = (
        df.select("customer_id", CUSTOMER_UNIQUE_ID).dropna()
        for df in (customers, edits)
    )
    # Only an edited `customer_id` can have had multiple unique IDs. Linking each of them to one hub is enough.
    hubs = edited.groupBy("customer_id").agg(F.min(CUSTOMER_UNIQUE_ID).alias("hub"))
    edges = (
        null_safe_join(original.union(edited), hubs, ["customer_id"])
        .select(CUSTOMER_UNIQUE_ID, "hub")
        .toDF("a", "b")
    )
    members = materialize(
        connected_components(edges).withColumnRenamed("node", CUSTOMER_UNIQUE_ID)
    )
    identities = members.groupBy("component").agg(
        F.min(CUSTOMER_UNIQUE_ID).alias("identity_id"),
        F.count("*").alias("identity_size"),
    )
    return null_safe_join(members, identities, ["component"]).drop("component")


def resolve_identities(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Map every `customer_unique_id` to its identity from `find_merged_identities`, or to itself if unmerged."""
    all_ids = (
        customers.select(CUSTOMER_UNIQUE_ID)
        .union(edits.select(CUSTOMER_UNIQUE_ID))
        .dropna()
        .distinct()
    )
    return all_ids.join(
        find_merged_identities(customers, edits), CUSTOMER_UNIQUE_ID, "left"
    ).select(
        CUSTOMER_UNIQUE_ID,
        F.coalesce("identity_id", CUSTOMER_UNIQUE_ID).alias("identity_id"),
        F.coalesce("identity_size", F.lit(1)).alias("identity_size"),
    )


def with_resolved_identities(market: Marketplace) -> Marketplace:
    """Replace each `customer_unique_id` with its identity ID, so every model treats merged accounts as one."""
    merged = find_merged_identities(market.customers, market.source("customer_edits"))
    customers = null_safe_join(market.customers, merged, [CUSTOMER_UNIQUE_ID], "left")
    return market.replacing(
        customers=customers.withColumn(
            CUSTOMER_UNIQUE_ID, F.coalesce("identity_id", CUSTOMER_UNIQUE_ID)
        )
    )
