"""Erase customer data from an existing warehouse, for erasure requests or data retention.

Old table versions still contain the erased rows, and this library never deletes stored data. The warehouse is instead
migrated to a new directory that has never contained them. Deleting the old directory completes the erasure.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.functions.times import timestamp_ntz_literal
from patronage.incremental.history import CLOSE_DATE_PARTITIONING
from patronage.incremental.items import PURCHASE_MONTH_PARTITIONING
from patronage.models.marketplace import Marketplace
from patronage.operators.frames import union_all
from patronage.operators.sieve import matching
from patronage.plans import lineage
from patronage.plans.build import BuildResult, build_models
from patronage.scratch import materialize_as_parquet
from patronage.session import run_concurrently
from patronage.sources.erased import (
    ERASED_IDS,
    PERSONAL_IDS,
    id_digests,
    without_erased,
)
from patronage.sources.namespace import Namespace, source_table_name
from patronage.sources.schemas import MODEL_SOURCES

# Incremental tables hold state from previous runs, so they cannot be rebuilt from the sources.
INCREMENTAL_PARTITIONING = {
    lineage.ITEMS_MODEL: PURCHASE_MONTH_PARTITIONING,
    lineage.HISTORY_MODEL: CLOSE_DATE_PARTITIONING,
}


def lapsed_persons(marketplace: Marketplace, cutoff: datetime) -> DataFrame:
    """Return customers whose latest order, of any status, is before `cutoff`. Those with no dated order are excluded."""
    return (
        marketplace.people(["last_order_date"])
        .filter(F.col("last_order_date") < timestamp_ntz_literal(cutoff))
        .select(CUSTOMER_UNIQUE_ID)
        .dropna()
    )


def erase_persons(
    source: Namespace, customers_df: DataFrame, target: Namespace
) -> BuildResult:
    """Copy the warehouse to `target` without the given customers, their checkouts, orders and dependent records.

    Only the bronze tables, the item table and the location history are copied; the marts and the quality report
    are rebuilt. Subsequent loads into `target` exclude all customers erased so far. The operation is idempotent.
    """
    if f"{target.location}/".startswith(f"{source.location}/"):
        raise ValueError(
            "The successor needs a folder outside the one that holds the erased rows."
        )
    marketplace = Marketplace(source.source)
    customers_df = materialize_as_parquet(
        customers_df.select(CUSTOMER_UNIQUE_ID).dropna().distinct()
    )
    checkouts_df = (
        matching(marketplace.customers, customers_df, [CUSTOMER_UNIQUE_ID])
        .select("customer_id")
        .dropna()
    )
    checkouts_df = materialize_as_parquet(checkouts_df.distinct())
    orders_df = matching(marketplace.orders, checkouts_df, ["customer_id"])
    existing_digest_dfs = [
        table.read()
        for table in (source.table(ERASED_IDS), target.table(ERASED_IDS))
        if table.exists()
    ]
    digests_df = union_all(
        [
            *map(id_digests, (customers_df, checkouts_df, orders_df), PERSONAL_IDS),
            *existing_digest_dfs,
        ]
    )
    target.table(ERASED_IDS).overwrite(digests_df.distinct())

    def migrate_table(name: str) -> None:
        if name not in INCREMENTAL_PARTITIONING:
            target.table(name).overwrite(without_erased(source.read(name), target))
        elif (source_table := source.table(name)).exists():
            retained_df = without_erased(source_table.read(), target)
            target.partitioned_table(
                name, INCREMENTAL_PARTITIONING[name]
            ).overwrite_arranged(retained_df)

    run_concurrently(
        source.spark,
        migrate_table,
        [*map(source_table_name, MODEL_SOURCES), *INCREMENTAL_PARTITIONING],
    )
    return build_models(
        target,
        target,
        unchanged=[name for name in INCREMENTAL_PARTITIONING if target.has(name)],
    )
