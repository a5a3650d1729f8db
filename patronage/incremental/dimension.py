"""Incremental maintenance of the customer dimension."""

from pyspark.sql import DataFrame

from patronage.columns import (
    ADDRESS_COLUMNS,
    TOTAL_PAYMENT_VALUE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from patronage.models import marts, orders, staging
from patronage.models.features import build_customer_features
from patronage.models.marketplace import Marketplace
from patronage.operators.joins import null_safe_join
from patronage.operators.merge import get_latest_edits, merge_upsert, update_matching
from patronage.operators.sieve import sieve
from patronage.scratch import materialize_as_parquet
from patronage.sources.namespace import Namespace
from patronage.sources.tables import BucketedTable

LEDGER_COLUMNS = (
    "order_id",
    "customer_id",
    PURCHASED_AT,
    TOTAL_PAYMENT_VALUE,
    CUSTOMER_UNIQUE_ID,
    *ADDRESS_COLUMNS,
)
OWNER_COLUMNS = ("customer_id", CUSTOMER_UNIQUE_ID)


class CustomerDimension:
    """Persisted customer dimension, backed by an order ledger and a `customer_id` to `customer_unique_id` mapping.

    An edit can reassign an existing order to another customer, and first/last order aggregates cannot be updated by
    subtraction. Affected customers are therefore recomputed from the ledger, reading only their buckets.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str = "current_customers",
        buckets: int | None = None,
    ):
        spark = namespace.spark
        state_dir = f"{namespace.location}/_{name}"
        self.people = namespace.bucketed_table(name, CUSTOMER_UNIQUE_ID, buckets)
        self.ledger = BucketedTable(
            spark, f"{state_dir}/ledger", CUSTOMER_UNIQUE_ID, buckets=buckets
        )
        self.owners = BucketedTable(
            spark, f"{state_dir}/owners", "customer_id", buckets=buckets
        )

    def read(self) -> DataFrame:
        """Return the dimension, which is equivalent to a full rebuild from all applied batches."""
        return self.people.read()

    def apply(
        self, batch: Marketplace, customer_edits: DataFrame | None = None
    ) -> None:
        """Upsert the orders in `batch` and apply customer edits to existing and new orders. Idempotent."""
        payments = batch.with_payments_narrowed().payments_summary
        _, customers = sieve(batch.customers, batch.orders, ["customer_id"])
        ledger_rows = orders.with_payment(
            batch.orders.join(customers, "customer_id"), payments
        )
        ledger_rows = materialize_as_parquet(ledger_rows.select(*LEDGER_COLUMNS))
        latest_edits = batch.customers.limit(0)
        if customer_edits is not None:
            latest_edits = materialize_as_parquet(
                staging.customers(get_latest_edits(customer_edits, ["customer_id"]))
            )

        id_pairs = ledger_rows.select(*OWNER_COLUMNS).union(
            latest_edits.select(*OWNER_COLUMNS)
        )
        customer_ids = materialize_as_parquet(id_pairs.select("customer_id").distinct())
        affected_keys = id_pairs.select(CUSTOMER_UNIQUE_ID)
        if self.owners.exists():
            affected_keys = affected_keys.union(
                self.owners.read_matching(customer_ids).select(CUSTOMER_UNIQUE_ID)
            )
        affected_keys = materialize_as_parquet(affected_keys.distinct())
        if self.ledger.exists():
            ledger_rows = materialize_as_parquet(
                merge_upsert(
                    self.ledger.read_matching(affected_keys), ledger_rows, ["order_id"]
                )
            )
        if customer_edits is not None:
            unchanged_rows, candidates = sieve(
                ledger_rows, latest_edits, ["customer_id"]
            )
            ledger_rows = unchanged_rows.unionByName(
                update_matching(candidates, latest_edits, ["customer_id"])
            )
            ledger_rows = materialize_as_parquet(ledger_rows)

        dimension_rows = marts.dim_customers(
            build_customer_features(ledger_rows, marts.DIMENSION_FEATURES)
        )
        self.people.replace_keys(affected_keys, dimension_rows)
        self.ledger.replace_keys(affected_keys, ledger_rows)
        # Write the id mapping last, so that a retry after a partial failure finds the same affected customers.
        mapping_rows = null_safe_join(
            ledger_rows, customer_ids, ["customer_id"], "left_semi"
        )
        self.owners.replace_keys(
            customer_ids, mapping_rows.select(*OWNER_COLUMNS).distinct()
        )
