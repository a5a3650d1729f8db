"""Streaming jobs for order items, item corrections and payments.

The state store tracks when each key was first seen, and the output is partitioned by that date. Orders change for
a few weeks at most, so a micro-batch rewrites only recent partitions, regardless of how much history the table holds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import ORDER_LINE_KEY, TOTAL_PAYMENT_VALUE
from patronage.models import staging
from patronage.models.items import with_category, with_seller_state
from patronage.models.marketplace import Marketplace
from patronage.operators.merge import EDIT_SORT_COLUMNS
from patronage.quality.reconciliation import balance_status
from patronage.scratch import materialize
from patronage.sources.namespace import Namespace
from patronage.sources.tables import Partitioning
from patronage.streaming.job import StatefulJob
from patronage.streaming.lookup import BucketedLookup

EDIT_COLUMNS = (
    "edit_id",
    "edited_at",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
)
BY_FIRST_SEEN_DATE = Partitioning(
    "first_seen_on",
    "string(date_from_unix_date(int(unix_seconds(first_seen) div 86400)))",
)


class ItemCorrections(StatefulJob):
    """Enriches each order line's latest edit and upserts it into `corrected_order_lines`. Stale edits are ignored."""

    name = "corrected_order_lines"
    output_mode = "update"

    def __init__(
        self,
        namespace: Namespace,
        marketplace: Marketplace,
        state_partitions: int | None = None,
    ):
        super().__init__(namespace, state_partitions)
        self.translations = marketplace.translations
        self.products = BucketedLookup(
            marketplace.products, "product_id", f"{self.folder}/products"
        )
        self.sellers = BucketedLookup(
            marketplace.sellers, "seller_id", f"{self.folder}/sellers"
        )
        self.lines = namespace.partitioned_table(self.name, BY_FIRST_SEEN_DATE)

    def transform(self, edits: DataFrame) -> DataFrame:
        latest_edit = F.max_by(
            F.struct(*EDIT_COLUMNS), F.struct(*EDIT_SORT_COLUMNS)
        ).alias("edit")
        return _aggregate_stream(edits, ORDER_LINE_KEY, latest_edit).select(
            *ORDER_LINE_KEY, "edit.*", "first_seen"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        edits = self.changes(batch_df)
        categorized_edits = with_category(
            edits, self.products.matching(edits), self.translations
        )
        item_total = (F.col("price") + F.col("freight_value")).alias("item_total")
        order_lines = with_seller_state(
            categorized_edits, self.sellers.matching(edits)
        ).select(
            *ORDER_LINE_KEY,
            *EDIT_COLUMNS,
            item_total,
            "product_category_name_english",
            "seller_state",
            "first_seen",
        )
        self.lines.merge(materialize(order_lines), ORDER_LINE_KEY)


class PaymentReconciliation(StatefulJob):
    """Maintains each order's item total, payment total and status in `order_balances`, regardless of arrival order."""

    name = "order_balances"
    output_mode = "update"

    def __init__(self, namespace: Namespace, state_partitions: int | None = None):
        super().__init__(namespace, state_partitions)
        self.balances = namespace.partitioned_table(self.name, BY_FIRST_SEEN_DATE)

    def transform(self, items: DataFrame, payments: DataFrame) -> DataFrame:
        """Union and aggregate the streams. This keeps two totals per order in state; a join would keep every row."""
        item_amounts = staging.order_items(items).select("order_id", "item_total")
        payment_amounts = staging.order_payments(payments).select(
            "order_id", "payment_value"
        )
        amounts = item_amounts.unionByName(
            payment_amounts, allowMissingColumns=True
        ).filter(F.isnotnull("order_id"))
        aggregates = F.sum("item_total").alias("items_total"), F.sum(
            "payment_value"
        ).alias(TOTAL_PAYMENT_VALUE)
        return _aggregate_stream(amounts, ["order_id"], *aggregates).withColumn(
            "status", balance_status()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.balances.merge(self.changes(batch_df), ["order_id"])


def _aggregate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key and add `first_seen`. In a stream, `current_timestamp` is the batch time, even on replay."""
    timestamped = stream.withColumn("seen", F.current_timestamp())
    return timestamped.groupBy(*keys).agg(
        *aggregates, F.min("seen").alias("first_seen")
    )
