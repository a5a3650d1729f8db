"""Incremental jobs, replayed over the Parquet extract in `data_dir`.

Orders and edits carry their warehouse arrival time, so each replayed run reads exactly the data that was
available at the time. Every replay starts in an empty directory and returns the table after its last run.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.functions.times import month_start
from patronage.incremental import history, items
from patronage.incremental.dimension import CustomerDimension
from patronage.models.marketplace import Marketplace, filter_by_arrival_time
from patronage.operators.merge import compute_change_set, filter_by_high_watermark
from patronage.scratch import new_scratch_path
from patronage.session import run_concurrently
from patronage.sources.extract import export
from patronage.sources.namespace import Namespace
from patronage.sources.tables import PartitionedTable, Table

EARLIER_RUNS = (datetime(2024, 1, 1), datetime(2024, 7, 1))
RUN_TIMES = (*EARLIER_RUNS, datetime(2025, 6, 1))


def incremental_order_items(
    spark: SparkSession, data_dir: str, earlier_runs: Sequence[datetime] = EARLIER_RUNS
) -> DataFrame:
    """Return the item table after a high-watermark load at each earlier run time and a final load now."""
    market = Marketplace.from_extract(spark, data_dir)
    table = PartitionedTable(
        spark, new_scratch_path(spark, "items"), items.PURCHASE_MONTH_PARTITIONING
    )
    for run_time in (*earlier_runs, None):
        items.load_new_items(market.arrived_before(run_time), table)
    return table.read()


def incremental_items_lookback(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[datetime] = EARLIER_RUNS,
    lookback: timedelta = timedelta(days=30),
) -> DataFrame:
    """Load items incrementally with a lookback window that also merges recent late-arriving orders and corrections."""
    market = Marketplace.from_extract(spark, data_dir)
    table = PartitionedTable(
        spark, new_scratch_path(spark, "items"), items.PURCHASE_MONTH_PARTITIONING
    )
    for run_time in (*earlier_runs, None):
        items.load_new_items(
            market.arrived_before(run_time).with_item_edits(run_time), table, lookback
        )
    return table.read()


def items_past_watermark(
    spark: SparkSession, data_dir: str, loaded_at: datetime = EARLIER_RUNS[-1]
) -> DataFrame:
    """Return the enriched items that the next run would add after a full load at `loaded_at`."""
    market = Marketplace.from_extract(spark, data_dir)
    order_ids_with_items = market.items.select("order_id").distinct()
    loaded_orders = market.arrived_before(loaded_at).orders.join(
        order_ids_with_items, "order_id"
    )
    return filter_by_high_watermark(market.enriched_items, loaded_orders, PURCHASED_AT)


def high_watermark_audit(
    spark: SparkSession, data_dir: str, earlier_runs: Sequence[datetime] = EARLIER_RUNS
) -> DataFrame:
    """Return the orders that `incremental_order_items` silently skips, with the reason for each."""
    market = Marketplace.from_extract(spark, data_dir)
    return items.find_skipped_orders(
        market.source("orders"), market.items, earlier_runs
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of orders each lookback window is guaranteed to capture, to help size the window."""
    return items.compute_lookback_coverage(
        Marketplace.from_extract(spark, data_dir).source("orders")
    )


def order_items_month_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 3, 1),
    last: date = date(2024, 8, 1),
) -> DataFrame:
    """Backfill a range of months from corrected items and return the item table's monthly totals."""
    market = Marketplace.from_extract(spark, data_dir)
    table = PartitionedTable(
        spark, new_scratch_path(spark, "items"), items.PURCHASE_MONTH_PARTITIONING
    )
    table.overwrite(market.enriched_items)
    items.backfill_months(market.with_item_edits(), table, first, last)
    was_rebuilt = (
        F.col("purchase_month").between(first.replace(day=1), last).eqNullSafe(True)
    )
    return (
        table.read()
        .groupBy(month_start(PURCHASED_AT).alias("purchase_month"))
        .agg(F.count("*").alias("row_count"), F.sum("item_total").alias("items_total"))
        .withColumn("was_rebuilt", was_rebuilt)
    )


def corrected_order_lines(
    spark: SparkSession, data_dir: str, earlier_runs: Sequence[datetime] = EARLIER_RUNS
) -> DataFrame:
    """Return one row per order line after merging each batch of corrections that arrived between runs."""
    market = Marketplace.from_extract(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "order-lines")
    table = PartitionedTable(
        spark, f"{scratch_dir}/lines", items.SHIPPING_MONTH_PARTITIONING
    )
    items.initialize_order_lines(
        market.source("order_items"),
        table,
        rejects=Table(spark, f"{scratch_dir}/rejects"),
    )
    for start, end in pairwise((None, *earlier_runs, None)):
        items.merge_item_edits(
            filter_by_arrival_time(market.source("order_item_edits"), start, end), table
        )
    return table.read()


def customer_location_snapshot(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Build the SCD2 history of each customer's city and state. The last run includes customer corrections."""
    market = Marketplace.from_extract(spark, data_dir)
    table = PartitionedTable(
        spark, new_scratch_path(spark, "locations"), history.CLOSE_DATE_PARTITIONING
    )
    for run_time in run_times:
        source_market = (
            market.with_customer_edits() if run_time == run_times[-1] else market
        )
        history.advance_location_history(
            source_market.arrived_before(run_time).current_locations, table, run_time
        )
    return table.read()


def churn_tier_snapshot(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Build the SCD2 history of each customer's churn tier, for point-in-time evaluation of past campaigns."""
    market = Marketplace.from_extract(spark, data_dir)
    table = PartitionedTable(
        spark, new_scratch_path(spark, "tiers"), history.CLOSE_DATE_PARTITIONING
    )
    for run_time in run_times:
        history.update_scd2_history(
            market.arrived_before(run_time).churn_tiers(),
            table,
            CUSTOMER_UNIQUE_ID,
            ["churn_risk_tier"],
            run_time,
        )
    return table.read()


def orders_location_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's location history as of the purchase time."""
    orders = Marketplace.from_extract(spark, data_dir).customer_orders
    return history.join_location_as_of_purchase(
        orders, customer_location_snapshot(spark, data_dir)
    )


def incremental_dim_customers(
    spark: SparkSession, data_dir: str, earlier_runs: Sequence[datetime] = EARLIER_RUNS
) -> DataFrame:
    """Build the customer dimension incrementally from each run's new orders. The last run also applies corrections."""
    market = Marketplace.from_extract(spark, data_dir)
    dimension = CustomerDimension(Namespace.scratch(spark, "dimension"))
    for start, end in pairwise((None, *earlier_runs, None)):
        batch = market.replacing(
            orders=filter_by_arrival_time(market.source("orders"), start, end)
        )
        dimension.apply(batch, None if end else market.source("customer_edits"))
    return dimension.read()


def churn_tier_changes(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 12, 1),
    export_folder: str | None = None,
) -> DataFrame:
    """Export the churn tiers that changed since the refresh at `since`, for syncing to campaign tools."""
    market = Marketplace.from_extract(spark, data_dir)
    snapshots = (market.arrived_before(since), market.with_customer_edits())
    changes = compute_change_set(
        *run_concurrently(spark, Marketplace.churn_tiers, snapshots),
        [CUSTOMER_UNIQUE_ID],
    ).select(
        CUSTOMER_UNIQUE_ID,
        "change_type",
        F.col("old.churn_risk_tier").alias("old_tier"),
        F.col("new.churn_risk_tier").alias("new_tier"),
    )
    return export(changes, export_folder or new_scratch_path(spark, "tier-changes"))
