"""Item table maintenance: incremental loads by high watermark, monthly backfills and audits of skipped orders."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.columns import ORDER_LINE_KEY, PURCHASED_AT
from patronage.functions.times import (
    UNKNOWN_MONTH,
    timestamp_ntz_literal,
    month_label_sql,
    seconds_between,
)
from patronage.models.items import ITEM_KEY, enrich_items, with_item_key
from patronage.models.marketplace import Marketplace
from patronage.models.staging import ITEM_TOTAL_EXPR
from patronage.operators.joins import null_safe_join
from patronage.operators.merge import filter_by_high_watermark, get_latest_edits
from patronage.operators.sieve import sieve, split_possible_duplicates
from patronage.quality import checks
from patronage.scratch import materialize, materialize_as_parquet
from patronage.session import run_parallel_jobs
from patronage.sources.tables import PartitionedTable, Partitioning, Table

log = logging.getLogger(__name__)

PURCHASE_MONTH_PARTITIONING = Partitioning(
    "purchase_month", month_label_sql(PURCHASED_AT)
)
# Edits mostly affect recent items, so they rewrite only a few month partitions.
SHIPPING_MONTH_PARTITIONING = Partitioning(
    "shipping_month", month_label_sql("shipping_limit_date")
)


def load_new_items(
    market: Marketplace,
    table: PartitionedTable,
    lookback: timedelta | None = None,
    full_refresh: bool = False,
) -> int:
    """Upsert enriched items purchased after the table's high watermark (its latest purchase) minus `lookback`.

    Without a lookback, late-arriving orders and edits to loaded items are picked up only by a `full_refresh`;
    see `find_skipped_orders`. The batch is not deduplicated; the number of duplicate keys is logged and returned.
    An item's purchase month never changes, so only the watermark's partition and the batch's partitions are read.
    """
    if table.exists() and not full_refresh:
        latest_month = [month for month in table.labels() if month != UNKNOWN_MONTH][
            -1:
        ]
        new_orders = filter_by_high_watermark(
            market.orders, table.read_partitions(latest_month), PURCHASED_AT, lookback
        )
        _, candidate_items = sieve(market.items, new_orders, ["order_id"])
        batch = materialize_as_parquet(
            market.replacing(
                orders=new_orders, order_items=candidate_items
            ).enriched_items
        )
        merge_job = partial(table.merge, batch, [ITEM_KEY])
        _, duplicate_key_count = run_parallel_jobs(
            table.spark, merge_job, partial(_count_duplicate_keys, batch)
        )
    else:
        lookups = market.products, market.translations, market.sellers
        enriched = enrich_items(market.items, market.orders, *lookups, in_bulk=True)
        # The key and total are derived columns, so add them after the last shuffle to reduce its size.
        partitioned = table.arranged(enriched.drop(ITEM_KEY, "item_total"))
        output_rows = (
            with_item_key(partitioned)
            .selectExpr("*", ITEM_TOTAL_EXPR)
            .select(*enriched.columns)
        )
        duplicate_key_count = _count_duplicate_keys(
            table.overwrite_arranged(output_rows)
        )
    if duplicate_key_count:
        log.warning(
            "%d item keys repeat in the batch loaded into %s",
            duplicate_key_count,
            table.path,
        )
    return duplicate_key_count


def _count_duplicate_keys(items: DataFrame) -> int:
    _, candidates = split_possible_duplicates(items.select(ITEM_KEY), [ITEM_KEY])
    return checks.unique(candidates, ITEM_KEY).count()


def backfill_months(
    market: Marketplace, table: PartitionedTable, start: date, end: date
) -> None:
    """Rebuild the purchase month partitions from `start` to `end`, inclusive. Other partitions are untouched."""
    month_indexes = range(
        start.year * 12 + start.month - 1, end.year * 12 + end.month + 1
    )
    month_starts = [datetime(index // 12, index % 12 + 1, 1) for index in month_indexes]
    if len(month_starts) < 2:
        raise ValueError("The last month lies before the first.")
    in_range = (F.col(PURCHASED_AT) >= timestamp_ntz_literal(month_starts[0])) & (
        F.col(PURCHASED_AT) < timestamp_ntz_literal(month_starts[-1])
    )
    rebuilt_items = market.replacing(
        orders=market.orders.filter(in_range)
    ).enriched_items
    table.replace_partitions(
        rebuilt_items, [f"{month:%Y-%m}" for month in month_starts[:-1]]
    )


def find_skipped_orders(
    raw_orders: DataFrame, items: DataFrame, previous_run_times: Sequence[datetime]
) -> DataFrame:
    """Return the orders skipped by a strict high watermark, given loads at `previous_run_times` and one now."""
    run_no = sum(
        (
            (F.col("arrived_at") >= timestamp_ntz_literal(run_time)).cast("int")
            for run_time in previous_run_times
        ),
        F.lit(1),
    )
    item_counts = items.groupBy("order_id").agg(F.count("*").alias("item_rows"))
    orders_with_run = materialize(
        raw_orders.select("order_id", run_no.alias("run_no"), PURCHASED_AT).join(
            item_counts, "order_id"
        )
    )

    previous_runs = Window.orderBy("run_no").rowsBetween(Window.unboundedPreceding, -1)
    run_watermarks = orders_with_run.groupBy("run_no").agg(
        F.max(F.max(PURCHASED_AT)).over(previous_runs).alias("high_water_mark")
    )
    purchased_at = F.col(PURCHASED_AT)
    watermark = F.col("high_water_mark")
    reason = (
        F.when(purchased_at.isNull(), "no_time")
        .when(purchased_at < watermark, "late")
        .when(purchased_at == watermark, "tied")
    )
    return (
        orders_with_run.join(F.broadcast(run_watermarks.dropna()), "run_no")
        .select(
            "order_id",
            "run_no",
            watermark,
            purchased_at,
            reason.alias("reason"),
            "item_rows",
        )
        .filter(F.isnotnull("reason"))
    )


def compute_lookback_coverage(raw_orders: DataFrame) -> DataFrame:
    """Compute the guaranteed order coverage for each lookback, in whole days, required by at least one order.

    An order is covered if the delay between its purchase and its arrival in the warehouse is less than the lookback.
    """
    delay_days = (
        F.greatest(seconds_between(PURCHASED_AT, "arrived_at"), F.lit(0))
        / timedelta(days=1).total_seconds()
    )
    lookback_counts = (
        raw_orders.filter(F.isnotnull(PURCHASED_AT))
        .groupBy((delay_days + 1).cast("int").alias("lookback_days"))
        .agg(F.count("*").alias("orders"))
    )
    covered, total = (
        F.sum("orders").over(window)
        for window in (Window.orderBy("lookback_days"), Window.partitionBy())
    )
    return lookback_counts.withColumns(
        {"orders_at_risk": total - covered, "coverage": covered / total}
    )


def initialize_order_lines(
    raw_items: DataFrame, table: PartitionedTable, rejects: Table
) -> None:
    """Initialize the table with one row per order line, deduplicating identical rows.

    Rows with a null key column, and all rows of a key with conflicting values, go to `rejects` with a `reason`.
    """
    has_key = F.isnotnull("order_id") & F.isnotnull("order_item_id")
    values = F.struct(
        *(column for column in raw_items.columns if column not in ORDER_LINE_KEY)
    )
    unique_rows, candidates = split_possible_duplicates(
        raw_items.filter(has_key), ORDER_LINE_KEY
    )
    has_conflict = (F.min(values) != F.max(values)).alias("conflicts")
    deduplicated = materialize_as_parquet(
        candidates.groupBy(*ORDER_LINE_KEY).agg(
            F.max(values).alias("values"), has_conflict
        )
    )
    conflicting_rows = null_safe_join(
        candidates,
        deduplicated.filter("conflicts").select(*ORDER_LINE_KEY),
        ORDER_LINE_KEY,
        "left_semi",
    )
    rejected_rows = raw_items.filter(~has_key).unionByName(conflicting_rows)
    reason = F.when(has_key, "conflicting_key").otherwise("null_key")
    run_parallel_jobs(
        table.spark,
        partial(rejects.overwrite, rejected_rows.withColumn("reason", reason)),
        partial(
            table.overwrite,
            deduplicated.filter("NOT conflicts")
            .select(*ORDER_LINE_KEY, "values.*")
            .unionByName(unique_rows),
        ),
    )


def merge_item_edits(edits: DataFrame, table: PartitionedTable) -> None:
    """Upsert the batch's latest edit for each order line, even if an earlier batch applied a newer edit."""
    latest_edits = materialize_as_parquet(
        get_latest_edits(edits, ORDER_LINE_KEY).select(*table.read().columns)
    )
    table.merge(latest_edits, ORDER_LINE_KEY, keys_move=True)
