"""Run each job as a real streaming query, restarting after every batch and replaying the last one."""

import os
import time
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from patronage.columns import DELIVERED_AT, ESTIMATED_DELIVERY_AT
from patronage.sources.tables import BatchTable, Table
from patronage.streaming.items import ItemCorrections, PaymentReconciliation
from patronage.streaming.job import read_source_stream
from patronage.streaming.lookup import BucketedLookup
from patronage.streaming.orders import (
    ChurnAlerts,
    DailyOrders,
    LocationHistory,
    RfmMetrics,
)
from patronage.streaming.reviews import BadReviewAlerts, ReviewScores
from tests.comparing import assert_same_rows, reads_only_part_of
from tests.extracts import (
    make_marketplace,
    make_purchase,
    make_valid_tables,
    make_source_df,
    make_source_table,
)


@pytest.fixture
def feed(spark, tmp_path, namespace):
    """Return a function that runs a job over batches, each mapping source names to new rows.

    Each batch's files are backdated 90 days further than the previous batch's to simulate a restored backfill.
    """

    def process_available(job, sources):
        streams = [
            read_source_stream(spark, str(tmp_path / source), source)
            for source in sources
        ]
        job.catch_up(*streams)
        return job

    def run_batches(job_class, *batches, tables=None):
        class FailBeforeCommitJob(job_class):
            def store(self, batch, batch_id):
                super().store(batch, batch_id)
                raise OSError("power cut")

        job_args = [namespace, *([make_marketplace(spark, **tables)] if tables else [])]
        for batch_number, batch in enumerate(batches, 1):
            for source, rows in batch.items():
                (tmp_path / source).mkdir(exist_ok=True)
                pq.write_table(
                    make_source_table(source, rows),
                    tmp_path / source / f"{batch_number}.parquet",
                )
                os.utime(
                    tmp_path / source / f"{batch_number}.parquet",
                    (0, time.time() - batch_number * 90 * 86400),
                )
            if batch_number == len(batches):
                with pytest.raises(StreamingQueryException, match="power cut"):
                    process_available(FailBeforeCommitJob(*job_args), batch)
            job = process_available(job_class(*job_args), batch)
        assert spark.sql(f"SELECT * FROM {namespace.name}.{job.name}").count() > 0
        return job

    return run_batches


def make_review(order_id, score, creation_date):
    return {
        "order_id": order_id,
        "review_score": score,
        "review_creation_date": f"{creation_date} 00:00:00",
    }


def test_rfm_metrics_count_each_order_once(feed):
    first_batch = [
        make_purchase("o1", "A", "2024-03-01", "10"),
        make_purchase("o2", "B", None),
        make_purchase("o3", None, None, "1"),
    ]
    late_batch = [
        make_purchase("o4", "A", "2023-01-01", "5"),
        make_purchase("o5", "A", "2024-09-09", "7", order_status="canceled"),
    ]
    job = feed(
        RfmMetrics,
        {"orders": first_batch},
        {"orders": late_batch},
        tables=make_valid_tables(*first_batch, *late_batch),
    )
    assert_same_rows(
        job.metrics.read(), [("A", datetime(2024, 3, 1), 2, 15), ("B", None, 1, None)]
    )


def test_orders_more_than_one_week_late_are_quarantined(feed):
    first_batch = [
        make_purchase("o1", "A", "2024-03-05", "10", arrived_at=datetime(2024, 3, 12)),
        make_purchase("o2", "A", None, "1"),
    ]
    second_batch = [
        make_purchase(
            "o3", "A", "2024-03-05", "5", arrived_at=datetime(2024, 3, 12, 0, 0, 1)
        )
    ]
    job = feed(
        DailyOrders,
        {"orders": first_batch},
        {"orders": second_batch},
        tables=make_valid_tables(*first_batch, *second_batch),
    )
    assert_same_rows(job.totals.read(), [(date(2024, 3, 5), None, 1, 10, 1)])
    quarantined_df = job.set_apart.read().select("order_id", "reason")
    assert_same_rows(quarantined_df, [("o2", "no_purchase_time"), ("o3", "too_late")])


def test_late_orders_split_and_merge_scd2_versions(feed):
    def make_order(customer, month, city):
        return make_purchase(
            f"{customer}{month}", customer, f"2024-0{month}-01", customer_city=city
        )

    first_batch = [
        make_order("A", 1, "x"),
        make_order("A", 3, "x"),
        make_order("B", 3, "y"),
    ]
    late_batch = [make_order("A", 2, None), make_order("B", 1, "y")]
    job = feed(
        LocationHistory,
        {"orders": first_batch},
        {"orders": late_batch},
        tables=make_valid_tables(*first_batch, *late_batch),
    )
    january, february, march = (datetime(2024, month, 1) for month in (1, 2, 3))
    assert_same_rows(
        job.history.read().select(
            "customer_unique_id", "customer_city", "valid_from", "valid_to"
        ),
        [
            ("A", "x", january, february),
            ("A", None, february, march),
            ("A", "x", march, None),
            ("B", "y", january, None),
        ],
    )


def test_churn_alerts_fire_for_inactive_customers_and_are_retracted_by_late_orders(
    feed,
):
    first_batch = [
        make_purchase("o1", "absent", "2024-01-01"),
        make_purchase("o2", "back", "2024-01-01"),
        make_purchase("o3", "C", "2024-05-01"),
    ]
    second_batch = [
        make_purchase("o4", "back", "2024-03-01"),
        make_purchase("o5", "C", "2024-06-29"),
    ]
    job = feed(
        ChurnAlerts,
        {"orders": first_batch},
        {"orders": second_batch},
        tables=make_valid_tables(*first_batch, *second_batch),
    )
    alerts_df = job.alerts.read().drop("last_purchase_date")
    assert_same_rows(
        alerts_df,
        [("absent", date(2024, 4, 1), "Medium"), ("absent", date(2024, 6, 30), "High")],
    )


def test_newer_review_replaces_or_retracts_score(feed):
    tables = make_valid_tables(
        make_purchase("o1", "A", None),
        make_purchase("o2", "A", None),
        make_purchase("o3", "B", None),
    )
    first_batch = [
        make_review(order_id, "5", "2024-02-01") for order_id in ("o1", "o2", "o3")
    ]
    second_batch = [
        make_review("o1", "2", "2024-03-01"),
        make_review("o2", "1", "2024-01-01"),
        make_review("o3", "junk", "2024-03-01"),
    ]
    job = feed(
        ReviewScores,
        {"order_reviews": first_batch},
        {"order_reviews": second_batch},
        tables=tables,
    )
    assert_same_rows(job.scores.read(), [("A", 2, 3.5)])


def test_bad_review_alerts_once_regardless_of_arrival_order(feed):
    late_delivery = {
        DELIVERED_AT: datetime(2024, 3, 1),
        ESTIMATED_DELIVERY_AT: datetime(2024, 2, 1),
    }
    reviews = [
        make_review("o1", "1", "2024-03-01"),
        make_review("o2", "2", "2024-03-15"),
        make_review("o2", "1", "2024-03-16"),
    ]
    first_batch = {
        "orders": [make_purchase("o1", "A", None, **late_delivery)],
        "order_reviews": reviews,
    }
    later_reviews = [reviews[0], make_review("o1", "2", "2024-03-02")]
    second_batch = {
        "orders": [make_purchase("o2", "A", None, **late_delivery)],
        "order_reviews": later_reviews,
    }
    alerts_df = (
        feed(BadReviewAlerts, first_batch, second_batch)
        .alerts.read()
        .select("order_id", "review_score", "batch_id")
    )
    assert_same_rows(alerts_df, [("o1", 1, 0), ("o2", 2, 1), ("o1", 2, 1)])


def test_stale_edit_does_not_overwrite_newer_edit(feed):
    def make_edit(order_item_id, month, product_id):
        return {
            "order_id": "o1",
            "order_item_id": order_item_id,
            "edited_at": datetime(2024, month, 1),
            "product_id": product_id,
        }

    first_batch = [make_edit(1, 5, "mug"), make_edit(2, 5, "mug")]
    second_batch = [make_edit(1, 4, None), make_edit(2, 6, None), make_edit(2, 6, None)]
    job = feed(
        ItemCorrections,
        {"order_item_edits": first_batch},
        {"order_item_edits": second_batch},
        tables=make_valid_tables(),
    )
    items_df = job.lines.read().select("order_item_id", "product_category_name_english")
    assert_same_rows(items_df, [(1, "kitchen"), (2, None)])


def test_orders_are_reconciled_as_items_and_payments_arrive(feed):
    def make_amount_rows(**amounts_by_order):
        amounts = [
            (order_id, Decimal(value)) for order_id, value in amounts_by_order.items()
        ]
        return [
            {
                "order_id": order_id,
                "price": amount,
                "freight_value": 0,
                "payment_value": amount,
            }
            for order_id, amount in amounts
        ]

    first_batch = {
        "order_items": make_amount_rows(matched="10", unpaid="1"),
        "order_payments": make_amount_rows(matched="4", mismatched="5"),
    }
    second_batch = {
        "order_items": make_amount_rows(mismatched="5.02"),
        "order_payments": make_amount_rows(matched="6.01", no_items="1"),
    }
    balances_df = (
        feed(PaymentReconciliation, first_batch, second_batch)
        .balances.read()
        .select("order_id", "status")
    )
    assert_same_rows(
        balances_df,
        [
            (status, status)
            for status in ("matched", "mismatched", "unpaid", "no_items")
        ],
    )


@pytest.mark.parametrize(
    "job_class", [RfmMetrics, DailyOrders, LocationHistory, ChurnAlerts, ReviewScores]
)
def test_small_batch_avoids_full_scan_of_state_and_lookup_tables(
    spark, namespace, job_class
):
    rows = [
        make_purchase(
            f"o{n}", f"p{n}", f"202{n // 12}-{n % 12 + 1:02}-01", "1", review_score="4"
        )
        for n in range(40)
    ]
    options = {} if job_class is DailyOrders else {"buckets": 8}
    job = job_class(
        namespace, make_marketplace(spark, **make_valid_tables(*rows)), **options
    )
    source = "order_reviews" if job_class is ReviewScores else "orders"
    job.store(make_source_df(spark, source, rows[:-1]), 0)
    state_tables = [
        table
        for table in vars(job).values()
        if isinstance(table, Table) and not isinstance(table, BatchTable)
    ]
    lookup_tables = [
        lookup.table
        for lookup in vars(job).values()
        if isinstance(lookup, BucketedLookup)
    ]
    with reads_only_part_of(*state_tables, *lookup_tables):
        job.store(make_source_df(spark, source, rows[-1:]), 1)


def test_updated_order_rewrites_only_its_first_seen_partition(spark, namespace):
    job = PaymentReconciliation(namespace)
    balances_df = spark.range(5).selectExpr(
        "string(id) AS order_id", "timestamp_seconds(id * 86400) AS first_seen"
    )
    job.store(balances_df, 0)
    with reads_only_part_of(job.balances):
        job.store(balances_df.limit(1), 1)
    assert_same_rows(job.balances.read(), balances_df)
