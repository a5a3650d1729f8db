"""Tests that incremental runs shuffle only changed data rather than the whole table."""

from patronage.incremental import items
from patronage.incremental.dimension import CustomerDimension
from patronage.sources.tables import VERSIONS_PER_COMPACTION
from tests.comparing import assert_same_rows
from tests.extracts import (
    make_marketplace,
    make_purchase,
    make_valid_tables,
    make_source_df,
)
from tests.volumes import SINGLE_PASS_BYTES, ROWS, filler, shuffles_less_than


def test_incremental_load_does_not_shuffle_existing_items(spark, namespace):
    existing_purchases = [
        make_purchase(f"o{n}", "A", "2024-01-10", "1", product_id=filler(n))
        for n in range(ROWS)
    ]
    table = namespace.partitioned_table("items", items.PURCHASE_MONTH_PARTITIONING)
    items.load_new_items(
        make_marketplace(spark, **make_valid_tables(*existing_purchases)), table
    )
    with shuffles_less_than(spark, SINGLE_PASS_BYTES / 4):
        items.load_new_items(
            make_marketplace(
                spark,
                **make_valid_tables(
                    *existing_purchases, make_purchase("new", "A", "2024-02-01", "2")
                ),
            ),
            table,
        )
    assert_same_rows(table.read().groupBy("price").count(), [(1, ROWS), (2, 1)])


def test_dimension_update_shuffles_only_affected_customers(spark, namespace):
    existing_purchases = [
        make_purchase(f"o{n}", f"p{n}", "2024-01-10", "1", customer_city=filler(n))
        for n in range(ROWS)
    ]
    new_purchase = make_purchase("new", "p1", "2024-02-01", "2")
    dimension = CustomerDimension(namespace, buckets=1)
    dimension.apply(make_marketplace(spark, **make_valid_tables(*existing_purchases)))
    with shuffles_less_than(spark, SINGLE_PASS_BYTES / 4):
        dimension.apply(
            make_marketplace(
                spark,
                **make_valid_tables(*existing_purchases, new_purchase)
                | {"orders": [new_purchase]},
            )
        )
    assert_same_rows(
        dimension.read().groupBy("lifetime_spend").count(), [(1, ROWS - 1), (3, 1)]
    )


def test_order_lines_are_shuffled_once_on_initial_load_and_not_on_merge(
    spark, namespace
):
    lines = [
        {"order_id": "o", "order_item_id": n, "product_id": filler(n)}
        for n in range(ROWS)
    ]
    table = namespace.partitioned_table("lines", items.SHIPPING_MONTH_PARTITIONING)
    rejects = namespace.table("rejects")
    with shuffles_less_than(spark, 1.25 * SINGLE_PASS_BYTES):
        items.initialize_order_lines(
            make_source_df(spark, "order_items", [*lines, lines[1]]), table, rejects
        )
        items.merge_item_edits(
            make_source_df(
                spark, "order_item_edits", [lines[0] | {"product_id": "mug"}]
            ),
            table,
        )
    expected = [(0, "mug"), *((n, filler(n)) for n in range(1, ROWS))]
    assert_same_rows(table.read().select("order_item_id", "product_id"), expected)


def test_files_added_by_merges_are_compacted(namespace, frame):
    table = namespace.bucketed_table("things", "key", buckets=1)
    keys = range(VERSIONS_PER_COMPACTION + 1)
    for key in keys:
        table.merge(frame("key int", (key,)), ["key"])
    assert_same_rows(table.read(), zip(keys))
    assert len(table.read().inputFiles()) == 1
