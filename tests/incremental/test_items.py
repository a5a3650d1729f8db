from datetime import date, timedelta

import pytest

from patronage.incremental.items import (
    PURCHASE_MONTH_PARTITIONING,
    SHIPPING_MONTH_PARTITIONING,
    backfill_months,
    load_new_items,
    initialize_order_lines,
)
from tests.comparing import assert_same_rows, files_opened
from tests.extracts import (
    make_marketplace,
    make_purchase,
    make_valid_tables,
    make_source_df,
)

INITIAL_PURCHASES = [
    make_purchase("january", "A", "2024-01-10", "1"),
    make_purchase("march", "A", "2024-03-10", "1"),
]
INCOMING_PURCHASES = [
    *({**row, "payment_value": row["payment_value"] * 2} for row in INITIAL_PURCHASES),
    make_purchase("late", "A", "2024-02-25", "2"),
    make_purchase("tied", "A", "2024-03-10", "2"),
    make_purchase("undated", "A", None, "2"),
    make_purchase("new", "A", "2024-03-11", "2"),
]


@pytest.fixture
def table(spark, namespace):
    table = namespace.partitioned_table("items", PURCHASE_MONTH_PARTITIONING)
    load_new_items(
        make_marketplace(spark, **make_valid_tables(*INITIAL_PURCHASES)), table
    )
    return table


def read_prices(table):
    return table.read().select("order_id", "price")


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, {"january": 1, "march": 1, "new": 2}),
        (
            {"lookback": timedelta(days=30)},
            {"january": 1, "march": 2, "late": 2, "tied": 2, "new": 2},
        ),
        ({"full_refresh": True}, {row["order_id"]: 2 for row in INCOMING_PURCHASES}),
    ],
    ids=["strict", "lookback", "full refresh"],
)
def test_load_is_idempotent(spark, table, options, expected):
    for _ in range(2):
        load_new_items(
            make_marketplace(spark, **make_valid_tables(*INCOMING_PURCHASES)),
            table,
            **options
        )
        assert_same_rows(read_prices(table), expected.items())


def test_duplicate_keys_are_reported_but_still_loaded(spark, table):
    tables = make_valid_tables(*INCOMING_PURCHASES)
    assert (
        load_new_items(
            make_marketplace(
                spark, **tables | {"order_items": tables["order_items"] * 2}
            ),
            table,
        )
        == 1
    )
    assert table.read().filter("order_id = 'new'").count() == 2


def test_backfill_leaves_other_partitions_unchanged(spark, table):
    january_files = table.read_partitions(["2024-01"]).inputFiles()
    backfill_months(
        make_marketplace(spark, **make_valid_tables(*INCOMING_PURCHASES)),
        table,
        date(2024, 2, 1),
        date(2024, 3, 1),
    )
    assert_same_rows(
        read_prices(table),
        {"january": 1, "march": 2, "late": 2, "tied": 2, "new": 2}.items(),
    )
    assert table.read_partitions(["2024-01"]).inputFiles() == january_files


def test_lines_with_conflicting_or_null_keys_are_rejected(spark, namespace):
    lines = [
        *[("copied", 1, "mug")] * 2,
        ("torn", 1, "mug"),
        ("torn", 1, None),
        ("unnumbered", None, "mug"),
    ]
    items = [
        {"order_id": order_id, "order_item_id": item_id, "product_id": product_id}
        for order_id, item_id, product_id in lines
    ]
    table = namespace.partitioned_table("lines", SHIPPING_MONTH_PARTITIONING)
    initialize_order_lines(
        make_source_df(spark, "order_items", items), table, namespace.table("rejects")
    )
    assert_same_rows(table.read().select("order_id"), [("copied",)])
    rejects = namespace.read("rejects").select("order_id", "reason")
    assert_same_rows(
        rejects, [("torn", "conflicting_key")] * 2 + [("unnumbered", "null_key")]
    )


def test_loading_new_month_scans_only_watermark_partition(spark, table):
    march_files = set(table.read_partitions(["2024-03"]).inputFiles())
    with files_opened() as scanned_files:
        load_new_items(
            make_marketplace(
                spark,
                **make_valid_tables(
                    *INITIAL_PURCHASES, make_purchase("april", "A", "2024-04-01", "1")
                )
            ),
            table,
        )
    assert scanned_files == march_files and table.labels() == [
        "2024-01",
        "2024-03",
        "2024-04",
    ]
