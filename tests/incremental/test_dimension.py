from unittest.mock import patch

import pytest

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.incremental.dimension import CustomerDimension
from tests.comparing import assert_same_rows, reads_only_part_of
from tests.extracts import (
    make_marketplace,
    make_purchase,
    make_valid_tables,
    make_source_df,
)


@pytest.mark.parametrize("failing_table", ["ledger", "owners"])
def test_late_order_and_account_merge_apply_idempotently_after_failure(
    spark, namespace, failing_table
):
    initial_tables = make_valid_tables(
        make_purchase("o1", "A", "2024-03-01", "10", customer_city="newest"),
        make_purchase("o2", "B", None, "5"),
    )
    CustomerDimension(namespace).apply(make_marketplace(spark, **initial_tables))

    late_batch = make_marketplace(
        spark,
        **make_valid_tables(
            make_purchase("o3", "A", "2024-01-01", "1", customer_city="oldest")
        ),
    )
    merge_edits = make_source_df(
        spark,
        "customer_edits",
        [{"customer_id": "checkout-o2", CUSTOMER_UNIQUE_ID: "A", "edit_id": 1}],
    )
    failing_dimension = CustomerDimension(namespace)
    with patch.object(
        getattr(failing_dimension, failing_table), "replace_keys", side_effect=OSError
    ), pytest.raises(OSError):
        failing_dimension.apply(late_batch, merge_edits)

    for _ in range(2):
        dimension = CustomerDimension(namespace)
        dimension.apply(late_batch, merge_edits)
        customers = dimension.read().select(
            CUSTOMER_UNIQUE_ID,
            "lifetime_order_count",
            "lifetime_spend",
            "customer_city",
        )
        assert_same_rows(customers, [("A", 3, 16, "newest")])
    assert_same_rows(dimension.owners.read().select(CUSTOMER_UNIQUE_ID), [("A",)] * 3)


def test_small_update_prunes_files_and_result_is_queryable_by_name(spark, namespace):
    dimension = CustomerDimension(namespace, buckets=8)
    dimension.apply(
        make_marketplace(
            spark,
            **make_valid_tables(
                *(make_purchase(f"o{n}", f"p{n}", None) for n in range(40))
            ),
        )
    )
    with reads_only_part_of(dimension.people, dimension.ledger, dimension.owners):
        dimension.apply(
            make_marketplace(
                spark, **make_valid_tables(make_purchase("again", "p1", None))
            )
        )
    assert (
        spark.sql(
            f"SELECT sum(lifetime_order_count) FROM {namespace.name}.current_customers"
        ).first()[0]
        == 41
    )
