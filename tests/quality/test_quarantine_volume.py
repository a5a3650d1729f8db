from patronage.quality.quarantine import quarantine_sources
from tests.comparing import assert_same_rows
from tests.extracts import make_marketplace, make_purchase, make_valid_tables
from tests.volumes import SINGLE_PASS_BYTES, ROWS, filler, shuffles_less_than


def test_valid_rows_are_not_shuffled(spark, namespace):
    tables = make_valid_tables(
        *(
            make_purchase(f"o{n}", "A", None, "1", payment_type=filler(n))
            for n in range(ROWS)
        )
    )
    tables["order_payments"] += [
        {"order_id": "unknown"},
        {"order_id": "unknown"},
        {"order_id": None},
    ]
    with shuffles_less_than(spark, SINGLE_PASS_BYTES / 4):
        quarantined_dfs = quarantine_sources(
            make_marketplace(spark, **tables), namespace
        )
    expected_orphans = [
        ("unknown", "no_order"),
        ("unknown", "no_order"),
        (None, "no_order"),
    ]
    assert_same_rows(
        quarantined_dfs["order_payments"].select("order_id", "reason"), expected_orphans
    )
    assert namespace.source("order_payments").count() == ROWS
