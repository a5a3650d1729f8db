"""Test each data quality check against known bad data so that none can pass vacuously."""

from collections import Counter
from decimal import Decimal

import pytest

from patronage.quality import checks
from patronage.quality.model_checks import MODEL_CHECKS
from patronage.quality.suite import ColumnCheck, RuleCheck, run_checks
from tests.comparing import assert_same_rows


@pytest.fixture
def child(frame):
    return frame("key string", *zip(["a", "a", "z", "z", "z", "", None, None]))


@pytest.fixture
def parent(frame):
    return frame("key string", ["a"], ["a"], [None])


def test_column_checks_return_violations(child, parent):
    assert_same_rows(checks.not_null(child, "key"), [(None, "key")] * 2)
    assert_same_rows(checks.unique(child, "key"), [("a", 2), ("z", 3)])
    assert_same_rows(checks.accepted_values(child, "key", ["a"]), [("z", 3), ("", 1)])
    assert_same_rows(checks.relationships(child, "key", parent), [("z",)] * 3 + [("",)])


def test_suite_failure_counts_match_individual_checks(child, parent):
    suite = [
        ColumnCheck("child", "key", "not_null"),
        ColumnCheck("child", "key", "unique"),
        ColumnCheck("child", "key", "accepted_values", ["a"]),
        ColumnCheck("child", "key", "relationships", parent="parent"),
        ColumnCheck("parent", "key", "accepted_values", ["a"]),
        RuleCheck("parent", "no_rows", lambda df: df, ("parent",), severity="warn"),
    ]
    results = run_checks(suite, {"child": child, "parent": parent})
    assert [result.failures for result in results] == [2, 2, 2, 4, 0, 3]
    assert [result.status for result in results] == ["error"] * 4 + ["pass", "warn"]


def test_unknown_check_is_rejected(child):
    with pytest.raises(ValueError, match="no check called"):
        run_checks([ColumnCheck("child", "key", "sorted")], {"child": child})


def test_models_have_55_distinct_checks():
    assert (
        len({(check.model, check.column, check.name) for check in MODEL_CHECKS}) == 55
    )
    column_check_counts = Counter(check.name for check in MODEL_CHECKS if check.column)
    assert column_check_counts == {
        "not_null": 22,
        "unique": 15,
        "relationships": 8,
        "accepted_values": 7,
    }


def test_non_negative_ltv_flags_only_negative_values(frame):
    ltv_df = frame(
        "historical_ltv double, estimated_ltv double",
        (-0.01, 1),
        (None, -1),
        (0, 0),
        (None, None),
    )
    assert checks.non_negative_ltv(ltv_df).count() == 2


def test_payment_reconciliation_tolerates_one_cent_difference(frame):
    payments_by_order = {
        "equal": "10.00",
        "cent": "10.01",
        "over": "10.02",
        "under": "9.98",
    }
    items_df = frame(
        "order_id string, item_total decimal(11,2)",
        *((order_id, Decimal(10)) for order_id in [*payments_by_order, "unpaid"])
    )
    payment_totals = [
        (order_id, Decimal(value)) for order_id, value in payments_by_order.items()
    ]
    payment_summary_df = frame(
        "order_id string, total_payment_value decimal(20,2)", *payment_totals
    )
    violations_df = checks.payment_reconciliation(items_df, payment_summary_df).select(
        "order_id", "diff"
    )
    assert_same_rows(
        violations_df, [("over", Decimal("0.02")), ("under", Decimal("0.02"))]
    )


def test_mart_coverage_checks_both_directions(frame):
    rfm_df, churn_df, ltv_df = (
        frame("customer_unique_id int", *zip(ids))
        for ids in ([3], [1, 2, None], [2, 3, None])
    )
    expected = [
        (1, "churn_not_in_ltv"),
        (3, "ltv_not_in_churn"),
        (3, "rfm_not_in_churn"),
    ]
    assert_same_rows(checks.mart_coverage(rfm_df, churn_df, ltv_df), expected)
