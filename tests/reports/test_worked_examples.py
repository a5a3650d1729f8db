"""Test reports against hand-calculated results for three customers."""

from datetime import date, datetime

import pytest

from patronage.columns import DELIVERED_AT, CUSTOMER_UNIQUE_ID, ESTIMATED_DELIVERY_AT
from patronage.reports import backtests, retention
from tests.comparing import assert_same_rows
from tests.extracts import make_marketplace, make_purchase, make_valid_tables

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture(scope="module")
def market(spark):
    """Customer A reorders after exactly 90 days, B orders twice in one second, and C's only dated order is canceled."""
    late_delivery = {
        ESTIMATED_DELIVERY_AT: datetime(2024, 1, 5),
        DELIVERED_AT: datetime(2024, 1, 9),
    }
    orders = (
        make_purchase("a1", "A", "2024-01-01 12:00", "10", **late_delivery),
        make_purchase("a2", "A", "2024-03-31 12:00", "30"),
        make_purchase("b1", "B", "2024-02-01", "4"),
        make_purchase("b2", "B", "2024-02-01"),
        make_purchase("c1", "C", "2024-01-31 23:59", "99", order_status="canceled"),
        make_purchase("undated", "C", None, "1"),
        make_purchase("nobody's", None, "2024-12-01", "1"),
    )
    return make_marketplace(spark, **make_valid_tables(*orders))


def test_cohort_retention(market):
    assert_same_rows(
        retention.cohort_retention(market.paid_orders),
        [
            (JANUARY, 0, 1, 1, 1.0, 10, 10.0),
            (JANUARY, 1, 1, 0, 0.0, 0, 10.0),
            (JANUARY, 2, 1, 1, 1.0, 30, 40.0),
            (FEBRUARY, 0, 1, 1, 1.0, 4, 4.0),
            (FEBRUARY, 1, 1, 0, 0.0, 0, 4.0),
        ],
    )


def test_repeat_purchase_survival(market):
    survival_df = retention.repeat_purchase_survival(market.customer_orders)
    assert_same_rows(
        survival_df, [(0, 3, 1, 0, 2 / 3), (61, 2, 0, 1, 2 / 3), (90, 1, 1, 0, 0.0)]
    )


def test_churn_tier_history(market):
    tiers_by_month = {
        2: [("Low", 2, 2)],
        3: [("Low", 3, 1)],
        4: [("Low", 3, 0)],
        5: [("Low", 2, 0), ("Medium", 1, 1)],  # C has been inactive for 91 days
        6: [("Low", 2, 0), ("Medium", 1, 0)],
        7: [("Low", 2, 0), ("Medium", 1, 0)],
        8: [
            ("Low", 1, 0),
            ("Medium", 1, 1),
            ("High", 1, 1),
        ],  # B has been inactive for 182 days and C for 183
    }
    expected = [
        (date(2024, month, 1), *tier)
        for month, tiers in tiers_by_month.items()
        for tier in tiers
    ]
    assert_same_rows(
        retention.churn_tier_history(market.customer_orders, JANUARY, date(2024, 8, 1)),
        expected,
    )


def test_rolling_active_customers(market):
    counts_by_day = {
        row[0]: row[1:]
        for row in retention.rolling_active_customers(market.customer_orders).collect()
    }
    assert len(counts_by_day) == 91
    assert [
        counts_by_day[JANUARY],
        counts_by_day[date(2024, 1, 2)],
        counts_by_day[FEBRUARY],
    ] == [(1, 1, 1, 1), (0, 0, 1, 1), (1, 1, 3, 3)]
    assert counts_by_day[date(2024, 3, 31)] == (1, 0, 3, 3)


def test_customer_leaves_rolling_window_on_day_91(spark):
    market = make_marketplace(
        spark,
        **make_valid_tables(
            make_purchase("a", "A", "2024-01-01"), make_purchase("b", "B", "2024-06-29")
        )
    )
    counts_by_day = {
        row[0]: row[3:]
        for row in retention.rolling_active_customers(market.customer_orders).collect()
    }
    assert [
        counts_by_day[date(2024, *month_day)]
        for month_day in ((3, 30), (3, 31), (6, 28), (6, 29))
    ] == [(1, 1), (0, 1), (0, 1), (1, 1)]


def test_point_in_time_features(market):
    features_df = backtests.build_point_in_time_features(market.paid_orders).drop(
        CUSTOMER_UNIQUE_ID
    )
    first_order_rows = [
        (order_id, 0, 0, 0, None, 0) for order_id in ("a1", "b1", "b2", "c1")
    ]
    assert_same_rows(features_df, [*first_order_rows, ("a2", 1, 1, 10, 90, 1)])
