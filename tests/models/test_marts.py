"""Check marts against hand-computed values for nine customers covering every segment, tier and side of each threshold."""

from datetime import datetime
from decimal import Decimal

import pytest

from patronage.models import marts
from tests.comparing import assert_same_rows
from tests.extracts import make_marketplace, make_purchase, make_valid_tables

ESTIMATED_DELIVERY_DATE = datetime(2019, 1, 10)
DELIVERY_DATES = {
    "late": datetime(2019, 1, 10, 12),
    "on time": ESTIMATED_DELIVERY_DATE,
    None: None,
}

# Fields: order ID, customer, status, purchase time, delivery outcome, payment value and review score.
ORDERS = [
    ("o01", "A", "delivered", "2018-01-01 23:59", "late", "100", "2"),
    ("o02", "A", "delivered", "2018-01-02 00:01", "on time", "50", "5"),
    ("o03", "A", "shipped", "2018-09-21 12:00", None, "150", None),
    ("o04", "B", "delivered", "2018-04-03 12:00", "late", "80", "1"),
    ("o05", "C", "delivered", "2018-04-04 12:00", "on time", "70", "4"),
    ("o06", "D", "delivered", "2018-07-03 12:00", "on time", "60", None),
    ("o07", "E", "invoiced", "2018-07-02 12:00", None, None, None),
    ("o08", "F", "delivered", "2018-02-01 12:00", "on time", "20", "3"),
    ("o09", "F", "processing", "2018-02-01 12:00", None, "25", None),
    ("o10", "G", "canceled", "2018-09-30 12:00", None, "500", None),
    ("o11", "H", "delivered", "2017-01-01 12:00", "on time", "30", "5"),
    ("o12", "H", "unavailable", "2018-08-01 12:00", None, "10", "1"),
    ("o13", "I", "delivered", "2018-03-01 12:00", "late", "90", "4"),
    ("o14", "I", "delivered", "2018-05-01 12:00", "on time", "90", "4"),
]
LIFESPAN_DAYS = 225.25


@pytest.fixture(scope="module")
def market(spark):
    purchases = [
        make_purchase(
            order_id,
            customer,
            purchase_time,
            payment_value,
            order_status=status,
            order_delivered_customer_date=DELIVERY_DATES[delivery],
            order_estimated_delivery_date=ESTIMATED_DELIVERY_DATE,
            customer_city=None if order_id == "o03" else f"city of {order_id}",
            review_score=score,
        )
        for order_id, customer, status, purchase_time, delivery, payment_value, score in ORDERS
    ]
    return make_marketplace(spark, **make_valid_tables(*purchases))


def test_dim_customers_includes_all_statuses_and_uses_latest_address(market):
    customers_df = marts.dim_customers(market.people(marts.DIMENSION_FEATURES))
    assert_same_rows(
        customers_df.select(
            "customer_unique_id",
            "lifetime_order_count",
            "lifetime_spend",
            "customer_city",
        ),
        [
            ("A", 3, 300, None),
            ("B", 1, 80, "city of o04"),
            ("C", 1, 70, "city of o05"),
            ("D", 1, 60, "city of o06"),
            ("E", 1, 0, "city of o07"),
            ("F", 2, 45, "city of o09"),
            ("G", 1, 500, "city of o10"),
            ("H", 2, 40, "city of o12"),
            ("I", 2, 180, "city of o14"),
        ],
    )


def test_rfm_scores_valid_orders_with_snapshot_date_from_all_orders(market):
    assert_same_rows(
        market.rfm().drop("last_order_date"),
        [
            ("A", 10, 3, 300, 5, 5, 5, "Champions"),
            ("B", 181, 1, 80, 2, 1, 3, "Hibernating"),
            ("C", 180, 1, 70, 2, 1, 3, "Hibernating"),
            ("D", 90, 1, 60, 4, 2, 2, "New"),
            ("E", 91, 1, None, 3, 2, 1, "Needs Attention"),
            ("F", 242, 2, 45, 1, 3, 2, "At Risk"),
            ("H", 638, 1, 30, 1, 3, 1, "At Risk"),
            ("I", 153, 2, 180, 3, 4, 4, "Loyal"),
        ],
    )


def test_churn_features_and_tiers(market):
    assert_same_rows(
        marts.customer_churn_risk(market.stored_people(marts.CHURN_FEATURES)),
        [
            ("A", 10, 3, 131.5, False, 3.5, Decimal("0.33333"), "shipped", "Low"),
            ("B", 181, 1, None, True, 1.0, 1, "delivered", "High"),
            ("C", 180, 1, None, True, 4.0, 0, "delivered", "Medium"),
            ("D", 90, 1, None, True, None, 0, "delivered", "Low"),
            ("E", 91, 1, None, True, None, 0, "invoiced", "Medium"),
            ("F", 242, 2, 0.0, False, 3.0, 0, "processing", "Medium"),
            ("G", 1, 1, None, True, None, 0, "canceled", "Low"),
            ("H", 61, 2, 577.0, False, 3.0, 0, "unavailable", "Low"),
            ("I", 153, 2, 61.0, False, 4.0, Decimal("0.5"), "delivered", "Low"),
        ],
    )


def test_ltv_extrapolates_order_frequency_without_lower_bound(market):
    order_stats = [("A", 300, 3, 131.5), ("H", 40, 2, 577), ("I", 180, 2, 61)]
    projected = [
        (customer, spend, spend / order_count * LIFESPAN_DAYS / avg_gap)
        for customer, spend, order_count, avg_gap in order_stats
    ]
    fallback_spend = {"B": 80, "C": 70, "D": 60, "E": 0, "F": 45, "G": 500}
    fallback = [
        (customer, spend, float(spend)) for customer, spend in fallback_spend.items()
    ]
    assert_same_rows(market.lifetime_values(), projected + fallback)


def test_ltv_falls_back_to_spend_without_repeat_buyers(spark):
    market = make_marketplace(
        spark, **make_valid_tables(make_purchase("o1", "A", "2024-01-01", "12"))
    )
    assert_same_rows(market.lifetime_values(), [("A", 12, 12.0)])
