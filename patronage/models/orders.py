"""Order-level facts: the customer, payments and review for each order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.columns import (
    ADDRESS_COLUMNS,
    DELIVERED_AT,
    TOTAL_PAYMENT_VALUE,
    CUSTOMER_UNIQUE_ID,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from patronage.functions.rules import VOID_STATUSES, is_valid_order
from patronage.models.view import View
from patronage.operators.running import with_running_aggregates
from patronage.scratch import materialize


def latest_order_sql(columns: Sequence[str]) -> dict[str, str]:
    """Build SQL aggregates that select all `columns` from each group's latest order, including null values.

    Null timestamps count as oldest and the highest order ID breaks ties. Spark computes the shared `max` once.
    """
    latest_order_expr = f"max(struct({PURCHASED_AT}, order_id, {', '.join(columns)}))"
    return {column: f"{latest_order_expr}.{column}" for column in columns}


customer_orders = View(
    "One row per order with a known checkout, with the person who placed it and the address given.",
    [
        "order_id",
        CUSTOMER_UNIQUE_ID,
        "order_status",
        PURCHASED_AT,
        DELIVERED_AT,
        ESTIMATED_DELIVERY_AT,
        "is_delivered_late",
        *ADDRESS_COLUMNS,
    ],
    join_on="customer_id",
)

payments_summary = View(
    "One row per order, so that joining payments never multiplies orders.",
    [
        f"sum(payment_value) AS {TOTAL_PAYMENT_VALUE}",
        "count(DISTINCT payment_type) AS distinct_payment_types",
        "max(payment_installments) AS max_installments",
    ],
    group_by="order_id",
)

current_locations = View(
    "One row per person, with the address of their latest order of any status.",
    [f"{sql} AS {column}" for column, sql in latest_order_sql(ADDRESS_COLUMNS).items()],
    group_by=CUSTOMER_UNIQUE_ID,
)


def filter_valid_orders(
    orders_df: DataFrame, void_statuses: Sequence[str] = VOID_STATUSES
) -> DataFrame:
    """Return orders whose status is non-null and not in `void_statuses`."""
    return orders_df.filter(is_valid_order(void_statuses))


def filter_dated_orders(orders_df: DataFrame) -> DataFrame:
    """Return orders with a non-null customer ID and purchase timestamp."""
    return orders_df.dropna(subset=[CUSTOMER_UNIQUE_ID, PURCHASED_AT])


def with_payment(orders_df: DataFrame, payments_summary_df: DataFrame) -> DataFrame:
    """Add the amount paid, which is null for an unpaid order."""
    return orders_df.join(
        payments_summary_df.select("order_id", TOTAL_PAYMENT_VALUE), "order_id", "left"
    )


def with_review(orders_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Add the score from the staged reviews, which is null for an unreviewed order."""
    return orders_df.join(
        reviews_df.select("order_id", "review_score"), "order_id", "left"
    )


def compute_order_gaps(orders_df: DataFrame) -> DataFrame:
    """Compute calendar days since the customer's previous order, or null for their first order."""
    timeline_df = materialize(
        orders_df.select("order_id", CUSTOMER_UNIQUE_ID, PURCHASED_AT)
    )
    lagged_df = with_running_aggregates(
        timeline_df,
        [CUSTOMER_UNIQUE_ID],
        [PURCHASED_AT, "order_id"],
        lasts={"previous": F.col(PURCHASED_AT)},
    )
    return lagged_df.select(
        *timeline_df.columns,
        F.datediff(PURCHASED_AT, "previous").alias("days_since_previous_order"),
    )


def purchase_days(orders_df: DataFrame) -> DataFrame:
    """Count orders per customer and `purchase_date`.

    Each customer has at most one row per day, so window partitions stay small even for hot keys.
    """
    grouped_by_day = filter_dated_orders(orders_df).groupBy(
        CUSTOMER_UNIQUE_ID, F.to_date(PURCHASED_AT).alias("purchase_date")
    )
    return grouped_by_day.agg(F.count("*").alias("orders"))
