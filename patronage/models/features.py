"""Per-customer features. Any subset is computed in a single aggregation, without windows or self-joins.

Every feature supports partial aggregation, so even an account with a third of all orders
shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import (
    ADDRESS_COLUMNS,
    TOTAL_PAYMENT_VALUE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from patronage.functions.numbers import safe_divide
from patronage.functions.rules import VOID_STATUSES, is_valid_order
from patronage.models.orders import latest_order_sql

ORDER_FEATURES = ("first_order_date", "last_order_date", "lifetime_order_count")
VALID_ORDER_FEATURES = ("last_valid_order_date", "frequency", "monetary")

# Features that require joining orders to payments or reviews.
PAYMENT_FEATURES = frozenset({"lifetime_spend", "monetary"})
REVIEW_FEATURES = frozenset({"avg_review_score"})

_LATEST_ORDER_COLUMNS = {
    **{column: column for column in ADDRESS_COLUMNS},
    "last_order_status": "order_status",
}


def build_customer_features(
    orders: DataFrame,
    feature_names: Sequence[str],
    void_statuses: Sequence[str] = VOID_STATUSES,
) -> DataFrame:
    """Aggregate order-level rows into one feature row per customer. Null customer IDs form a single group.

    `VALID_ORDER_FEATURES` cover valid orders only; all other features cover every status.
    """
    first_order_at = F.min(PURCHASED_AT)
    last_order_at = F.max(PURCHASED_AT)
    order_count = F.count("*")
    is_valid = is_valid_order(void_statuses)
    late_delivery_rate = (
        F.count_if("is_delivered_late").cast("decimal(19,0)") / order_count
    )
    features = {
        "first_order_date": first_order_at,
        "last_order_date": last_order_at,
        "lifetime_order_count": order_count,
        "lifetime_spend": F.sum(TOTAL_PAYMENT_VALUE),
        # The gaps between consecutive orders sum to the total span, so computing their mean needs no sort.
        "avg_days_between_orders": safe_divide(
            F.datediff(last_order_at, first_order_at), F.count(PURCHASED_AT) - 1
        ),
        "avg_review_score": F.avg("review_score"),
        "pct_orders_delivered_late": late_delivery_rate.cast("decimal(6,5)"),
        "last_valid_order_date": F.max(F.when(is_valid, F.col(PURCHASED_AT))),
        "frequency": F.count_if(is_valid),
        "monetary": F.sum(F.when(is_valid, F.col(TOTAL_PAYMENT_VALUE))),
    }
    latest_order_columns = {
        name: column
        for name, column in _LATEST_ORDER_COLUMNS.items()
        if name in feature_names
    }
    latest_order_exprs = latest_order_sql(list(latest_order_columns.values()))
    features |= {
        name: F.expr(latest_order_exprs[column])
        for name, column in latest_order_columns.items()
    }
    return orders.groupBy(CUSTOMER_UNIQUE_ID).agg(
        *(features[name].alias(name) for name in dict.fromkeys(feature_names))
    )


def snapshot_date(df: DataFrame, timestamp_column: str = PURCHASED_AT) -> DataFrame:
    """Return one row with the latest purchase time (any status) plus one day. Recency never uses wall-clock time."""
    return df.agg(
        (F.max(timestamp_column) + F.expr("INTERVAL 1 DAY")).alias("snapshot_date")
    )


def recency_days(
    customer_features: DataFrame, date_column: str = "last_order_date"
) -> Column:
    """Return the calendar days from `date_column` to the snapshot date across all customers (at least 1)."""
    return F.datediff(
        snapshot_date(customer_features, "last_order_date").scalar(), date_column
    )


def compute_repeat_buyer_lifespan(customer_features: DataFrame) -> DataFrame:
    """Return one row with the mean calendar days from first to last order among repeat buyers."""
    lifespan = F.datediff("last_order_date", "first_order_date")
    return customer_features.filter(F.col("lifetime_order_count") > 1).agg(
        F.avg(lifespan).alias("avg_customer_lifespan_days")
    )
