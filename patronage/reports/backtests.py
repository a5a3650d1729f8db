"""Point-in-time customer features, and backtests of past predictions against actual outcomes."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import (
    DELIVERED_AT,
    TOTAL_PAYMENT_VALUE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from patronage.functions.numbers import zero_if_null
from patronage.functions.rules import CHURN_RULE, ChurnRule
from patronage.functions.times import timestamp_ntz_literal
from patronage.models.marts import with_lifetime_values
from patronage.models.orders import filter_dated_orders
from patronage.operators.running import with_running_aggregates
from patronage.operators.skew import find_hot_keys
from patronage.scratch import materialize

OUTCOME_PERIOD = timedelta(days=180)


def backtest_churn_rule(
    paid_orders: DataFrame,
    cutoff: datetime,
    period: timedelta = OUTCOME_PERIOD,
    rule: ChurnRule = CHURN_RULE,
) -> DataFrame:
    """Count customers who reordered within `period` and sum their spend, by churn tier as of `cutoff`."""
    purchased_at = F.col(PURCHASED_AT)
    is_before_cutoff = purchased_at < timestamp_ntz_literal(cutoff)
    customer_outcomes = (
        filter_dated_orders(paid_orders)
        .filter(purchased_at < timestamp_ntz_literal(cutoff + period))
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.count_if(is_before_cutoff).alias("orders"),
            F.datediff(
                timestamp_ntz_literal(cutoff),
                F.max(F.when(is_before_cutoff, purchased_at)),
            ).alias("recency_days"),
            F.bool_or(~is_before_cutoff).alias("came_back"),
            F.sum(F.when(~is_before_cutoff, F.col(TOTAL_PAYMENT_VALUE))).alias(
                "later_spend"
            ),
        )
        .filter(F.col("orders") > 0)
    )
    return customer_outcomes.groupBy(
        rule.tier(F.col("recency_days"), F.col("orders")).alias("churn_risk_tier")
    ).agg(
        F.count("*").alias("persons"),
        F.count_if("came_back").alias("returned"),
        (F.count_if("came_back") / F.count("*")).alias("return_rate"),
        zero_if_null(F.sum("later_spend")).alias("later_spend"),
    )


def backtest_ltv(cutoff_features: DataFrame, final_features: DataFrame) -> DataFrame:
    """Compare the mean absolute error of past LTV estimates with a baseline that assumes no further spend.

    `cutoff_features` must contain the lifetime-value features; `final_features` only needs `lifetime_spend`.
    """
    order_count = F.col("lifetime_order_count")
    order_group = (
        F.when(order_count <= 2, order_count.cast("string"))
        .when(order_count <= 5, "3-5")
        .otherwise("6+")
    )
    actuals = final_features.select(
        CUSTOMER_UNIQUE_ID, zero_if_null("lifetime_spend").alias("final_spend")
    )

    def mean_absolute_error(prediction_column: str) -> Column:
        return F.avg(
            F.abs(F.col(prediction_column) - F.col("final_spend")).cast("double")
        )

    return (
        with_lifetime_values(cutoff_features)
        .join(actuals, CUSTOMER_UNIQUE_ID)
        .groupBy(order_group.alias("order_group"))
        .agg(
            F.count("*").alias("persons"),
            F.sum("historical_ltv").alias("early_spend"),
            F.sum("final_spend").alias("final_spend"),
            F.sum("estimated_ltv").alias("estimated_total"),
            mean_absolute_error("estimated_ltv").alias("estimate_error"),
            mean_absolute_error("historical_ltv").alias("baseline_error"),
        )
    )


def build_point_in_time_features(
    paid_orders: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Build customer features for each order from events strictly before the purchase, to avoid leakage in training.

    Each order emits an event when it is placed, when it leaves the lookback window and, if applicable, when it
    is delivered late. It also emits a snapshot event that sorts before all other events with the same timestamp.
    Each feature is a running aggregate read at the snapshot, so the cost is linear even for a customer with a
    third of all orders.
    """
    purchased_at = F.col(PURCHASED_AT)
    event_type = F.col("kind")
    snapshot, placed, expired, delivered_late = range(4)
    times_by_event_type = {
        snapshot: purchased_at,
        placed: purchased_at,
        expired: purchased_at + F.lit(timedelta(days=lookback_days)),
        delivered_late: F.when(
            F.col("is_delivered_late"), F.greatest(purchased_at, DELIVERED_AT)
        ),
    }
    event_times = F.array(*times_by_event_type.values()).alias("times")
    orders = materialize(
        filter_dated_orders(paid_orders).select(
            "order_id", CUSTOMER_UNIQUE_ID, TOTAL_PAYMENT_VALUE, event_times
        )
    )
    events = orders.select(
        "order_id",
        CUSTOMER_UNIQUE_ID,
        TOTAL_PAYMENT_VALUE,
        F.posexplode("times").alias("kind", "time"),
    ).dropna(subset="time")
    timeline = with_running_aggregates(
        events,
        [CUSTOMER_UNIQUE_ID],
        ["time", "kind", "order_id"],
        hot=find_hot_keys(orders, [CUSTOMER_UNIQUE_ID]),
        sums={
            "prior_orders": F.when(event_type == placed, 1),
            "recent_orders": F.when(event_type == placed, 1).when(
                event_type == expired, -1
            ),
            "prior_spend": F.when(event_type == placed, F.col(TOTAL_PAYMENT_VALUE)),
            "prior_late_deliveries": F.when(event_type == delivered_late, 1),
        },
        lasts={"prior_time": F.when(event_type == placed, F.col("time"))},
    )
    return timeline.filter(event_type == snapshot).select(
        "order_id",
        CUSTOMER_UNIQUE_ID,
        "prior_orders",
        F.col("recent_orders").alias(f"prior_orders_{lookback_days}d"),
        F.col("prior_spend").cast("decimal(30,2)").alias("prior_spend"),
        F.datediff("time", "prior_time").alias("days_since_prior"),
        "prior_late_deliveries",
    )
