"""Customer churn and spend prediction.

Models are trained on features as of one period before the cutoff, with labels from that period.
Customers are then scored on features as of the cutoff, so no data from the cutoff on can leak into predictions.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import (
    DELIVERED_AT,
    TOTAL_PAYMENT_VALUE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from patronage.functions.numbers import zero_if_null, safe_divide
from patronage.functions.rules import CHURN_RULE, CHURN_TIERS
from patronage.functions.times import timestamp_ntz_literal
from patronage.learning.fitting import (
    Metrics,
    classifier_quality,
    fit_regression,
    save_model_and_metrics,
)
from patronage.models.orders import filter_dated_orders
from patronage.reports.backtests import OUTCOME_PERIOD
from patronage.scratch import materialize
from patronage.session import run_parallel_jobs

# Log transforms and ratios keep features in a sensible range for histories longer than any in the training set.
FEATURES = {
    "log_orders": "ln(orders)",
    "is_repeat_buyer": "CAST(orders > 1 AS INT)",
    "log_recent_orders": "log1p(recent_orders)",
    "log_recency": "log1p(recency_days / 30)",
    "log_tenure": "log1p(tenure_days / 30)",
    "log_missed_orders": "log1p((orders - 1) * recency_days / (tenure_days - recency_days + 30))",
    "late_share": "late_orders / orders",
}
ORDER_RATE_FEATURES = {
    "yearly_orders": "orders * 365 / greatest(tenure_days, 365)",
    "root_recent": "sqrt(recent_orders)",
}

# Pseudo-count of orders that shrinks a customer's mean order value towards the overall mean.
SMOOTHING_ORDERS = 3
# An order this many standard deviations above the mean, on a log scale, is an outlier. It counts in full as
# spend, but is clipped to that threshold when estimating future order value.
OUTLIER_DEVIATIONS = 4


def predict_churn(
    orders: DataFrame,
    cutoff: datetime,
    output_dir: str,
    period: timedelta = OUTCOME_PERIOD,
) -> DataFrame:
    """Return each existing customer's probability of not ordering in the period, rule-based tier and actual outcome."""
    history = _materialize_order_history(orders)
    training = _build_customer_features(history, cutoff - period, period)
    model = PipelineModel(
        fit_regression(training, FEATURES, F.col("churned"), "churn_probability")
    )
    tier = CHURN_RULE.tier(F.col("recency_days"), F.col("orders")).alias(
        "churn_risk_tier"
    )
    predictions = model.transform(_build_customer_features(history, cutoff, period))
    scored = materialize(
        predictions.select(CUSTOMER_UNIQUE_ID, tier, "churned", "churn_probability")
    )

    def compute_metrics() -> Metrics:
        tier_baseline = scored.withColumn(
            "risk",
            1 / F.array_position(F.lit(list(CHURN_TIERS)), F.col("churn_risk_tier")),
        )
        return {
            **classifier_quality(scored, "churned", "churn_probability"),
            "area_under_roc_of_tiers": classifier_quality(
                tier_baseline, "churned", "risk"
            )["area_under_roc"],
        }

    save_model_and_metrics(orders.sparkSession, model, output_dir, compute_metrics)
    return scored


def predict_spend(
    paid_orders: DataFrame,
    cutoff: datetime,
    output_dir: str,
    period: timedelta = OUTCOME_PERIOD,
) -> DataFrame:
    """Return each existing customer's predicted spend in the period, with their past and actual spend."""
    history = _materialize_order_history(paid_orders, TOTAL_PAYMENT_VALUE)
    is_before_cutoff = F.col(PURCHASED_AT) < timestamp_ntz_literal(cutoff)
    amounts = {
        "past_spend": F.when(is_before_cutoff, F.col(TOTAL_PAYMENT_VALUE)),
        "ordinary_spend": F.when(
            is_before_cutoff, _clipped_order_value(history.filter(is_before_cutoff))
        ),
        "actual_spend": F.when(~is_before_cutoff, F.col(TOTAL_PAYMENT_VALUE)),
    }
    spend_aggs = (
        zero_if_null(F.sum(amount)).alias(name) for name, amount in amounts.items()
    )
    customers = materialize(
        _build_customer_features(history, cutoff, period, *spend_aggs)
    )
    model = _fit_spend_model(
        _build_customer_features(history, cutoff - period, period), customers
    )
    scored = model.transform(customers).select(
        CUSTOMER_UNIQUE_ID, "past_spend", "actual_spend", "predicted_spend"
    )
    metrics = scored.agg(
        F.count("*").alias("rows"),
        F.sum("actual_spend").alias("actual_total"),
        F.sum("predicted_spend").alias("predicted_total"),
        F.avg(F.abs(F.col("predicted_spend") - F.col("actual_spend"))).alias(
            "mean_absolute_error"
        ),
    )
    save_model_and_metrics(
        paid_orders.sparkSession, model, output_dir, lambda: metrics.first().asDict()
    )
    return scored


def _fit_spend_model(training: DataFrame, customers: DataFrame) -> PipelineModel:
    """Fit a hurdle model of spend: repurchase probability times order count given a repurchase times order value.

    The order count is linear in a customer's order rate, and its variance is assumed to grow with that rate.
    A log-linear count model would let a single account with thousands of orders destabilise the fit.
    """
    has_repurchased = ~F.col("churned")
    repurchase_stages, order_count_stages, (mean_order_value,) = run_parallel_jobs(
        training.sparkSession,
        partial(
            fit_regression, training, FEATURES, has_repurchased, "return_probability"
        ),
        partial(
            fit_regression,
            training.filter(has_repurchased),
            ORDER_RATE_FEATURES,
            label=F.col("later_orders") - 1,
            prediction="further_orders",
            family="gaussian",
            weight=1 / (F.col("yearly_orders") + 1),
        ),
        customers.agg(
            zero_if_null(safe_divide(F.sum("ordinary_spend"), F.sum("orders")))
        ).first,
    )
    order_value_sql = f"(ordinary_spend + {SMOOTHING_ORDERS * mean_order_value}D) / (orders + {SMOOTHING_ORDERS})"
    spend_sql = (
        f"return_probability * (1 + greatest(further_orders, 0)) * {order_value_sql}"
    )
    spend_stage = SQLTransformer(
        statement=f"SELECT *, {spend_sql} AS predicted_spend FROM __THIS__"
    )
    return PipelineModel([*repurchase_stages, *order_count_stages, spend_stage])


def _build_customer_features(
    orders: DataFrame, cutoff: datetime, period: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Compute each existing customer's features at the cutoff, order count in the next period, and any `extra_aggs`."""
    purchased_at = F.col(PURCHASED_AT)
    cutoff_ts = timestamp_ntz_literal(cutoff)
    is_before_cutoff = purchased_at < cutoff_ts
    customers = (
        orders.filter(purchased_at < timestamp_ntz_literal(cutoff + period))
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.count_if(is_before_cutoff).alias("orders"),
            F.count_if(
                is_before_cutoff
                & (purchased_at >= timestamp_ntz_literal(cutoff - period))
            ).alias("recent_orders"),
            F.count_if(
                is_before_cutoff
                & F.col("is_delivered_late")
                & (F.col(DELIVERED_AT) < cutoff_ts)
            ).alias("late_orders"),
            F.datediff(cutoff_ts, F.max(F.when(is_before_cutoff, purchased_at))).alias(
                "recency_days"
            ),
            F.datediff(cutoff_ts, F.min(purchased_at)).alias("tenure_days"),
            F.count_if(~is_before_cutoff).alias("later_orders"),
            *extra_aggs,
        )
        .filter(F.col("orders") > 0)
    )
    features = {
        name: F.expr(sql) for name, sql in (FEATURES | ORDER_RATE_FEATURES).items()
    }
    return customers.withColumns({**features, "churned": F.col("later_orders") == 0})


def _materialize_order_history(orders: DataFrame, *extra_columns: str) -> DataFrame:
    return materialize(
        filter_dated_orders(orders).select(
            CUSTOMER_UNIQUE_ID,
            PURCHASED_AT,
            DELIVERED_AT,
            "is_delivered_late",
            *extra_columns,
        )
    )


def _clipped_order_value(past_orders: DataFrame) -> Column:
    """Clip the order value between 0 and the outlier threshold computed from `past_orders`."""
    log_value = F.log(TOTAL_PAYMENT_VALUE)
    (outlier_threshold,) = past_orders.agg(
        F.exp(F.avg(log_value) + OUTLIER_DEVIATIONS * F.stddev_pop(log_value))
    ).first()
    return F.least(
        F.greatest(F.col(TOTAL_PAYMENT_VALUE).cast("double"), F.lit(0)),
        F.lit(outlier_threshold),
    )
