"""Customer retention, repeat purchase and churn reports.

Each report first aggregates a customer's orders by day or month, which keeps per-customer window partitions small.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.columns import (
    DELIVERED_AT,
    TOTAL_PAYMENT_VALUE,
    CUSTOMER_UNIQUE_ID,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from patronage.functions.numbers import zero_if_null, safe_divide
from patronage.functions.rules import CHURN_RULE, ChurnRule
from patronage.functions.times import month_start, months_apart
from patronage.models.orders import (
    filter_dated_orders,
    purchase_days,
    filter_valid_orders,
    with_review,
)


def cohort_retention(paid_orders: DataFrame) -> DataFrame:
    """Compute retention and revenue by cohort month and months since first purchase."""
    customer_months = (
        filter_valid_orders(filter_dated_orders(paid_orders))
        .groupBy(CUSTOMER_UNIQUE_ID, month_start(PURCHASED_AT).alias("month"))
        .agg(F.sum(TOTAL_PAYMENT_VALUE).alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
        )
    )
    active_months = customer_months.groupBy("cohort_month", "month").agg(
        F.count("*").alias("persons"),
        zero_if_null(F.sum("revenue")).cast("decimal(30,2)").alias("revenue"),
    )

    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    # Fill gaps by expanding each active month to cover the inactive months that follow it.
    gap_end_month = F.coalesce(
        F.add_months(F.lead("month").over(cohort_window), -1), "final_month"
    )
    month_numbers = F.sequence(
        months_apart("month", "cohort_month"),
        months_apart(gap_end_month, "cohort_month"),
    )
    all_months = (
        active_months.withColumn(
            "final_month", F.max("month").over(Window.partitionBy())
        )
        .withColumns(
            {
                "cohort_size": F.first("persons").over(cohort_window),
                "revenue_so_far": F.sum("revenue").over(cohort_window),
                "numbers": month_numbers,
            }
        )
        .select("*", F.posexplode("numbers").alias("idle", "month_number"))
    )
    return all_months.select(
        "cohort_month",
        "month_number",
        "cohort_size",
        _zero_if_gap_filled("persons").alias("active_persons"),
        safe_divide(_zero_if_gap_filled("persons"), "cohort_size").alias("retention"),
        _zero_if_gap_filled("revenue").alias("revenue"),
        safe_divide("revenue_so_far", "cohort_size").alias(
            "cumulative_revenue_per_person"
        ),
    )


def growth_accounting(paid_orders: DataFrame) -> DataFrame:
    """Aggregate monthly buyers and revenue by buyer type: `new`, `retained` from the prior month or `reactivated`.

    `lapsed_persons` counts the buyers with no purchase in the next month; it is null for the latest month.
    """
    customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("purchase_month")
    months_since_previous = months_apart(
        "purchase_month", F.lag("purchase_month").over(customer_window)
    )
    buyer_type = (
        F.when(months_since_previous == 1, "retained")
        .when(months_since_previous > 1, "reactivated")
        .otherwise("new")
    )
    is_active_next_month = months_apart(
        F.lead("purchase_month").over(customer_window), "purchase_month"
    ).eqNullSafe(1)
    has_later_month = F.col("purchase_month") < F.max("purchase_month").over(
        Window.partitionBy()
    )
    return (
        filter_valid_orders(filter_dated_orders(paid_orders))
        .groupBy(CUSTOMER_UNIQUE_ID, month_start(PURCHASED_AT).alias("purchase_month"))
        .agg(F.sum(TOTAL_PAYMENT_VALUE).alias("revenue"))
        .withColumns({"buyer_type": buyer_type, "stays": is_active_next_month})
        .groupBy("purchase_month", "buyer_type")
        .agg(
            F.count("*").alias("persons"),
            zero_if_null(F.sum("revenue")).alias("revenue"),
            F.count_if(~F.col("stays")).alias("lapsed_persons"),
        )
        .withColumn("lapsed_persons", F.when(has_later_month, F.col("lapsed_persons")))
    )


def repeat_purchase_survival(orders: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for the number of days from first to second order.

    Customers with a single order are censored on the day after the latest purchase in the dataset.
    """
    customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("purchase_date")
    days_to_next = F.datediff(
        F.lead("purchase_date").over(customer_window), "purchase_date"
    )
    first_purchase_counts = (
        purchase_days(orders)
        .withColumns(
            {
                "day_number": F.row_number().over(customer_window),
                "days_to_repeat": F.when(F.col("orders") > 1, 0).otherwise(
                    days_to_next
                ),
                "last_date": F.max("purchase_date").over(
                    Window.partitionBy(CUSTOMER_UNIQUE_ID)
                ),
            }
        )
        .filter(F.col("day_number") == 1)
        .groupBy(
            "days_to_repeat",
            F.when(F.isnull("days_to_repeat"), F.col("purchase_date")).alias(
                "only_date"
            ),
        )
        .agg(F.count("*").alias("persons"), F.max("last_date").alias("last_date"))
    )
    days_observed = (
        F.datediff(F.max("last_date").over(Window.partitionBy()), "only_date") + 1
    )
    durations = (
        first_purchase_counts.withColumn(
            "duration_days", F.coalesce("days_to_repeat", days_observed)
        )
        .groupBy("duration_days")
        .agg(
            F.sum("persons").alias("persons"),
            F.sum(
                F.when(F.isnotnull("days_to_repeat"), F.col("persons")).otherwise(0)
            ).alias("repeated"),
        )
        .withColumn(
            "at_risk", F.sum("persons").over(Window.orderBy(F.desc("duration_days")))
        )
    )
    return durations.select(
        "duration_days",
        "at_risk",
        "repeated",
        (F.col("persons") - F.col("repeated")).alias("censored"),
        F.product(1 - safe_divide("repeated", "at_risk"))
        .over(Window.orderBy("duration_days"))
        .alias("survival"),
    )


def rolling_active_customers(
    orders: DataFrame,
    periods: Sequence[int] = (CHURN_RULE.quiet_days, CHURN_RULE.silent_days),
) -> DataFrame:
    """Compute exact daily counts of distinct active customers over each trailing period.

    Each purchase date opens an activity interval that closes when the period ends or the customer buys again.
    The count is a running sum of interval starts minus ends, which avoids exploding orders into one row per day.
    """
    purchase_date = F.col("purchase_date")
    customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(purchase_date)
    customer_days = purchase_days(orders).select(
        purchase_date,
        F.lead(purchase_date).over(customer_window).alias("next_date"),
        F.lag(purchase_date).over(customer_window).isNull().alias("is_new"),
    )

    def build_event(event_date: Column, ended_period: int) -> Column:
        return F.struct(
            event_date.alias("date"), F.lit(ended_period).alias("ended_period")
        )

    end_events = [
        build_event(F.least(purchase_date + period, "next_date"), period)
        for period in periods
    ]
    is_start = F.col("ended_period") == 0
    daily_changes = (
        customer_days.select(
            "is_new", F.inline(F.array(build_event(purchase_date, 0), *end_events))
        )
        .groupBy("date")
        .agg(
            F.count_if(is_start).alias("buyers"),
            F.count_if(is_start & F.col("is_new")).alias("new_buyers"),
            *(
                F.count_if(F.col("ended_period") == period).alias(f"ended_{period}")
                for period in periods
            ),
        )
    )

    date_window = Window.orderBy("date")
    active_counts = {
        f"active_{days}d": F.sum(F.col("buyers") - F.col(f"ended_{days}")).over(
            date_window
        )
        for days in periods
    }
    max_purchase_date = F.max(F.when(F.col("buyers") > 0, F.col("date"))).over(
        Window.partitionBy()
    )
    intervals = daily_changes.withColumns(
        {
            **active_counts,
            "until": F.least(F.lead("date").over(date_window) - 1, max_purchase_date),
        }
    )
    return (
        intervals.filter(F.col("date") <= F.col("until"))
        .select(
            "*",
            F.posexplode(F.sequence("date", "until")).alias("idle", "activity_date"),
        )
        .select(
            "activity_date",
            *(
                _zero_if_gap_filled(name).alias(name)
                for name in ("buyers", "new_buyers")
            ),
            *active_counts,
        )
    )


def churn_tier_history(
    orders: DataFrame, start_date: date, end_date: date, rule: ChurnRule = CHURN_RULE
) -> DataFrame:
    """Count the customers and new entrants in each churn tier at every month start in the date range."""
    customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("month")
    cumulative_orders = F.sum("orders").over(customer_window)
    previous_date = F.lag("last_date").over(customer_window)
    tier_at_month_start = rule.tier(
        F.datediff("month", previous_date), cumulative_orders - F.col("orders")
    )
    # A customer's churn state is valid from one active month to the next. Identical states are
    # aggregated before being exploded into one row per month start.
    state_intervals = (
        filter_dated_orders(orders)
        .groupBy(CUSTOMER_UNIQUE_ID, month_start(PURCHASED_AT).alias("month"))
        .agg(
            F.max(F.to_date(PURCHASED_AT)).alias("last_date"),
            F.count("*").alias("orders"),
        )
        .select(
            "last_date",
            F.least(cumulative_orders, F.lit(2)).alias("orders"),
            F.when(previous_date.isNotNull(), tier_at_month_start).alias("tier_before"),
            F.greatest(F.add_months("month", 1), month_start(F.lit(start_date))).alias(
                "since"
            ),
            F.least(F.lead("month").over(customer_window), F.lit(end_date)).alias(
                "until"
            ),
        )
        .filter(F.col("since") <= F.col("until"))
    )

    def get_tier_as_of(as_of_date: Column) -> Column:
        return rule.tier(F.datediff(as_of_date, "last_date"), F.col("orders"))

    previous_month = F.add_months("as_of_date", -1)
    current_tier = get_tier_as_of(F.col("as_of_date"))
    previous_tier = F.when(
        previous_month > F.col("last_date"), get_tier_as_of(previous_month)
    ).otherwise(F.col("tier_before"))
    return (
        state_intervals.groupBy(*state_intervals.columns)
        .count()
        .withColumn(
            "as_of_date",
            F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))),
        )
        .groupBy("as_of_date", current_tier.alias("churn_risk_tier"))
        .agg(
            F.sum("count").alias("persons"),
            F.sum(
                F.when(current_tier == previous_tier, 0).otherwise(F.col("count"))
            ).alias("entered"),
        )
    )


def late_delivery_impact(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the average review score and later-day repeat rate of first orders, by delivery delay band."""
    days_late = F.datediff(DELIVERED_AT, ESTIMATED_DELIVERY_AT)
    delay_band = (
        F.when(F.isnull("is_delivered_late"), "unknown")
        .when(~F.col("is_delivered_late"), "on_time")
        .when(days_late <= 3, "late_0_3")
        .when(days_late <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )
    first_orders = (
        filter_dated_orders(orders)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.min(
                F.struct(PURCHASED_AT, "order_id", delay_band.alias("delay_band"))
            ).alias("first"),
            (F.datediff(F.max(PURCHASED_AT), F.min(PURCHASED_AT)) > 0).alias(
                "came_back"
            ),
        )
        .select("first.order_id", "first.delay_band", "came_back")
    )
    return (
        with_review(first_orders, reviews)
        .groupBy("delay_band")
        .agg(
            F.count("*").alias("persons"),
            F.count("review_score").alias("reviewed"),
            F.avg("review_score").alias("avg_review_score"),
            F.avg(F.col("came_back").cast("int")).alias("repeat_rate"),
        )
    )


def _zero_if_gap_filled(column: str) -> Column:
    """Return the column's value for original rows and 0 for rows generated by gap filling."""
    return F.when(F.col("idle") == 0, F.col(column)).otherwise(0)
