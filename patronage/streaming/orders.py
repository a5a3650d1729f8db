"""Streaming jobs for orders.

Each job joins its micro-batches to static tables as large as the orders table itself. Joining inside `store`,
with state persisted in tables, allows bucket pruning and lets adaptive query execution (AQE) choose the join
strategy. A stateful streaming query supports neither.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.columns import (
    ADDRESS_COLUMNS,
    CITY,
    TOTAL_PAYMENT_VALUE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    STATE,
)
from patronage.functions.numbers import zero_if_null
from patronage.functions.rules import CHURN_RULE, ChurnRule
from patronage.functions.times import month_label_sql
from patronage.models import staging
from patronage.models.marketplace import Marketplace
from patronage.models.orders import (
    customer_orders,
    filter_dated_orders,
    purchase_days,
    filter_valid_orders,
    with_payment,
)
from patronage.operators.latest import get_latest_per_key
from patronage.operators.running import with_running_aggregates
from patronage.operators.skew import find_hot_keys
from patronage.scratch import materialize
from patronage.sources.namespace import Namespace
from patronage.sources.tables import BucketedTable, PartitionedTable, Partitioning
from patronage.streaming.job import StreamJob, append_and_read_affected
from patronage.streaming.lookup import BucketedLookup

BY_PURCHASE_MONTH = Partitioning("purchase_month", month_label_sql("purchase_date"))
BY_ALERT_MONTH = Partitioning("alert_month", month_label_sql("alert_date"))


class OrderJob(StreamJob):
    """Base class for jobs that enrich orders from a customer lookup and, if needed, a payment lookup."""

    def __init__(self, namespace: Namespace, marketplace: Marketplace):
        super().__init__(namespace)
        self.checkouts = BucketedLookup(
            marketplace.customers, "customer_id", f"{self.folder}/checkouts"
        )
        self.payments = BucketedLookup(
            marketplace.payments_summary.select("order_id", TOTAL_PAYMENT_VALUE),
            "order_id",
            f"{self.folder}/payments",
        )

    def customer_orders(self, batch_df: DataFrame) -> DataFrame:
        """Enrich the micro-batch's orders with the unique customer ID and address."""
        return customer_orders(
            staging.orders(batch_df), self.checkouts.matching(batch_df)
        )


class RfmMetrics(OrderJob):
    """Maintains each identified customer's last valid purchase, frequency and monetary value in `rfm_metrics`."""

    name = "rfm_metrics"

    def __init__(
        self, namespace: Namespace, marketplace: Marketplace, buckets: int | None = None
    ):
        super().__init__(namespace, marketplace)
        self.metrics = namespace.bucketed_table(self.name, CUSTOMER_UNIQUE_ID, buckets)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            with_payment(
                filter_valid_orders(self.customer_orders(batch_df)),
                self.payments.matching(batch_df),
            )
            .filter(F.isnotnull(CUSTOMER_UNIQUE_ID))
            .withColumns(
                {
                    "last_order_date": F.col(PURCHASED_AT),
                    "frequency": F.lit(1),
                    "monetary": F.col(TOTAL_PAYMENT_VALUE),
                }
            )
        )
        aggregates = {
            "last_order_date": F.max("last_order_date"),
            "frequency": F.sum("frequency"),
            "monetary": F.sum("monetary").cast("decimal(30,2)"),
        }
        _update_running_totals(
            self.metrics, increments, [CUSTOMER_UNIQUE_ID], aggregates, batch_id
        )


class DailyOrders(OrderJob):
    """Maintains order counts and revenue by purchase date and state in `daily_orders`.

    Orders arriving more than `max_delay` after purchase count only toward `too_late_orders`. They are quarantined in
    `orders_set_apart`, as are orders with no purchase timestamp. Lateness is evaluated per row, not by a watermark.
    """

    name = "daily_orders"

    def __init__(
        self,
        namespace: Namespace,
        marketplace: Marketplace,
        max_delay: timedelta = timedelta(days=7),
    ):
        super().__init__(namespace, marketplace)
        self.max_delay = max_delay
        self.totals = namespace.partitioned_table(self.name, BY_PURCHASE_MONTH)
        self.set_apart = namespace.batch_table("orders_set_apart")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_too_late = F.col("arrived_at") > F.col(PURCHASED_AT) + F.lit(self.max_delay)
        quarantine_reason = F.when(F.isnull(PURCHASED_AT), "no_purchase_time").when(
            is_too_late, "too_late"
        )
        classified_orders = batch_df.withColumn("reason", quarantine_reason)
        self.set_apart.append(classified_orders.filter(F.isnotnull("reason")), batch_id)

        customers = self.checkouts.matching(batch_df)
        payments = self.payments.matching(batch_df)
        enriched_orders = classified_orders.filter(F.isnotnull(PURCHASED_AT)).join(
            customers, "customer_id", "left"
        )
        is_on_time = F.isnull("reason")
        increments = with_payment(enriched_orders, payments).select(
            F.to_date(PURCHASED_AT).alias("purchase_date"),
            STATE,
            is_on_time.cast("int").alias("order_count"),
            F.when(is_on_time, F.col(TOTAL_PAYMENT_VALUE)).alias("revenue"),
            (~is_on_time).cast("int").alias("too_late_orders"),
        )
        aggregates = {
            "order_count": F.sum("order_count"),
            "revenue": zero_if_null(F.sum("revenue")).cast("decimal(30,2)"),
            "too_late_orders": F.sum("too_late_orders"),
        }
        _update_running_totals(
            self.totals, increments, ["purchase_date", STATE], aggregates, batch_id
        )


class LocationHistory(OrderJob):
    """Maintains an SCD Type 2 history of customer city and state, dated by purchase time, in `location_history`.

    A late-arriving order can split an existing version, so every order's address is retained in `addresses` and
    the history is recomputed for each customer in the micro-batch.
    """

    name = "location_history"

    def __init__(
        self, namespace: Namespace, marketplace: Marketplace, buckets: int | None = None
    ):
        super().__init__(namespace, marketplace)
        self.addresses = BucketedTable(
            self.spark, f"{self.folder}/addresses", CUSTOMER_UNIQUE_ID, buckets=buckets
        )
        self.history = namespace.bucketed_table(self.name, CUSTOMER_UNIQUE_ID, buckets)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = filter_dated_orders(self.customer_orders(batch_df))
        addresses = orders.select(
            CUSTOMER_UNIQUE_ID, PURCHASED_AT, "order_id", *ADDRESS_COLUMNS
        )
        affected_customers, order_history = append_and_read_affected(
            self.addresses, addresses, batch_id, CUSTOMER_UNIQUE_ID
        )
        self.history.replace_keys(
            affected_customers, build_location_versions(order_history)
        )


def build_location_versions(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 version for each customer's first order and each later change of city or state.

    A customer's orders with the same purchase timestamp are deduplicated, keeping the highest order ID.
    """
    location = F.struct(CITY, STATE)
    hot_keys = find_hot_keys(orders, [CUSTOMER_UNIQUE_ID])
    deduplicated = get_latest_per_key(
        orders, [CUSTOMER_UNIQUE_ID, PURCHASED_AT], ["order_id"]
    )
    with_previous = with_running_aggregates(
        deduplicated,
        [CUSTOMER_UNIQUE_ID],
        [PURCHASED_AT],
        lasts={"previous_place": location},
        hot=hot_keys,
    )
    location_changes = with_previous.filter(
        ~location.eqNullSafe(F.col("previous_place"))
    )
    versions = location_changes.select(
        CUSTOMER_UNIQUE_ID, *ADDRESS_COLUMNS, F.col(PURCHASED_AT).alias("valid_from")
    )
    return with_running_aggregates(
        versions,
        [CUSTOMER_UNIQUE_ID],
        [F.desc("valid_from")],
        lasts={"valid_to": F.col("valid_from")},
        hot=hot_keys,
    )


class ChurnAlerts(OrderJob):
    """Records in `churn_alerts` each date on which inactivity moved a customer into a higher churn risk tier.

    Each micro-batch recomputes all past and future alerts for its customers in `schedule`. Alerts use event time
    and are published up to and including the day after the latest purchase seen.
    """

    name = "churn_alerts"

    def __init__(
        self,
        namespace: Namespace,
        marketplace: Marketplace,
        rule: ChurnRule = CHURN_RULE,
        buckets: int | None = None,
    ):
        super().__init__(namespace, marketplace)
        self.rule = rule
        self.days = BucketedTable(
            self.spark,
            f"{self.folder}/purchase_days",
            CUSTOMER_UNIQUE_ID,
            buckets=buckets,
        )
        self.schedule = PartitionedTable(
            self.spark, f"{self.folder}/schedule", BY_ALERT_MONTH
        )
        self.alerts = namespace.partitioned_table(self.name, BY_ALERT_MONTH)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_purchases = purchase_days(self.customer_orders(batch_df))
        affected_customers, purchase_history = append_and_read_affected(
            self.days, daily_purchases, batch_id, CUSTOMER_UNIQUE_ID
        )
        candidate_alerts = purchase_history.withColumn(
            "silence", _explode_inactivity_thresholds(self.rule)
        )
        affected_months = self.schedule.labels_of(
            candidate_alerts.selectExpr("purchase_date + silence AS alert_date")
        )
        self.schedule.replace_keys(
            affected_customers,
            churn_alerts(purchase_history, self.rule),
            affected_months,
        )

        # The latest purchase has the last scheduled alert, so only the last partition is needed to find the cutoff.
        months = self.schedule.labels()
        last_published_month = max(self.alerts.labels(), default="")
        cutoff_date = (
            self.schedule.read_partitions(months[-1:])
            .agg(F.max("last_purchase_date") + 1)
            .scalar()
        )
        refresh_months = affected_months | {
            month for month in months if month >= last_published_month
        }
        self.alerts.replace_partitions(
            self.schedule.read_partitions(refresh_months).filter(
                F.col("alert_date") <= cutoff_date
            ),
            refresh_months,
        )


def churn_alerts(daily_purchases: DataFrame, rule: ChurnRule = CHURN_RULE) -> DataFrame:
    """Return past and future churn tier changes, except where the customer purchased again before the alert date."""
    purchase_date = F.col("purchase_date")
    cumulative_orders = F.col("orders_so_far")
    inactive_days = F.col("silence")
    window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(purchase_date)
    tier = rule.tier(inactive_days, cumulative_orders)
    alert_date = purchase_date + inactive_days
    return (
        daily_purchases.groupBy(CUSTOMER_UNIQUE_ID, purchase_date)
        .agg(
            F.sum(F.sum("orders")).over(window).alias("orders_so_far"),
            F.lead(purchase_date).over(window).alias("next_date"),
        )
        .withColumn("silence", _explode_inactivity_thresholds(rule))
        .filter(tier != rule.tier(inactive_days - 1, cumulative_orders))
        .filter(F.isnull("next_date") | (F.col("next_date") >= alert_date))
        .select(
            CUSTOMER_UNIQUE_ID,
            alert_date.alias("alert_date"),
            tier.alias("churn_risk_tier"),
            purchase_date.alias("last_purchase_date"),
        )
    )


def _explode_inactivity_thresholds(rule: ChurnRule) -> Column:
    return F.explode(F.lit(sorted({rule.quiet_days + 1, rule.silent_days + 1})))


def _update_running_totals(
    table: PartitionedTable,
    increments: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, Column],
    batch_id: int,
) -> None:
    """Update the running totals in the affected partitions. The table records `batch_id`, so replays are idempotent."""
    if table.has_batch(batch_id):
        table.publish()
        return

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )

    totals = materialize(aggregate_by_key(increments))
    affected_partitions = table.labels_of(totals)
    if table.exists():
        totals = aggregate_by_key(
            table.read_partitions(affected_partitions).unionByName(totals)
        )
    table.replace_partitions(totals, affected_partitions, batch_id)
