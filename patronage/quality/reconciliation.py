"""Reconcile each order's item total with its payment total."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.columns import TOTAL_PAYMENT_VALUE, PURCHASED_AT
from patronage.functions.numbers import zero_if_null
from patronage.functions.rules import PAYMENT_TOLERANCE
from patronage.functions.times import month_start
from patronage.models.items import compute_item_totals


def order_balances(items: DataFrame, payments_summary: DataFrame) -> DataFrame:
    """Return `items_total` and `total_payment_value` for orders that have both."""
    return (
        compute_item_totals(items)
        .join(payments_summary.select("order_id", TOTAL_PAYMENT_VALUE), "order_id")
        .dropna()
    )


def overpayment_amount() -> Column:
    """Return an order's payment total minus its item total, which is negative if underpaid."""
    return F.col(TOTAL_PAYMENT_VALUE) - F.col("items_total")


def balance_status(tolerance: Decimal = PAYMENT_TOLERANCE) -> Column:
    """Return an order's reconciliation status, including when its item or payment total is still missing."""
    return (
        F.when(F.isnull("items_total"), "no_items")
        .when(F.isnull(TOTAL_PAYMENT_VALUE), "unpaid")
        .when(F.abs(overpayment_amount()) > tolerance, "mismatched")
        .otherwise("matched")
    )


def compute_reconciliation_drift(
    balances: DataFrame,
    orders: DataFrame,
    tolerance: Decimal = PAYMENT_TOLERANCE,
    drift_factor: int = 2,
) -> DataFrame:
    """Compute the monthly mismatch rate, flagging months above `drift_factor` times the overall rate."""
    is_mismatched = F.abs(overpayment_amount()) > tolerance
    monthly_stats = (
        balances.join(orders.filter(F.isnotnull(PURCHASED_AT)), "order_id")
        .groupBy(month_start(PURCHASED_AT).alias("purchase_month"))
        .agg(
            F.count("*").alias("compared_orders"),
            F.count_if(is_mismatched).alias("mismatched_orders"),
            (F.count_if(is_mismatched) / F.count("*")).alias("mismatch_rate"),
            zero_if_null(F.sum(F.when(is_mismatched, overpayment_amount()))).alias(
                "net_overpaid"
            ),
        )
    )
    global_window = Window.partitionBy()
    compared_count, mismatch_count = (
        F.col(name).cast("decimal(18,0)")
        for name in ("compared_orders", "mismatched_orders")
    )
    # Cross-multiply the counts so rounding error cannot flag a month that is exactly at the threshold.
    threshold = (
        drift_factor * F.sum(mismatch_count).over(global_window) * compared_count
    )
    return monthly_stats.withColumn(
        "is_drifting",
        mismatch_count * F.sum(compared_count).over(global_window) > threshold,
    )
