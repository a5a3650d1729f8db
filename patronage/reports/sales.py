"""Category revenue, payment mix and seller performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.functions.numbers import zero_if_null, safe_divide
from patronage.functions.rules import is_valid_order
from patronage.functions.times import month_start
from patronage.models.items import with_category
from patronage.models.marketplace import Marketplace
from patronage.models.orders import filter_valid_orders, with_review


def category_monthly_revenue(marketplace: Marketplace) -> DataFrame:
    """Compute monthly revenue per category, with its share of the monthly total and month-over-month growth."""
    sold_items = with_category(
        marketplace.items.join(_get_purchase_months(marketplace), "order_id"),
        marketplace.products,
        marketplace.translations,
    )
    category = F.coalesce(
        "product_category_name_english", "product_category_name", F.lit("unknown")
    )
    totals = sold_items.groupBy("purchase_month", category.alias("category")).agg(
        F.count("*").alias("item_rows"),
        F.count_distinct("order_id").alias("order_count"),
        zero_if_null(F.sum("item_total")).alias("revenue"),
    )
    category_window = Window.partitionBy("category").orderBy("purchase_month")
    is_consecutive_month = F.lag("purchase_month").over(
        category_window
    ) == F.add_months("purchase_month", -1)
    return totals.withColumns(
        {
            "month_share": safe_divide(
                "revenue", F.sum("revenue").over(Window.partitionBy("purchase_month"))
            ),
            "growth": F.when(
                is_consecutive_month,
                safe_divide("revenue", F.lag("revenue").over(category_window)) - 1,
            ),
        }
    )


def payment_mix(marketplace: Marketplace) -> DataFrame:
    """Summarize monthly usage of each payment method. `mixed_orders` counts orders that also use another method."""
    payments_by_method = (
        marketplace.payments.filter(F.isnotnull("order_id"))
        .groupBy("order_id", "payment_type")
        .agg(
            F.sum("payment_value").alias("amount"),
            F.sum("payment_installments").alias("installments"),
            F.count("payment_installments").alias("plans"),
        )
        .withColumn(
            "methods", F.count("payment_type").over(Window.partitionBy("order_id"))
        )
    )
    amount = zero_if_null(F.sum("amount")).cast("decimal(20,2)")
    return (
        payments_by_method.join(_get_purchase_months(marketplace), "order_id")
        .groupBy("purchase_month", "payment_type")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("methods") > 1).alias("mixed_orders"),
            amount.alias("amount"),
            safe_divide(
                amount, F.sum(amount).over(Window.partitionBy("purchase_month"))
            ).alias("amount_share"),
            safe_divide(F.sum("installments"), F.sum("plans")).alias(
                "avg_installments"
            ),
        )
    )


def seller_scorecard(marketplace: Marketplace) -> DataFrame:
    """Compute sales, buyer, cancellation, late delivery and review metrics for every seller.

    Each order is counted once per seller.
    """
    seller_orders = (
        marketplace.items.dropna(subset=["seller_id", "order_id"])
        .groupBy("seller_id", "order_id")
        .agg(F.count("*").alias("item_rows"), F.sum("price").alias("revenue"))
    )
    orders = with_review(
        marketplace.orders.join(marketplace.customers, "customer_id", "left"),
        marketplace.reviews,
    )
    volume_metrics = {
        "item_rows": F.sum("item_rows"),
        "revenue": F.sum("revenue").cast("decimal(20,2)"),
        "order_count": F.count("*"),
        "canceled_orders": F.count_if(~is_valid_order()),
        "buyers": F.count_distinct(CUSTOMER_UNIQUE_ID),
    }
    average_metrics = {
        "late_rate": F.avg(F.col("is_delivered_late").cast("int")),
        "avg_review_score": F.avg("review_score"),
    }
    agg_exprs = [
        metric.alias(name)
        for name, metric in (volume_metrics | average_metrics).items()
    ]
    seller_metrics = (
        seller_orders.join(orders, "order_id").groupBy("seller_id").agg(*agg_exprs)
    )
    return marketplace.sellers.join(seller_metrics, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        *(zero_if_null(name).alias(name) for name in volume_metrics),
        *average_metrics
    )


def _get_purchase_months(marketplace: Marketplace) -> DataFrame:
    valid_orders = filter_valid_orders(marketplace.orders).filter(
        F.isnotnull(PURCHASED_AT)
    )
    return valid_orders.select(
        "order_id", month_start(PURCHASED_AT).alias("purchase_month")
    )
