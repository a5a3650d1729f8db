"""Delivery time and freight cost reports."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.columns import (
    DELIVERED_AT,
    SHIPPED_AT,
    ORDER_STAGES,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    STATE,
    ZIP_PREFIX,
)
from patronage.functions.geo import great_circle_km
from patronage.functions.numbers import safe_divide
from patronage.functions.times import month_start, seconds_between
from patronage.models.items import with_seller_state
from patronage.models.marketplace import Marketplace
from patronage.models.places import with_coordinates

GRAMS_PER_KG = 1000


def delivery_lane_performance(market: Marketplace) -> DataFrame:
    """Compute delivery days and the late delivery rate per lane (seller state to customer state).

    The percentiles are exact. They are computed from a histogram of orders by delivery days, so even the
    largest lane has only a few hundred rows to sort.
    """
    lane_keys = ("seller_state", STATE)
    origins = (
        with_seller_state(market.items, market.sellers)
        .select("order_id", "seller_state")
        .dropna()
        .distinct()
    )
    delivered_orders = market.customer_orders.dropna(
        subset=[STATE, ESTIMATED_DELIVERY_AT]
    ).filter(F.col(DELIVERED_AT) >= F.col(PURCHASED_AT))
    histogram = (
        origins.join(delivered_orders, "order_id")
        .groupBy(*lane_keys, F.datediff(DELIVERED_AT, PURCHASED_AT).alias("days"))
        .agg(
            F.count("*").alias("orders"), F.count_if("is_delivered_late").alias("late")
        )
        .withColumns(
            {
                "within": F.sum("orders").over(
                    Window.partitionBy(*lane_keys).orderBy("days")
                ),
                "total": F.sum("orders").over(Window.partitionBy(*lane_keys)),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("within") * 100 >= F.col("total") * percent, F.col("days"))
        )

    return histogram.groupBy(*lane_keys).agg(
        F.sum("orders").alias("order_count"),
        safe_divide(F.sum("late"), F.sum("orders")).alias("late_rate"),
        safe_divide(F.sum(F.col("days") * F.col("orders")), F.sum("orders")).alias(
            "avg_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def fulfillment_funnel(orders: DataFrame) -> DataFrame:
    """Compute the order count at each stage and the mean hours since the previous stage, by purchase month.

    A stage timestamped before the previous stage counts as reached, but is excluded from the mean.
    """
    agg_exprs = [F.count("*").alias("purchased")]
    for (_, start), (stage, end) in pairwise(ORDER_STAGES.items()):
        hours = F.when(F.col(end) >= F.col(start), seconds_between(start, end) / 3600)
        agg_exprs += [
            F.count(end).alias(stage),
            F.avg(hours).alias(f"hours_to_{stage}"),
        ]
    dated_orders = orders.filter(F.isnotnull(PURCHASED_AT))
    return dated_orders.groupBy(month_start(PURCHASED_AT).alias("purchase_month")).agg(
        *agg_exprs
    )


def late_delivery_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count each seller's late deliveries by cause: a late handover by the seller, or a carrier delay.

    An order counts once per seller, provided its late delivery flag and handover time are non-null. A handover
    is late if it occurs after the earliest shipping deadline of the seller's items in the order.
    """
    deadlines = (
        items.dropna(subset=["seller_id", "order_id", "shipping_limit_date"])
        .groupBy("seller_id", "order_id")
        .agg(F.min("shipping_limit_date").alias("deadline"))
    )
    is_shipped_late = F.col(SHIPPED_AT) > F.col("deadline")
    is_delivered_late = F.col("is_delivered_late")
    return (
        deadlines.join(
            orders.dropna(subset=[SHIPPED_AT, "is_delivered_late"]), "order_id"
        )
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_shipped_late).alias("late_handovers"),
            F.count_if(is_delivered_late & is_shipped_late).alias("late_by_seller"),
            F.count_if(is_delivered_late & ~is_shipped_late).alias("late_by_carrier"),
        )
    )


def freight_by_distance(market: Marketplace, band_km: int = 250) -> DataFrame:
    """Compute freight per item and per kilogram by seller-to-customer distance band (null for unknown distances)."""
    origins = with_coordinates(
        market.sellers, "seller_zip_code_prefix", market.centroids, "origin"
    )
    destinations = with_coordinates(
        market.customers, ZIP_PREFIX, market.centroids, "destination"
    )
    shipments = (
        market.items.filter(F.isnotnull("freight_value"))
        .join(market.orders.join(destinations, "customer_id", "left"), "order_id")
        .join(origins, "seller_id", "left")
        .join(market.products, "product_id", "left")
        .withColumn("km", great_circle_km(F.col("origin"), F.col("destination")))
    )

    def sum_if_has_weight(column: str) -> Column:
        return F.sum(F.when(F.col("product_weight_g") > 0, F.col(column)))

    return shipments.groupBy(
        (F.floor(F.col("km") / band_km) * band_km).cast("int").alias("band_km")
    ).agg(
        F.count("*").alias("item_rows"),
        F.avg("km").alias("avg_km"),
        safe_divide(F.sum("freight_value"), F.count("*")).alias("avg_freight"),
        safe_divide(
            sum_if_has_weight("freight_value"),
            sum_if_has_weight("product_weight_g") / GRAMS_PER_KG,
        ).alias("freight_per_kg"),
    )
