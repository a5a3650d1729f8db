"""Late-delivery prediction at purchase time."""

from datetime import datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    STATE,
    ZIP_PREFIX,
)
from patronage.functions.geo import great_circle_km
from patronage.functions.numbers import zero_if_null
from patronage.functions.times import timestamp_ntz_literal
from patronage.learning.fitting import (
    classifier_quality,
    fit_regression,
    save_model_and_metrics,
)
from patronage.models.marketplace import Marketplace
from patronage.models.places import with_coordinates
from patronage.operators.joins import null_safe_join, left_join_skewed_right
from patronage.scratch import materialize

# Each of these columns is target-encoded with the late rate of earlier orders that have the same value.
TARGET_ENCODING_KEYS = ("seller_id", STATE, "month_of_year")
# Pseudo-count of orders that shrinks the late rate of small groups towards the overall rate.
SMOOTHING_ORDERS = 20


def predict_late_delivery(
    market: Marketplace, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Predict late-delivery probability for orders placed from the cutoff on, training on those delivered before it."""
    shipments = materialize(_build_shipments(market, cutoff))
    overall_rate = shipments.agg(
        (zero_if_null(F.sum("lesson")) + 1) / (F.count("lesson") + 2)
    ).first()[0]
    encoded = shipments
    for key in TARGET_ENCODING_KEYS:
        key_stats = shipments.groupBy(key).agg(
            F.sum("lesson").alias("late"), F.count("lesson").alias("seen")
        )
        encoded = (
            null_safe_join(encoded, key_stats, [key])
            .withColumn(f"{key}_risk", _risk(overall_rate))
            .drop("late", "seen")
        )

    # Aggregate to order level with max, since the slowest shipment determines whether an order is late.
    features = {
        "log_promised_days": F.log1p(F.greatest(F.max("promised_days"), F.lit(0))),
        "thousand_km": zero_if_null(F.max("km")) / 1000,
        "log_km": F.log1p(zero_if_null(F.max("km")) / 100),
        "lacks_distance": F.max("km").isNull().cast("int"),
        "log_parcels": F.log(F.count("*")),
        **{f"{key}_risk": F.max(f"{key}_risk") for key in TARGET_ENCODING_KEYS},
    }
    by_order = encoded.groupBy("order_id", "is_delivered_late", "lesson")
    orders = materialize(
        by_order.agg(*(expr.alias(name) for name, expr in features.items()))
    )
    label = F.col("lesson")
    model = PipelineModel(
        fit_regression(
            orders.filter(label.isNotNull()), features, label, "late_probability"
        )
    )

    scored = model.transform(orders.filter(label.isNull())).select(
        "order_id", "is_delivered_late", "late_probability"
    )
    compute_metrics = partial(
        classifier_quality, scored, "is_delivered_late", "late_probability"
    )
    save_model_and_metrics(scored.sparkSession, model, output_dir, compute_metrics)
    return scored


def _build_shipments(market: Marketplace, cutoff: datetime) -> DataFrame:
    """Return one row per order and seller. `lesson` is the training label, and is null for orders to be scored."""
    is_scoring = F.col(PURCHASED_AT) >= timestamp_ntz_literal(cutoff)
    is_training = ~is_scoring & (F.col(DELIVERED_AT) < timestamp_ntz_literal(cutoff))
    seller_locations = with_coordinates(
        market.sellers, "seller_zip_code_prefix", market.centroids, "origin"
    )
    orders = materialize(
        market.orders.filter(
            F.isnotnull(ESTIMATED_DELIVERY_AT) & (is_scoring | is_training)
        )
        .join(
            with_coordinates(
                market.customers, ZIP_PREFIX, market.centroids, "destination"
            ),
            "customer_id",
            "left",
        )
        .select(
            "order_id",
            STATE,
            "destination",
            "is_delivered_late",
            F.when(is_training, F.col("is_delivered_late").cast("int")).alias("lesson"),
            F.month(PURCHASED_AT).alias("month_of_year"),
            F.datediff(ESTIMATED_DELIVERY_AT, PURCHASED_AT).alias("promised_days"),
        )
    )
    order_sellers = (
        market.items.select("order_id", "seller_id")
        .dropna()
        .distinct()
        .join(seller_locations, "seller_id", "left")
    )
    shipments = left_join_skewed_right(orders, order_sellers, ["order_id"])
    distance_km = great_circle_km(F.col("origin"), F.col("destination"))
    return shipments.withColumn("km", distance_km).drop("origin", "destination")


def _risk(overall_rate: float) -> Column:
    """Return the leave-one-out target encoding: the log ratio of a group's smoothed late rate to the overall rate."""
    late_count = zero_if_null("late") - zero_if_null("lesson")
    labelled_count = F.col("seen") - F.isnotnull("lesson").cast("int")
    return F.log(
        (late_count / overall_rate + SMOOTHING_ORDERS)
        / (labelled_count + SMOOTHING_ORDERS)
    )
