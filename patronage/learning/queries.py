"""Entry points for the ML jobs, each exposed as a query over the Parquet extract in `data_dir`.

A job trains on data before `cutoff` and is evaluated on data from `cutoff` onward. It saves its model and
metrics to `folder`, which must be new and defaults to a path in the cluster's shared scratch directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronage.learning import complaints, lifetime, outlook
from patronage.learning.clusters import cluster_customers
from patronage.learning.delivery import predict_late_delivery
from patronage.learning.demand import forecast_demand
from patronage.learning.recommendations import recommend_products
from patronage.learning.review_text import predict_bad_reviews
from patronage.models import marts
from patronage.models.marketplace import Marketplace
from patronage.scratch import new_scratch_path

CUTOFF = datetime(2024, 7, 1)


def rfm_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster customers into six segments by recency, frequency and monetary value (RFM)."""
    customers = Marketplace.from_extract(spark, data_dir).stored_people(
        marts.RFM_FEATURES
    )
    return cluster_customers(
        marts.rfm_metrics(customers), folder or new_scratch_path(spark, "clusters")
    )


def churn_propensity_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Predict each customer's probability of not ordering in the next 180 days."""
    orders = Marketplace.from_extract(spark, data_dir).customer_orders
    return outlook.predict_churn(
        orders, cutoff, folder or new_scratch_path(spark, "churn")
    )


def future_spend_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Predict each customer's expected spend in the next 180 days."""
    orders = Marketplace.from_extract(spark, data_dir).paid_orders
    return outlook.predict_spend(
        orders, cutoff, folder or new_scratch_path(spark, "spend")
    )


def probabilistic_ltv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate each buyer's probability of still being active and their expected value over the next three years."""
    orders = Marketplace.from_extract(spark, data_dir).paid_orders
    return lifetime.predict_ltv(orders, folder or new_scratch_path(spark, "lifetime"))


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Predict each new order's probability of late delivery, using features available at purchase time."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    return predict_late_delivery(
        marketplace, cutoff, folder or new_scratch_path(spark, "delivery")
    )


def review_text_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Predict each new review's probability of being bad, using only its comment text."""
    reviews = Marketplace.from_extract(spark, data_dir).source("order_reviews")
    return predict_bad_reviews(
        reviews, cutoff, folder or new_scratch_path(spark, "review-text")
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Recommend ten products per customer that they have not purchased yet."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    return recommend_products(
        marketplace, cutoff, folder or new_scratch_path(spark, "recommendations")
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Return forecast and actual units per category for each week of the next quarter."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    return forecast_demand(
        marketplace, cutoff, folder or new_scratch_path(spark, "demand")
    )


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recurring complaint topics in bad reviews and their frequency in each churn tier."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    reviews = complaints.get_commented_reviews(marketplace.source("order_reviews"))
    return complaints.count_complaints_by_tier(
        reviews, marketplace.customer_orders, marketplace.churn_tiers()
    )
