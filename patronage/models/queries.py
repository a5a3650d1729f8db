"""Entry points that run each model as a query over the Parquet extract in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import TOTAL_PAYMENT_VALUE, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.models import features, items, marts, orders, staging
from patronage.models.marketplace import Marketplace
from patronage.operators.quantiles import Measure, with_quantile_scores
from patronage.plans.build import rebuild_mart
from patronage.scratch import materialize_as_parquet
from patronage.sources.namespace import Namespace


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per checkout, with the unique customer ID and address."""
    return Marketplace.from_extract(spark, data_dir).customers


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its five timestamps and a late delivery flag."""
    return Marketplace.from_extract(spark, data_dir).orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit sold, with the total of price and freight."""
    return Marketplace.from_extract(spark, data_dir).items


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment, including split payments."""
    return Marketplace.from_extract(spark, data_dir).payments


def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review for each order, if its score is valid."""
    return Marketplace.from_extract(spark, data_dir).reviews


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its category, weight and dimensions."""
    return Marketplace.from_extract(spark, data_dir).products


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller with its address."""
    return Marketplace.from_extract(spark, data_dir).sellers


def stg_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English name and product count for each category in the lookup table."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    product_counts_df = marketplace.products.groupBy("product_category_name").agg(
        F.count("*").alias("product_count")
    )
    return marketplace.translations.join(
        product_counts_df, "product_category_name", "left"
    ).fillna(0, "product_count")


def geo_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid, city and state for each zip prefix."""
    return Marketplace.from_extract(spark, data_dir).centroids


def latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw review for each order, regardless of its score."""
    return staging.get_latest_reviews(
        Marketplace.from_extract(spark, data_dir).source("order_reviews")
    )


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer and checkout address."""
    return Marketplace.from_extract(spark, data_dir).customer_orders


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer orders with a non-null, non-void status."""
    return orders.filter_valid_orders(customer_orders(spark, data_dir))


def order_payments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment total, distinct payment type count and maximum installments per order."""
    return Marketplace.from_extract(spark, data_dir).payments_summary


def orders_with_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer order with its payment total, if any."""
    return Marketplace.from_extract(spark, data_dir).paid_orders


def orders_with_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer order with its review score, if any."""
    return Marketplace.from_extract(spark, data_dir).reviewed_orders


def valid_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid order with its customer, payment total and review score."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    facts_df = orders.with_review(
        orders.filter_valid_orders(marketplace.paid_orders), marketplace.reviews
    )
    return facts_df.select(
        "order_id",
        CUSTOMER_UNIQUE_ID,
        "order_status",
        PURCHASED_AT,
        TOTAL_PAYMENT_VALUE,
        "review_score",
    )


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days between each order and the same customer's previous order."""
    return orders.compute_order_gaps(customer_orders(spark, data_dir))


def customer_location_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address from each customer's latest order."""
    return Marketplace.from_extract(spark, data_dir).current_locations


def order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with its key, total, categories, seller state and purchase timestamp."""
    return Marketplace.from_extract(spark, data_dir).enriched_items


def keyed_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged item with the surrogate key of its order line."""
    return items.with_item_key(stg_order_items(spark, data_dir))


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of item prices and freight per order."""
    return items.compute_item_totals(stg_order_items(spark, data_dir))


def order_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quintile scores for each order's payment total, in both ascending and descending order."""
    totals_df = (
        order_payments_summary(spark, data_dir)
        .select("order_id", TOTAL_PAYMENT_VALUE)
        .filter(F.isnotnull("order_id"))
    )
    measures = {
        "higher_is_better_score": Measure(TOTAL_PAYMENT_VALUE),
        "lower_is_better_score": Measure(TOTAL_PAYMENT_VALUE, higher_is_better=False),
    }
    return with_quantile_scores(materialize_as_parquet(totals_df), measures, "order_id")


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and last order timestamps and order count."""
    return Marketplace.from_extract(spark, data_dir).people(features.ORDER_FEATURES)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total spend on orders of any status, or null if they have no payments."""
    return Marketplace.from_extract(spark, data_dir).people(["lifetime_spend"])


def avg_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average days between orders for each repeat buyer."""
    gaps_df = Marketplace.from_extract(spark, data_dir).people(
        ["avg_days_between_orders"]
    )
    return gaps_df.filter(F.isnotnull("avg_days_between_orders"))


def avg_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average review score, or null if they have no reviewed orders."""
    return Marketplace.from_extract(spark, data_dir).people(["avg_review_score"])


def late_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each customer's orders delivered late. Undelivered orders count as not late."""
    return Marketplace.from_extract(spark, data_dir).people(
        ["pct_orders_delivered_late"]
    )


def last_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each customer's latest order."""
    return Marketplace.from_extract(spark, data_dir).people(["last_order_status"])


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference timestamp for recency: one day after the latest purchase."""
    return features.snapshot_date(customer_orders(spark, data_dir))


def repeat_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average days from first to last order among repeat buyers."""
    return features.compute_repeat_buyer_lifespan(customer_order_stats(spark, data_dir))


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from each customer's latest order to the snapshot date."""
    features_df = Marketplace.from_extract(spark, data_dir).stored_people(
        ["last_order_date"]
    )
    return features_df.withColumn("recency_days", features.recency_days(features_df))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last order date, frequency and monetary value for each customer with a valid order."""
    features_df = Marketplace.from_extract(spark, data_dir).people(marts.RFM_FEATURES)
    return marts.rfm_metrics(features_df).drop("recency_days")


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven churn features per customer."""
    return marts.build_churn_features(
        Marketplace.from_extract(spark, data_dir).stored_people(marts.CHURN_FEATURES)
    )


def dim_customers(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Write, validate and return the customer dimension."""
    return _build_mart_from_extract(spark, data_dir, "dim_customers", target)


def customer_rfm(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Write, validate and return each buyer's recency, frequency and monetary scores and segment."""
    return _build_mart_from_extract(spark, data_dir, "customer_rfm", target)


def customer_churn_risk(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Write, validate and return each customer's churn features and risk tier."""
    return _build_mart_from_extract(spark, data_dir, "customer_churn_risk", target)


def customer_ltv(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Write, validate and return each customer's historical and estimated lifetime value."""
    return _build_mart_from_extract(spark, data_dir, "customer_ltv", target)


def customer_360(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Write and return one wide profile per customer, combining columns from all four marts."""
    features_df = Marketplace.from_extract(spark, data_dir).stored_people(
        [*marts.PROFILE_FEATURES, "avg_review_score"]
    )
    target = target or Namespace.scratch(spark, "marts")
    return target.table("customer_360").overwrite(marts.customer_360(features_df))


def _build_mart_from_extract(
    spark: SparkSession, data_dir: str, mart_name: str, target: Namespace | None
) -> DataFrame:
    return rebuild_mart(
        Marketplace.from_extract(spark, data_dir),
        mart_name,
        target or Namespace.scratch(spark, "marts"),
    )
