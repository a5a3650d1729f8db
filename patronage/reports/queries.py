"""Report entry points. Each function queries the Parquet extract in `data_dir`."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from patronage.models.marketplace import Marketplace
from patronage.models.marts import LTV_FEATURES
from patronage.models.places import standardize_city_names
from patronage.reports import backtests, logistics, retention, sales, segments
from patronage.scratch import new_scratch_path
from patronage.session import run_concurrently
from patronage.sources.extract import export


def segment_value_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts and lifetime value by segment, churn tier and state, with all subtotals."""
    return segments.segment_value_cube(
        Marketplace.from_extract(spark, data_dir).profiles()
    )


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Count customer transitions between RFM segments since the given date."""
    market = Marketplace.from_extract(spark, data_dir)
    previous_rfm, current_rfm = run_concurrently(
        spark, Marketplace.rfm, (market.purchased_before(since), market)
    )
    return segments.segment_migration(previous_rfm, current_rfm)


def winback_targets(
    spark: SparkSession, data_dir: str, export_folder: str | None = None
) -> DataFrame:
    """Export the 100 highest-value customers at risk of churn in each state."""
    targets = segments.winback_targets(
        Marketplace.from_extract(spark, data_dir).profiles()
    )
    return export(targets, export_folder or new_scratch_path(spark, "winback"))


def campaign_holdout_sample(
    spark: SparkSession, data_dir: str, campaign: str = "retention"
) -> DataFrame:
    """Return each customer's churn tier, flagging a deterministic 10% sample as the campaign's control group."""
    return segments.with_holdout(
        Marketplace.from_extract(spark, data_dir).churn_tiers(), campaign
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank paying customers by spend and assign ABC classes by cumulative revenue share."""
    return segments.revenue_concentration(
        Marketplace.from_extract(spark, data_dir).people(["lifetime_spend"])
    )


def top_products_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by revenue in each RFM segment."""
    market = Marketplace.from_extract(spark, data_dir)
    return segments.top_products_by_segment(
        market.items, market.customer_orders, market.rfm()
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue for each monthly acquisition cohort."""
    return retention.cohort_retention(
        Marketplace.from_extract(spark, data_dir).paid_orders
    )


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained and reactivated customers per month, with their revenue and how many then lapsed."""
    return retention.growth_accounting(
        Marketplace.from_extract(spark, data_dir).paid_orders
    )


def repeat_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve for time to second purchase, treating one-time customers as right-censored."""
    return retention.repeat_purchase_survival(
        Marketplace.from_extract(spark, data_dir).customer_orders
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchasing customers per day and over rolling 90-day and 180-day windows."""
    return retention.rolling_active_customers(
        Marketplace.from_extract(spark, data_dir).customer_orders
    )


def churn_tier_history(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 2, 1),
    last: date = date(2025, 1, 1),
) -> DataFrame:
    """Count customers in each churn tier at the start of every month from `first` to `last`."""
    return retention.churn_tier_history(
        Marketplace.from_extract(spark, data_dir).customer_orders, first, last
    )


def late_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review scores and repeat purchase rates by the delivery delay of each customer's first order."""
    market = Marketplace.from_extract(spark, data_dir)
    return retention.late_delivery_impact(market.customer_orders, market.reviews)


def churn_rule_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Count customers who reordered, by their churn tier as of `cutoff`."""
    return backtests.backtest_churn_rule(
        Marketplace.from_extract(spark, data_dir).paid_orders, cutoff
    )


def ltv_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Compare lifetime-value estimates as of `cutoff` with actual customer spend to date."""
    market = Marketplace.from_extract(spark, data_dir)
    cutoff_features = market.purchased_before(cutoff).stored_people(LTV_FEATURES)
    return backtests.backtest_ltv(cutoff_features, market.people(["lifetime_spend"]))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with customer features computed from history strictly before the purchase."""
    return backtests.build_point_in_time_features(
        Marketplace.from_extract(spark, data_dir).paid_orders
    )


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, revenue share and month-over-month growth per product category."""
    return sales.category_monthly_revenue(Marketplace.from_extract(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mix of payment methods, installments and split payments."""
    return sales.payment_mix(Marketplace.from_extract(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, customers, cancellations, late deliveries and reviews for every seller."""
    return sales.seller_scorecard(Marketplace.from_extract(spark, data_dir))


def delivery_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery days and the late delivery rate per lane (seller state to customer state)."""
    return logistics.delivery_lane_performance(
        Marketplace.from_extract(spark, data_dir)
    )


def order_fulfillment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved, shipped and delivered orders by purchase month, with the mean duration of each stage."""
    return logistics.fulfillment_funnel(
        Marketplace.from_extract(spark, data_dir).orders
    )


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each seller's late deliveries by cause: a late handover by the seller, or a carrier delay."""
    market = Marketplace.from_extract(spark, data_dir)
    return logistics.late_delivery_causes(market.orders, market.items)


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute freight per item and per kilogram by shipping distance."""
    return logistics.freight_by_distance(Marketplace.from_extract(spark, data_dir))


def city_name_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one canonical city name per zip prefix from its free-text spellings."""
    return standardize_city_names(
        Marketplace.from_extract(spark, data_dir).source("geolocation")
    )
