"""Entry point for most jobs: binds the models to a set of source tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import ORDER_LINE_KEY, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.functions.times import timestamp_ntz_literal
from patronage.models import features, items, marts, orders, staging
from patronage.operators.merge import apply_edits, get_latest_edits, update_matching
from patronage.operators.sieve import matching
from patronage.scratch import materialize_as_parquet
from patronage.sources.extract import read_extract


@dataclass(frozen=True)
class Marketplace:
    """Models built on `source`, which returns the raw DataFrame for a logical table name such as `orders`.

    Properties are lazy. Methods that return a mart materialize its features first.
    `stored` maps model names to loaders for materialized results that jobs share instead of recomputing.
    """

    source: Callable[[str], DataFrame]
    stored: Mapping[str, Callable[[], DataFrame]] = field(
        default_factory=dict, hash=False
    )

    @classmethod
    def from_extract(cls, spark: SparkSession, data_dir: str) -> "Marketplace":
        """Create from a directory of Parquet tables. For bronze tables, use `Marketplace(namespace.source)`."""
        return cls(cache(partial(read_extract, spark, data_dir)))

    def replacing(self, **overrides: DataFrame) -> "Marketplace":
        """Return a new marketplace with the given sources overridden."""
        return Marketplace(
            lambda name: overrides[name] if name in overrides else self.source(name)
        )

    def arrived_before(self, cutoff: datetime | None) -> "Marketplace":
        """Keep only orders that arrived in the warehouse before `cutoff`; `None` keeps all orders."""
        return self.replacing(
            orders=filter_by_arrival_time(self.source("orders"), None, cutoff)
        )

    def purchased_before(self, cutoff: datetime) -> "Marketplace":
        """Keep only orders placed before `cutoff`."""
        return self.replacing(
            orders=self.source("orders").filter(
                F.col(PURCHASED_AT) < timestamp_ntz_literal(cutoff)
            )
        )

    def with_payments_narrowed(self) -> "Marketplace":
        """Filter payments to the current orders, so that a small batch avoids aggregating all payments."""
        return self.replacing(
            order_payments=matching(self.payments, self.orders, ["order_id"])
        )

    def with_customer_edits(self) -> "Marketplace":
        """Update each customer record with its latest edit. Edits for an unknown `customer_id` are ignored."""
        latest_edits = staging.customers(
            get_latest_edits(self.source("customer_edits"), ["customer_id"])
        )
        return self.replacing(
            customers=update_matching(self.customers, latest_edits, ["customer_id"])
        )

    def with_item_edits(self, arrived_before: datetime | None = None) -> "Marketplace":
        """Upsert the latest edit for each order line."""
        edits = filter_by_arrival_time(
            self.source("order_item_edits"), None, arrived_before
        )
        return self.replacing(
            order_items=apply_edits(
                self.items.drop("item_total"), edits, ORDER_LINE_KEY
            )
        )

    @cached_property
    def customers(self) -> DataFrame:
        """The staged customer records, one per checkout."""
        return staging.customers(self.source("customers"))

    @cached_property
    def orders(self) -> DataFrame:
        """The staged orders."""
        return staging.orders(self.source("orders"))

    @cached_property
    def items(self) -> DataFrame:
        """The staged order items."""
        return staging.order_items(self.source("order_items"))

    @cached_property
    def payments(self) -> DataFrame:
        """The staged payments."""
        return staging.order_payments(self.source("order_payments"))

    @cached_property
    def reviews(self) -> DataFrame:
        """The staged reviews, deduplicated to at most one valid review per order."""
        if "stg_order_reviews" in self.stored:
            return self.stored["stg_order_reviews"]()
        return staging.order_reviews(self.source("order_reviews"))

    @cached_property
    def products(self) -> DataFrame:
        """The staged products."""
        return staging.products(self.source("products"))

    @cached_property
    def sellers(self) -> DataFrame:
        """The staged sellers."""
        return staging.sellers(self.source("sellers"))

    @cached_property
    def translations(self) -> DataFrame:
        """The staged category translation lookup table."""
        return staging.category_translation(self.source("category_translation"))

    @cached_property
    def centroids(self) -> DataFrame:
        """The geographic centroid of each zip code prefix."""
        return staging.geo_centroids(self.source("geolocation"))

    @cached_property
    def customer_orders(self) -> DataFrame:
        """Orders with the customer's unique ID and address."""
        if "customer_orders" in self.stored:
            return self.stored["customer_orders"]()
        return orders.customer_orders(self.orders, self.customers)

    @cached_property
    def payments_summary(self) -> DataFrame:
        """Payments aggregated per order."""
        if "order_payments_summary" in self.stored:
            return self.stored["order_payments_summary"]()
        return orders.payments_summary(self.payments)

    @cached_property
    def paid_orders(self) -> DataFrame:
        """`customer_orders` with the amount paid, if any."""
        return orders.with_payment(self.customer_orders, self.payments_summary)

    @cached_property
    def reviewed_orders(self) -> DataFrame:
        """`customer_orders` with the review score, if any."""
        return orders.with_review(self.customer_orders, self.reviews)

    @cached_property
    def current_locations(self) -> DataFrame:
        """The latest address of each customer."""
        return orders.current_locations(self.customer_orders)

    @cached_property
    def enriched_items(self) -> DataFrame:
        """Items with their surrogate key, category, seller state and purchase time."""
        return items.enrich_items(
            self.items, self.orders, self.products, self.translations, self.sellers
        )

    def people(self, feature_names: Sequence[str]) -> DataFrame:
        """Build the requested features per customer. Payments and reviews are read only if a feature needs them."""
        orders_df = (
            self.paid_orders
            if features.PAYMENT_FEATURES.intersection(feature_names)
            else self.customer_orders
        )
        if features.REVIEW_FEATURES.intersection(feature_names):
            orders_df = orders.with_review(orders_df, self.reviews)
        return features.build_customer_features(orders_df, feature_names)

    def stored_people(self, feature_names: Sequence[str]) -> DataFrame:
        """Materialize `people` once, for marts that compare each customer with the whole population."""
        return materialize_as_parquet(self.people(feature_names))

    def rfm(self) -> DataFrame:
        """Build the RFM mart."""
        return marts.customer_rfm(self.stored_people(marts.RFM_FEATURES))

    def churn_tiers(self) -> DataFrame:
        """Return the churn risk tier of each customer with a non-null ID."""
        tiers = marts.with_churn_tier(self.stored_people(marts.TIER_FEATURES))
        return tiers.filter(F.isnotnull(CUSTOMER_UNIQUE_ID)).select(
            CUSTOMER_UNIQUE_ID, "churn_risk_tier"
        )

    def lifetime_values(self) -> DataFrame:
        """Build the customer lifetime value (LTV) mart."""
        return marts.customer_ltv(self.stored_people(marts.LTV_FEATURES))

    def profiles(self) -> DataFrame:
        """Return the state, segment, churn tier and lifetime values of each customer with a non-null ID."""
        return marts.build_customer_profiles(self.stored_people(marts.PROFILE_FEATURES))


def filter_by_arrival_time(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Keep rows whose `arrived_at` is in [`start`, `end`); `None` leaves that side unbounded."""
    if start:
        df = df.filter(F.col("arrived_at") >= timestamp_ntz_literal(start))
    return df.filter(F.col("arrived_at") < timestamp_ntz_literal(end)) if end else df
