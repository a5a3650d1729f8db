"""Streaming jobs over raw reviews. Malformed values are parsed as null, so they never fail a job."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.columns import DELIVERED_AT, CUSTOMER_UNIQUE_ID
from patronage.functions.rules import is_bad_review
from patronage.models import staging
from patronage.models.marketplace import Marketplace
from patronage.sources.namespace import Namespace
from patronage.sources.tables import BucketedTable
from patronage.streaming.job import StatefulJob, StreamJob, append_and_read_affected
from patronage.streaming.lookup import BucketedLookup

REVIEW_COLUMNS = ("order_id", "review_id", "review_score", "review_creation_date")
# Salting spreads an order's reviews across this many state store keys; the order is replicated to each key.
REVIEW_SALT_BUCKETS = 8


class ReviewScores(StreamJob):
    """Maintain each known customer's reviewed order count and average score in `review_scores`.

    A newer review replaces an order's score, or removes it if the review is invalid. `picks` therefore stores
    each batch's latest review per order, valid or not, and scores are recomputed for the customers in the batch.
    """

    name = "review_scores"

    def __init__(
        self, namespace: Namespace, market: Marketplace, buckets: int | None = None
    ):
        super().__init__(namespace)
        order_customers = market.customer_orders.select(
            "order_id", CUSTOMER_UNIQUE_ID
        ).filter(F.isnotnull(CUSTOMER_UNIQUE_ID))
        self.buyers = BucketedLookup(
            order_customers, "order_id", f"{self.folder}/buyers"
        )
        self.picks = BucketedTable(
            self.spark, f"{self.folder}/picks", CUSTOMER_UNIQUE_ID, buckets=buckets
        )
        self.scores = namespace.bucketed_table(self.name, CUSTOMER_UNIQUE_ID, buckets)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        latest_reviews = staging.get_latest_reviews(
            batch.select(*REVIEW_COLUMNS, "review_answer_timestamp")
        )
        customer_reviews = latest_reviews.join(
            self.buyers.matching(batch), "order_id"
        ).select(CUSTOMER_UNIQUE_ID, *latest_reviews.columns)
        affected_customers, affected_reviews = append_and_read_affected(
            self.picks, customer_reviews, batch_id, CUSTOMER_UNIQUE_ID
        )
        scores = (
            staging.parse_reviews(staging.get_latest_reviews(affected_reviews))
            .filter(F.isnotnull("review_score"))
            .groupBy(CUSTOMER_UNIQUE_ID)
            .agg(
                F.count("*").alias("reviewed_orders"),
                F.avg("review_score").alias("avg_review_score"),
            )
        )
        self.scores.replace_keys(affected_customers, scores)


class BadReviewAlerts(StatefulJob):
    """Append deduplicated bad reviews created `within` a period after a late delivery to `bad_review_alerts`.

    Either side of the join can arrive arbitrarily late, so its state holds all late orders and bad reviews,
    but no other rows.
    """

    name = "bad_review_alerts"

    def __init__(
        self,
        namespace: Namespace,
        within: timedelta = timedelta(14),
        state_partitions: int | None = None,
    ):
        super().__init__(namespace, state_partitions)
        self.within = within
        self.alerts = namespace.batch_table(self.name)

    def transform(self, orders: DataFrame, reviews: DataFrame) -> DataFrame:
        exploded_salt = F.explode(F.lit(list(range(REVIEW_SALT_BUCKETS)))).alias("salt")
        late_orders = (
            staging.orders(orders)
            .filter("is_delivered_late")
            .select("order_id", DELIVERED_AT, exploded_salt)
        )
        delivered_at = F.col(DELIVERED_AT)
        return (
            staging.parse_reviews(reviews)
            .filter(is_bad_review(F.col("review_score")))
            .dropna(subset=["order_id", "review_creation_date"])
            .select(*REVIEW_COLUMNS)
            .dropDuplicates()
            .withColumn(
                "salt", F.pmod(F.hash(*REVIEW_COLUMNS), F.lit(REVIEW_SALT_BUCKETS))
            )
            .join(late_orders, ["order_id", "salt"])
            .filter(
                F.col("review_creation_date").between(
                    delivered_at, delivered_at + F.lit(self.within)
                )
            )
            .drop("salt")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.alerts.append(batch, batch_id)
