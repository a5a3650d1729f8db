"""Business rules for order validity, RFM segments, churn tiers and payment tolerance."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# All accepted order statuses, followed by those that do not count as a purchase.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)
VOID_STATUSES = ("canceled", "unavailable")

# Labels and scores that the marts expose to downstream campaign tools.
RFM_SEGMENTS = (
    "Champions",
    "Loyal",
    "New",
    "At Risk",
    "Hibernating",
    "Needs Attention",
)
CHURN_TIERS = ("High", "Medium", "Low")
SCORES = (1, 2, 3, 4, 5)

MIN_GOOD_REVIEW_SCORE = 3
PAYMENT_TOLERANCE = Decimal("0.01")


def is_valid_order(void_statuses: Sequence[str] = VOID_STATUSES) -> Column:
    """Return true for non-void orders. A null status yields null, so filters drop the row."""
    return ~F.col("order_status").isin(*void_statuses)


def is_bad_review(score: Column) -> Column:
    """Return true for one- or two-star reviews, or null if the score is null."""
    return score < MIN_GOOD_REVIEW_SCORE


def rfm_segment(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Map RFM scores (1 to 5, where 5 is best) to the first matching segment."""
    is_recent, is_lapsed = recency >= 4, recency <= 2
    is_frequent = frequency >= 4
    is_infrequent = frequency <= 2
    return (
        F.when(is_recent & is_frequent & (monetary >= 4), "Champions")
        .when(is_frequent & (monetary >= 3), "Loyal")
        .when(is_recent & is_infrequent, "New")
        .when(is_lapsed & ~is_infrequent, "At Risk")
        .when(is_lapsed, "Hibernating")
        .otherwise("Needs Attention")
    )


@dataclass(frozen=True)
class ChurnRule:
    """Inactivity thresholds for churn risk, in days since a customer's last purchase."""

    quiet_days: int = 90
    silent_days: int = 180

    def tier(self, recency_days: Column, order_count: Column) -> Column:
        """Return the churn risk tier, which defaults to Low.

        One-time buyers are Medium after `quiet_days` and High after `silent_days`. Repeat buyers are Medium after
        `silent_days`.
        """
        is_inactive = recency_days > self.quiet_days
        is_dormant = recency_days > self.silent_days
        one_time_tier = (
            F.when(is_dormant, "High").when(is_inactive, "Medium").otherwise("Low")
        )
        repeat_tier = F.when(is_dormant, "Medium").otherwise("Low")
        return F.when(order_count == 1, one_time_tier).otherwise(repeat_tier)


CHURN_RULE = ChurnRule()
