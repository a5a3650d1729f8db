"""Customer marts, each built as a projection of the per-customer features it requires.

A single scan of the orders feeds every mart, and marts can be combined without a join. All marts except the
dimension also compute statistics across all customers and read `people` more than once, so materialize it first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.columns import ADDRESS_COLUMNS, CUSTOMER_UNIQUE_ID, STATE
from patronage.functions.numbers import zero_if_null, safe_divide
from patronage.functions.rules import CHURN_RULE, ChurnRule, rfm_segment
from patronage.models.features import (
    ORDER_FEATURES,
    VALID_ORDER_FEATURES,
    recency_days,
    compute_repeat_buyer_lifespan,
)
from patronage.operators.quantiles import Measure, with_quantile_scores

DIMENSION_FEATURES = (*ORDER_FEATURES, *ADDRESS_COLUMNS, "lifetime_spend")
RFM_FEATURES = ("last_order_date", *VALID_ORDER_FEATURES)
TIER_FEATURES = ("last_order_date", "lifetime_order_count")
SERVICE_FEATURES = (
    "avg_review_score",
    "pct_orders_delivered_late",
    "last_order_status",
)
CHURN_FEATURES = (*TIER_FEATURES, "avg_days_between_orders", *SERVICE_FEATURES)
LTV_FEATURES = (*ORDER_FEATURES, "avg_days_between_orders", "lifetime_spend")
PROFILE_FEATURES = (STATE, *LTV_FEATURES, *VALID_ORDER_FEATURES)

RFM_SCORES = ("r_score", "f_score", "m_score")
LTV_COLUMNS = ("historical_ltv", "estimated_ltv")


def dim_customers(people: DataFrame) -> DataFrame:
    """Return order history, latest address and spend for each customer with an order. Null spend defaults to 0."""
    return people.select(
        CUSTOMER_UNIQUE_ID,
        *ORDER_FEATURES,
        *ADDRESS_COLUMNS,
        zero_if_null("lifetime_spend").alias("lifetime_spend"),
    )


def rfm_metrics(people: DataFrame) -> DataFrame:
    """Return last order date, recency, frequency and monetary value for each customer with a valid order."""
    return people.filter(F.col("frequency") > 0).select(
        CUSTOMER_UNIQUE_ID,
        F.col("last_valid_order_date").alias("last_order_date"),
        recency_days(people, "last_valid_order_date").alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_rfm(people: DataFrame) -> DataFrame:
    """Return RFM quintile scores and a segment for each customer with a valid order.

    Most customers order once, and ties are broken by customer ID, so the lower frequency scores are
    deterministic but not very informative. The approximate scores keep tied values in the same bucket.
    """
    return _with_rfm_scores(rfm_metrics(people), "last_order_date")


def get_rfm_measures(recency_col: str = "recency_days") -> dict[str, Measure]:
    """Map each RFM score column to its measure."""
    measures = (
        Measure(recency_col, higher_is_better=False),
        Measure("frequency"),
        Measure("monetary"),
    )
    return dict(zip(RFM_SCORES, measures))


def _with_rfm_scores(df: DataFrame, last_purchase_col: str) -> DataFrame:
    # Days to any fixed date give the same ranking as recency and avoid a snapshot date lookup on each scan.
    recency_df = df.withColumn("_recency", -F.unix_date(F.to_date(last_purchase_col)))
    has_valid_order = F.col("frequency") > 0
    scored_df = with_quantile_scores(
        recency_df,
        get_rfm_measures("_recency"),
        CUSTOMER_UNIQUE_ID,
        where=has_valid_order,
    ).drop("_recency")
    return scored_df.withColumn(
        "rfm_segment", F.when(has_valid_order, rfm_segment(*map(F.col, RFM_SCORES)))
    )


def build_churn_features(people: DataFrame) -> DataFrame:
    """Return seven churn features per customer. Missing values stay null."""
    order_count = F.col("lifetime_order_count")
    return people.select(
        CUSTOMER_UNIQUE_ID,
        recency_days(people).alias("recency_days"),
        order_count.alias("order_frequency"),
        "avg_days_between_orders",
        (order_count == 1).alias("is_one_time_buyer"),
        *SERVICE_FEATURES,
    )


def customer_churn_risk(people: DataFrame, rule: ChurnRule = CHURN_RULE) -> DataFrame:
    """Return churn features and a risk tier. The tier uses only recency and order count, so it is easy to audit."""
    tier = rule.tier(F.col("recency_days"), F.col("order_frequency"))
    return build_churn_features(people).withColumn("churn_risk_tier", tier)


def with_churn_tier(people: DataFrame, rule: ChurnRule = CHURN_RULE) -> DataFrame:
    """Add `recency_days` and `churn_risk_tier`. Requires only `TIER_FEATURES`."""
    tier = rule.tier(F.col("recency_days"), F.col("lifetime_order_count"))
    return people.withColumn("recency_days", recency_days(people)).withColumn(
        "churn_risk_tier", tier
    )


def customer_ltv(people: DataFrame) -> DataFrame:
    """Return each customer's historical LTV and an estimate projected from their order rate over the average lifespan.

    Customers without an order rate fall back to their historical spend. The estimate has no lower bound,
    so it can be less than historical spend for an infrequent repeat buyer.
    """
    return with_lifetime_values(people).select(CUSTOMER_UNIQUE_ID, *LTV_COLUMNS)


def with_lifetime_values(people: DataFrame) -> DataFrame:
    """Add `historical_ltv` and `estimated_ltv`, as described in `customer_ltv`."""
    spend = zero_if_null("lifetime_spend")
    orders_per_lifespan = safe_divide(
        compute_repeat_buyer_lifespan(people).scalar(), "avg_days_between_orders"
    )
    projected_ltv = safe_divide(spend, "lifetime_order_count") * orders_per_lifespan
    return people.withColumns(
        {
            "historical_ltv": spend,
            "estimated_ltv": F.coalesce(projected_ltv, spend.cast("double")),
        }
    )


def build_customer_profiles(
    people: DataFrame, rule: ChurnRule = CHURN_RULE
) -> DataFrame:
    """Return each customer's features with their RFM scores, churn tier and lifetime values.

    As in the marts, the null customer ID counts towards quintiles and lifespan, but it is excluded from the output.
    """
    enriched_df = with_churn_tier(with_lifetime_values(people), rule)
    return _with_rfm_scores(enriched_df, "last_valid_order_date").filter(
        F.isnotnull(CUSTOMER_UNIQUE_ID)
    )


def customer_360(people: DataFrame) -> DataFrame:
    """Return the published customer profiles. Requires `PROFILE_FEATURES` and `avg_review_score`."""
    return build_customer_profiles(people).select(
        CUSTOMER_UNIQUE_ID,
        STATE,
        *ORDER_FEATURES,
        *RFM_SCORES,
        "rfm_segment",
        "recency_days",
        "avg_review_score",
        "churn_risk_tier",
        *LTV_COLUMNS,
    )
