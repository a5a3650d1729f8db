"""Customer value, segment migration and campaign targeting reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID, STATE
from patronage.functions.keys import hash_fraction
from patronage.functions.numbers import safe_divide
from patronage.models.marts import LTV_COLUMNS
from patronage.models.orders import filter_valid_orders
from patronage.operators.joins import null_safe_join
from patronage.operators.latest import get_top_n_per_key
from patronage.operators.running import with_running_aggregates
from patronage.scratch import materialize


def segment_value_cube(profiles: DataFrame) -> DataFrame:
    """Aggregate customer counts and lifetime value by segment, churn tier and state, with all subtotals.

    `total_level` is the grouping ID bitmask of rolled-up dimensions: 4 for segment, 2 for churn tier, 1 for state.
    """
    dimensions = ("rfm_segment", "churn_risk_tier", STATE)
    measures = ("persons", "repeat_buyers", *LTV_COLUMNS)
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    base_totals = profiles.groupBy(*dimensions).agg(
        F.count("*").alias("persons"),
        F.count_if(F.col("lifetime_order_count") > 1).alias("repeat_buyers"),
        *(F.sum(column).alias(column) for column in LTV_COLUMNS),
    )
    cube = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"),
        *(F.sum(measure).alias(measure) for measure in measures),
    )
    return cube.select("total_level", *dimensions, *measures)


def segment_migration(previous_rfm: DataFrame, current_rfm: DataFrame) -> DataFrame:
    """Count customers per RFM segment transition. A missing previous segment is labeled "None"."""
    previous_segments = previous_rfm.select(
        CUSTOMER_UNIQUE_ID, F.col("rfm_segment").alias("from_segment")
    )
    current_segments = current_rfm.filter(F.isnotnull(CUSTOMER_UNIQUE_ID)).select(
        CUSTOMER_UNIQUE_ID, F.col("rfm_segment").alias("to_segment")
    )
    transitions = (
        current_segments.join(previous_segments, CUSTOMER_UNIQUE_ID, "left")
        .fillna("None", ["from_segment"])
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("persons"))
    )
    return transitions.withColumn(
        "share",
        safe_divide(
            "persons", F.sum("persons").over(Window.partitionBy("from_segment"))
        ),
    )


def winback_targets(profiles: DataFrame, limit_per_state: int = 100) -> DataFrame:
    """Return the highest-spending customers at risk of churn in each state."""
    candidates = profiles.filter(
        (F.col("churn_risk_tier") != "Low") & (F.col("historical_ltv") > 0)
    )
    ranked = get_top_n_per_key(
        candidates,
        [STATE],
        [F.desc("historical_ltv"), CUSTOMER_UNIQUE_ID],
        limit_per_state,
        "state_rank",
    )
    return ranked.select(
        STATE,
        "state_rank",
        CUSTOMER_UNIQUE_ID,
        "churn_risk_tier",
        "rfm_segment",
        *LTV_COLUMNS,
    )


def with_holdout(
    customers: DataFrame, campaign: str, holdout_fraction: float = 0.1
) -> DataFrame:
    """Flag a campaign's holdout group. Assignment is deterministic, based on the customer ID and campaign name."""
    return customers.withColumn(
        "is_holdout", hash_fraction(CUSTOMER_UNIQUE_ID, campaign) < holdout_fraction
    )


def revenue_concentration(
    customers: DataFrame, class_a_percent: int = 80, class_b_percent: int = 95
) -> DataFrame:
    """Compute each paying customer's spend rank, cumulative revenue share and ABC class.

    The class is based on the cumulative share of higher-ranked customers, excluding the current row.
    """
    spend = F.col("lifetime_spend")
    paying_customers = materialize(
        customers.filter(F.isnotnull(CUSTOMER_UNIQUE_ID) & (spend > 0)).select(
            CUSTOMER_UNIQUE_ID, spend
        )
    )
    ranked = with_running_aggregates(
        paying_customers,
        [],
        [spend.desc(), CUSTOMER_UNIQUE_ID],
        sums={"ahead": F.lit(1), "spend_ahead": spend},
    )
    total_spend = F.col("total")
    preceding_spend = F.col("spend_ahead")
    value_class = (
        F.when(preceding_spend * 100 < total_spend * class_a_percent, "A")
        .when(preceding_spend * 100 < total_spend * class_b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn(
        "total", paying_customers.agg(F.sum(spend)).scalar()
    ).select(
        CUSTOMER_UNIQUE_ID,
        spend,
        (F.col("ahead") + 1).alias("spend_rank"),
        safe_divide(preceding_spend + spend, total_spend).alias("cumulative_share"),
        value_class.alias("value_class"),
    )


def top_products_by_segment(
    items: DataFrame, orders: DataFrame, rfm: DataFrame, limit_per_segment: int = 20
) -> DataFrame:
    """Return the top products in each RFM segment, ranked by revenue from valid orders."""
    customer_products = (
        items.dropna(subset=["product_id", "price"])
        .join(
            filter_valid_orders(orders).filter(F.isnotnull(CUSTOMER_UNIQUE_ID)),
            "order_id",
        )
        .groupBy(CUSTOMER_UNIQUE_ID, "product_id")
        .agg(F.sum("price").alias("revenue"), F.count("*").alias("units"))
    )
    totals = (
        null_safe_join(
            customer_products,
            rfm.select(CUSTOMER_UNIQUE_ID, "rfm_segment"),
            [CUSTOMER_UNIQUE_ID],
        )
        .groupBy("rfm_segment", "product_id")
        .agg(
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
            F.sum("units").alias("units"),
            F.count("*").alias("buyers"),
        )
    )
    ranked = get_top_n_per_key(
        totals,
        ["rfm_segment"],
        [F.desc("revenue"), "product_id"],
        limit_per_segment,
        "segment_rank",
    )
    return ranked.select(
        "rfm_segment", "segment_rank", "product_id", "revenue", "units", "buyers"
    )
