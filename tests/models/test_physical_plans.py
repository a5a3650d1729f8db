"""Check the physical plan properties that keep the models fast on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from patronage import Marketplace
from patronage.models import marts, orders, places
from patronage.operators.joins import null_safe_join
from tests.comparing import physical_plan


@pytest.fixture
def large(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and lowering skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    return session


def operators(df, operator_name):
    return len(
        re.findall(rf"^\(\d+\) {operator_name}", physical_plan(df), re.MULTILINE)
    )


def test_predicate_pushdown_and_column_pruning(large, sample):
    plan = physical_plan(
        orders.filter_valid_orders(
            Marketplace.from_extract(large, sample).reviewed_orders
        )
    )
    assert "Not(In(order_status" in plan
    assert "review_comment_message" not in plan and "order_approved_at" not in plan


def test_marts_share_one_scan_per_source_and_use_no_window(large, sample):
    features = [
        *marts.DIMENSION_FEATURES,
        *marts.RFM_FEATURES,
        *marts.CHURN_FEATURES,
        *marts.LTV_FEATURES,
    ]
    features_df = Marketplace.from_extract(large, sample).people(features)
    assert operators(features_df, "Scan parquet") == 4
    assert operators(features_df, "Exchange") == 6
    assert operators(features_df, "Window") == 0


def test_rfm_scoring_does_not_shuffle_customers(large, sample):
    assert (
        operators(
            Marketplace.from_extract(large, sample).rfm().drop("recency_days"),
            "Exchange",
        )
        == 0
    )


def test_item_enrichment_does_not_force_broadcast(large, sample):
    assert "Broadcast" not in physical_plan(
        Marketplace.from_extract(large, sample).enriched_items
    )


def test_python_udf_runs_only_on_distinct_city_names(large, sample):
    city_names_df = places.standardize_city_names(
        Marketplace.from_extract(large, sample).source("geolocation")
    )
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|ArrowEvalPython)",
        physical_plan(city_names_df),
        re.MULTILINE,
    )
    assert plan_nodes.count("ArrowEvalPython") == 1 and plan_nodes[0] == "Exchange"


def test_join_with_own_aggregate_splits_skewed_partition(large):
    df = large.range(60_000, numPartitions=6).select(
        "id", F.expr("if(id % 4 > 0, 0, id)").alias("key")
    )
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"]).agg(
        F.sum("id"), F.max("count")
    )
    joined_df.collect()
    assert "skew=true" in physical_plan(joined_df)
