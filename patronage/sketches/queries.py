"""Approximate report queries over the Parquet extract in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.models import marts
from patronage.models.marketplace import Marketplace
from patronage.operators.frames import union_with_label
from patronage.sketches import distinct, percentiles
from patronage.sketches.frequent import find_heavy_hitters
from patronage.sources.extract import extract_table_name, read_extract
from patronage.sources.namespace import Namespace
from patronage.sources.schemas import RAW_SCHEMAS


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary scores from approximate quintiles. Ties get the same score."""
    customers = Marketplace.from_extract(spark, data_dir).stored_people(
        marts.RFM_FEATURES
    )
    metrics = (
        marts.rfm_metrics(customers)
        .filter(F.isnotnull(CUSTOMER_UNIQUE_ID))
        .drop("last_order_date")
    )
    return percentiles.with_approximate_scores(metrics, marts.get_rfm_measures())


def approx_active_customers(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Write buyer sketches per month and state, then use them to estimate distinct buyers at every grouping level."""
    summaries = distinct.buyer_summaries(
        Marketplace.from_extract(spark, data_dir).customer_orders
    )
    target = target or Namespace.scratch(spark, "summaries")
    return distinct.estimate_active_customers(
        target.table("buyer_summaries").overwrite(summaries)
    )


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of order value in each state."""
    return percentiles.order_value_percentiles(
        Marketplace.from_extract(spark, data_dir).paid_orders
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seller, product and customer IDs that account for roughly 1% or more of their table's rows."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    tables_by_column = {
        "seller_id": marketplace.items,
        "product_id": marketplace.items,
        CUSTOMER_UNIQUE_ID: marketplace.customers,
    }
    return union_with_label(
        "column_name",
        {
            column: find_heavy_hitters(df, column)
            for column, df in tables_by_column.items()
        },
    )


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and distinct counts of every raw column to help detect corrupt or shifted columns after a load."""
    tables = {
        extract_table_name(source): read_extract(spark, data_dir, source)
        for source in RAW_SCHEMAS
    }
    return distinct.profile_columns(tables)
