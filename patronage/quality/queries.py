"""Data quality check and quarantine queries over the Parquet extract in `data_dir`."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID, STATE, ZIP_PREFIX
from patronage.functions.rules import ORDER_STATUSES, SCORES
from patronage.models.marketplace import Marketplace
from patronage.models.orders import filter_valid_orders
from patronage.operators.frames import union_all, union_with_label
from patronage.operators.joins import key_difference, key_symmetric_difference
from patronage.quality import checks, reconciliation
from patronage.quality.quarantine import (
    SOURCE_FOREIGN_KEYS,
    quarantine_reviews,
    quarantine_sources,
)
from patronage.scratch import materialize
from patronage.sources.extract import extract_table_name
from patronage.sources.namespace import Namespace

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = {
    "customers": ("customer_id", CUSTOMER_UNIQUE_ID),
    "orders": ("order_id", "customer_id"),
    "order_items": ("order_id", "product_id", "seller_id"),
    "order_payments": ("order_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
}

UNIQUE_COLUMNS = (
    ("customers", "customer_id"),
    ("orders", "order_id"),
    ("order_items", "order_line"),
    ("order_reviews", "review_id"),
    ("order_reviews", "order_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
)

ALLOWED_VALUES = (
    ("orders", "order_status", ORDER_STATUSES),
    ("order_reviews", "review_score", tuple(map(str, SCORES))),
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows with a null in a required key column."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    violations_by_source = {
        source: checks.not_null(marketplace.source(source), *columns)
        for source, columns in REQUIRED_COLUMNS.items()
    }
    return _union_violations(violations_by_source, "column_name", "row_key")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate key values in the sources."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    order_line = F.concat("order_id", F.lit("-"), F.col("order_item_id").cast("string"))
    marketplace = marketplace.replacing(
        order_items=marketplace.items.withColumn("order_line", order_line)
    )
    return union_all(
        _with_table_and_column(
            checks.unique(marketplace.source(source), column), source, column
        )
        for source, column in UNIQUE_COLUMNS
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order statuses and raw review scores outside their accepted values."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    return union_all(
        _with_table_and_column(
            checks.accepted_values(marketplace.source(source), column, allowed),
            source,
            column,
        )
        for source, column, allowed in ALLOWED_VALUES
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows whose foreign key has no matching parent row."""
    marketplace = Marketplace.from_extract(spark, data_dir)

    def find_orphans(child: str, column: str, parent: str) -> DataFrame:
        orphans = checks.relationships(
            marketplace.source(child), column, marketplace.source(parent)
        )
        return _with_table_and_column(
            orphans.select(
                orphans[0].alias("row_key"), orphans[column].alias("missing_value")
            ),
            child,
            column,
        )

    return union_all(
        find_orphans(child, key, parent)
        for child, keys in SOURCE_FOREIGN_KEYS.items()
        for key, parent in keys.items()
    )


def check_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose approval, carrier handover or delivery is timestamped before a preceding stage."""
    return checks.find_out_of_order_stages(
        Marketplace.from_extract(spark, data_dir).orders
    )


def check_non_negative_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a negative lifetime value, logging an error if there are any."""
    violations = checks.non_negative_ltv(
        Marketplace.from_extract(spark, data_dir).lifetime_values()
    )
    return _log_violations(
        violations, logging.ERROR, "%d persons have a negative lifetime value"
    )


def check_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment and item totals differ by more than a cent, logging a warning if there are any."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    violations = checks.payment_reconciliation(
        marketplace.items, marketplace.payments_summary
    )
    return _log_violations(
        violations,
        logging.WARNING,
        "%d orders have payments that differ from their items",
    )


def check_mart_coverage(
    spark: SparkSession, data_dir: str, churn_built_at: datetime = datetime(2024, 12, 1)
) -> DataFrame:
    """Return customer coverage mismatches between marts, simulating a churn mart last refreshed at `churn_built_at`."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    current_orders = materialize(
        marketplace.with_customer_edits().customer_orders.select(
            CUSTOMER_UNIQUE_ID, "order_status"
        )
    )
    stale_orders = marketplace.arrived_before(churn_built_at).customer_orders
    return checks.mart_coverage(
        rfm=filter_valid_orders(current_orders), churn=stale_orders, ltv=current_orders
    )


def uncovered_zip_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer (zip prefix, state) pairs with no matching geolocation record."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    geolocation_keys = marketplace.source("geolocation").select(
        "geolocation_zip_code_prefix", "geolocation_state"
    )
    return key_difference(
        marketplace.customers,
        geolocation_keys.toDF(ZIP_PREFIX, STATE),
        [ZIP_PREFIX, STATE],
    )


def one_sided_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with items but no payments, or vice versa. Reconciliation excludes these orders."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    return key_symmetric_difference(
        marketplace.items,
        marketplace.payments,
        ["order_id"],
        ("items_only", "payments_only"),
    )


def reconciliation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly payment mismatch rate, flagging months above twice the overall rate."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    balances = reconciliation.order_balances(
        marketplace.items, marketplace.payments_summary
    )
    return reconciliation.compute_reconciliation_drift(balances, marketplace.orders)


def review_quarantine(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Write valid and quarantined reviews separately, and return the quarantined ones with their reason."""
    raw_reviews = Marketplace.from_extract(spark, data_dir).source("order_reviews")
    quarantined_df = quarantine_reviews(
        raw_reviews, target or Namespace.scratch(spark, "reviews")
    )
    return quarantined_df.select("review_id", "order_id", "review_score", "reason")


def source_quarantine(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Write valid and quarantined source rows separately, and return the quarantined ones with their reason."""
    marketplace = Marketplace.from_extract(spark, data_dir)
    return _union_violations(
        quarantine_sources(marketplace, target or Namespace.scratch(spark, "clean")),
        "row_key",
        "reason",
    )


def _union_violations(
    violations_by_source: dict[str, DataFrame], *columns: str
) -> DataFrame:
    """Union violations across sources, adding `table_name` and using each source's first column as `row_key`."""
    violations_by_table = {
        extract_table_name(source): df.withColumn("row_key", df[0])
        for source, df in violations_by_source.items()
    }
    return union_with_label(
        "table_name",
        {table: df.select(*columns) for table, df in violations_by_table.items()},
    )


def _with_table_and_column(
    violations: DataFrame, source: str, column: str
) -> DataFrame:
    table = extract_table_name(source)
    return violations.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
    )


def _log_violations(violations: DataFrame, level: int, message: str) -> DataFrame:
    violations = materialize(violations)
    if count := violations.count():
        log.log(level, message, count)
    return violations
