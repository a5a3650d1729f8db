"""Quarantine invalid source rows with a reason code, so a build can continue without losing data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.functions.rules import ORDER_STATUSES
from patronage.models import staging
from patronage.models.marketplace import Marketplace
from patronage.operators.joins import null_safe_join, key_difference
from patronage.operators.sieve import flag_possible_matches
from patronage.scratch import materialize_as_parquet
from patronage.session import run_concurrently
from patronage.sources.namespace import Namespace, source_table_name
from patronage.sources.tables import Partitioning

BY_VALIDATION_RESULT = Partitioning(
    "verdict", "if(reason IS NULL, 'kept', 'set_aside')", rebalance=False
)

# Sources that can fail a staging check, in dependency order (parents before children).
QUARANTINE_STAGES = (
    ("customers", "geolocation"),
    ("orders",),
    ("order_items", "order_payments"),
)

# Source -> {foreign key: referenced source}.
SOURCE_FOREIGN_KEYS = {
    "orders": {"customer_id": "customers"},
    "order_items": {
        "order_id": "orders",
        "product_id": "products",
        "seller_id": "sellers",
    },
    "order_payments": {"order_id": "orders"},
}

# Primary key of each source that other sources join to.
SOURCE_PRIMARY_KEYS = {
    "customers": "customer_id",
    "orders": "order_id",
    "products": "product_id",
    "sellers": "seller_id",
}


def _build_quarantine_reasons() -> dict[str, Column]:
    """Build each source's quarantine reason expression. `_not_in_<parent>` flags rows with no matching parent."""
    has_invalid_status = ~F.col("order_status").isin(*ORDER_STATUSES)
    no_order = F.when(F.col("_not_in_orders"), "no_order")
    return {
        "customers": F.when(F.isnull(CUSTOMER_UNIQUE_ID), "null_person"),
        "geolocation": F.when(F.isnull("geolocation_zip_code_prefix"), "null_zip"),
        "orders": F.when(F.col("_not_in_customers"), "no_customer").when(
            has_invalid_status, "bad_status"
        ),
        "order_items": no_order.when(F.col("_not_in_products"), "no_product").when(
            F.col("_not_in_sellers"), "no_seller"
        ),
        "order_payments": no_order,
    }


def quarantine_sources(
    marketplace: Marketplace, target: Namespace
) -> dict[str, DataFrame]:
    """Quarantine source rows that fail the staging checks, and return them keyed by source.

    Valid rows become the sources of `target`. Invalid rows are published in `quarantine_<source>` with the first
    matching `reason`. Quarantine cascades from parent rows to their children.
    """
    reasons = _build_quarantine_reasons()
    valid_dfs, quarantined_dfs = {}, {}

    def quarantine_source(source: str) -> None:
        df = marketplace.source(source)
        orphan_keys_by_flag = {}
        for key, parent in SOURCE_FOREIGN_KEYS.get(source, {}).items():
            parent_keys = (
                (
                    valid_dfs[parent]
                    if parent in valid_dfs
                    else marketplace.source(parent)
                )
                .select(key)
                .dropna()
            )
            orphan_keys_by_flag[f"_not_in_{parent}"] = materialize_as_parquet(
                key_difference(df, parent_keys, [key])
            )
        flagged_df = (
            _flag_orphans(df, orphan_keys_by_flag)
            .select("*", reasons[source].alias("reason"))
            .drop(*orphan_keys_by_flag)
        )
        valid_dfs[source], quarantined_dfs[source] = _write_valid_and_quarantined(
            flagged_df, source, source_table_name(source), target
        )

    for stage in QUARANTINE_STAGES:
        run_concurrently(target.spark, quarantine_source, stage)
    return quarantined_dfs


def quarantine_ambiguous_ids(
    marketplace: Marketplace, target: Namespace
) -> dict[str, str]:
    """Quarantine every row with a null or duplicate primary key in `quarantine_<source>`.

    Returns a mapping from each source to the name of the view holding its valid rows.
    """

    def quarantine_source(source: str) -> None:
        df = marketplace.source(source)
        key = SOURCE_PRIMARY_KEYS[source]
        duplicate_keys = (
            df.groupBy(key)
            .agg(F.count(key).alias("_copies"))
            .filter(F.col("_copies") > 1)
        )
        reason = F.when(F.isnull(key), "null_id").when(
            F.isnotnull("_copies"), "repeated_id"
        )
        flagged_df = (
            null_safe_join(df, duplicate_keys, [key], "left")
            .withColumn("reason", reason)
            .drop("_copies")
        )
        _write_valid_and_quarantined(flagged_df, source, f"kept_{source}", target)

    run_concurrently(target.spark, quarantine_source, SOURCE_PRIMARY_KEYS)
    return {source: f"kept_{source}" for source in SOURCE_PRIMARY_KEYS}


def quarantine_reviews(raw_reviews: DataFrame, target: Namespace) -> DataFrame:
    """Publish the raw reviews that staging retains as `kept_reviews`, and the rest as `quarantine_reviews`.

    Returns the quarantined reviews with their raw columns and a `reason`.
    """
    # A row ID distinguishes exact duplicates. Materialize it so it stays stable across task retries.
    indexed_reviews = materialize_as_parquet(
        raw_reviews.withColumn("_row", F.monotonically_increasing_id())
    )
    latest_row_ids = indexed_reviews.groupBy("order_id").agg(
        F.max(F.struct(F.expr(staging.REVIEW_SORT_KEY), "_row"))["_row"].alias(
            "_picked_row"
        )
    )
    reason = (
        F.when(F.isnull("order_id"), "no_order_id")
        .when(F.col("_row") != F.col("_picked_row"), "superseded")
        .when(F.expr(staging.REVIEW_PARSE_EXPRS["review_score"]).isNull(), "bad_score")
    )
    flagged_df = (
        null_safe_join(indexed_reviews, latest_row_ids, ["order_id"])
        .withColumn("reason", reason)
        .drop("_row", "_picked_row")
    )
    _, quarantined_df = _write_valid_and_quarantined(
        flagged_df, "reviews", "kept_reviews", target
    )
    return quarantined_df


def _flag_orphans(
    df: DataFrame, orphan_keys_by_flag: dict[str, DataFrame]
) -> DataFrame:
    """Add a flag column per DataFrame of distinct orphan keys, true only for rows that match one of its keys.

    Only candidate orphans are joined, so most rows avoid a shuffle.
    """
    if not orphan_keys_by_flag:
        return df
    for flag_column, orphan_keys in orphan_keys_by_flag.items():
        df = flag_possible_matches(df, orphan_keys, orphan_keys.columns, flag_column)
    is_candidate = F.expr(" OR ".join(orphan_keys_by_flag))
    candidates_df = df.filter(is_candidate).drop(*orphan_keys_by_flag)
    for flag_column, orphan_keys in orphan_keys_by_flag.items():
        candidates_df = null_safe_join(
            candidates_df,
            orphan_keys.withColumn(flag_column, F.lit(True)),
            orphan_keys.columns,
            "left",
        )
    return df.filter(~is_candidate).union(candidates_df)


def _write_valid_and_quarantined(
    flagged_df: DataFrame, source: str, valid_view: str, target: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Write and return the valid rows (null `reason`) and the quarantined rows.

    They are two partitions of one table, so a single write stores both and accounts for every input row.
    """
    table = target.partitioned_table(f"screened_{source}", BY_VALIDATION_RESULT)
    table.overwrite(flagged_df)
    target.publish_view(
        valid_view,
        f"SELECT * EXCEPT (reason, verdict) FROM {table.name} WHERE verdict = 'kept'",
    )
    target.publish_view(
        f"quarantine_{source}",
        f"SELECT * EXCEPT (verdict) FROM {table.name} WHERE verdict != 'kept'",
    )
    return table.read_partitions(["kept"]).drop("reason"), table.read_partitions(
        ["set_aside"]
    )
