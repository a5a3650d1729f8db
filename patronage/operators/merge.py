"""Upserts, updates, high-watermark filters and change sets, as pure functions of DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import null_safe_join
from patronage.operators.latest import get_latest_per_key

EDIT_SORT_COLUMNS = ("edited_at", "edit_id")


def merge_upsert(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the batch, replacing all target rows with a matching key and keeping unmatched target rows."""
    unmatched_df = null_safe_join(
        target_df, batch_df.select(*keys).distinct(), keys, "left_anti"
    )
    return unmatched_df.unionByName(batch_df)


def get_latest_edits(edits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest edit per key by edit time, regardless of arrival order."""
    return get_latest_per_key(edits_df, keys, EDIT_SORT_COLUMNS)


def apply_edits(
    target_df: DataFrame, edits_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the latest edit per key into `target_df`. Each edit must contain the complete new row."""
    return merge_upsert(
        target_df, get_latest_edits(edits_df, keys).select(*target_df.columns), keys
    )


def update_matching(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching rows with values from `updates_df` (one row per key), including nulls. No rows are inserted."""
    update_cols = [column for column in updates_df.columns if column not in keys]
    joined_df = null_safe_join(
        target_df,
        updates_df.select(*keys, F.struct(*update_cols).alias("_update")),
        keys,
        "left",
    )
    update = F.col("_update")
    update_exprs = {
        column: F.when(update.isNull(), F.col(column)).otherwise(update[column])
        for column in update_cols
    }
    return joined_df.withColumns(update_exprs).drop("_update")


def filter_by_high_watermark(
    source_df: DataFrame,
    target_df: DataFrame | None,
    watermark_col: str,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Return source rows whose `watermark_col` is strictly greater than the target's maximum minus `lookback`.

    All rows are returned if the target is missing or has no watermark value. The watermark is collected eagerly
    and used as a literal to enable predicate pushdown to the source files.
    """
    max_value = (
        None
        if target_df is None
        else target_df.agg(F.max(watermark_col).cast("string")).first()[0]
    )
    if max_value is None:
        return source_df
    watermark = F.lit(max_value).cast(target_df.schema[watermark_col].dataType)
    return source_df.filter(
        F.col(watermark_col) > (watermark - F.lit(lookback) if lookback else watermark)
    )


def compute_change_set(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the row-level changes from `old_df` to `new_df`. Both must have one row per key.

    Returns the keys, a `change_type` of `insert`, `update` or `delete`, and the non-key columns in the
    structs `old` and `new`.
    """
    value_struct = F.struct(
        *(column for column in new_df.columns if column not in keys)
    )
    comparison_df = (
        old_df.select(*keys, value_struct.alias("old"))
        .unionByName(
            new_df.select(*keys, value_struct.alias("new")), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    changed_df = comparison_df.filter(~F.col("old").eqNullSafe(F.col("new")))
    return changed_df.select(*keys, change_type.alias("change_type"), "old", "new")
