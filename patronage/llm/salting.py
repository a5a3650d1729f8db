"""Joins and prefix sums that spread every key across all partitions to avoid skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.session import get_shuffle_partitions


def salted_left_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join `lookup_df`, which must have at most one row per `join_key`, using salting. `df` is scanned twice.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    salt = F.pmod(
        F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(df.sparkSession))
    )
    salted = df.withColumn("_salt", salt)
    salted_lookup = (
        salted.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted.join(salted_lookup, [join_key, "_salt"], "left").drop("_salt")


def shuffled_prefix_sums(
    df: DataFrame,
    group_col: str,
    value_col: str,
    hash_cols: Sequence[str],
    lookup_df: DataFrame | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` within each `group_col` group, in pseudorandom order.

    Rows are ordered by a hash of `hash_cols`, so the order is deterministic across runs and clusters. Hashes are
    uniform, so equal hash ranges split each group into balanced slices without sampling. A task sorts and sums a
    slice, offset by the total of the preceding slices. The per-group columns of `lookup_df` are joined in with that
    offset. Null is treated as a regular group. `df` is scanned twice.
    """
    range_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    # Struct equality is null-safe on fields, so the join and the window can share one shuffle.
    group_key = F.struct(group_col)
    sort_key = F.xxhash64(F.lit(seed), *hash_cols)
    sliced = df.withColumns(
        {
            "_group": group_key,
            "_key": sort_key,
            "_slice": F.shiftright(sort_key, 64 - range_bits),
        }
    )

    slice_totals = sliced.groupBy("_group", "_slice").agg(
        F.sum(value_col).alias("_total")
    )
    cumulative_total = F.sum("_total").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    slice_offsets = slice_totals.select(
        "_group", "_slice", (cumulative_total - F.col("_total")).alias("_start")
    )
    if lookup_df is not None:
        slice_offsets = slice_offsets.join(
            lookup_df.withColumn("_group", group_key).drop(group_col), "_group"
        )

    slice_window = Window.partitionBy("_group", "_slice").orderBy("_key", *hash_cols)
    running_sum = F.sum(value_col).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = F.col("_start") + running_sum - F.col(value_col)
    result = sliced.join(slice_offsets, ["_group", "_slice"]).withColumn(
        "before", prefix_sum
    )
    return result.drop("_group", "_slice", "_key", "_start")
