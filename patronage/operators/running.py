"""Skew-safe running totals and previous values that never send a hot key, or a whole table, to a single task.

A plain window would do that, so it is used only for non-skewed keys. The remaining rows are
range-partitioned by key *and* sort order into evenly sized slices. Each slice is windowed independently, then
combined with the carry-over from preceding slices, taken from a table with at most two rows per slice.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numbers import zero_if_null
from patronage.operators.joins import null_safe_join
from patronage.operators.skew import find_hot_keys, is_hot_key
from patronage.scratch import materialize

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_position"
# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
POSITIONS_PER_SLICE = 2**33


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    hot: Collection[int] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key, excluding the current row.

    `sums` adds running totals, which are 0 for the first row. `lasts` adds the last non-null value, if any.
    Null is treated as a regular key. If `keys` is empty, the whole table is treated as one group.

    `hot` is an optional precomputed result of `find_hot_keys`. `df` is scanned more than once.
    """
    sums, lasts = sums or {}, lasts or {}
    values_df = df.withColumns({**sums, **lasts})
    windowed_df = values_df.withColumns(
        _build_window_aggregates(keys, order_by, sums, lasts)
    )
    if keys:
        hot = find_hot_keys(df, keys) if hot is None else hot
        if not hot:
            return windowed_df
        values_df = values_df.filter(is_hot_key(keys, hot))
    sliced_df = _aggregate_across_slices(values_df, keys, order_by, sums, lasts)
    sliced_df = sliced_df.withColumns(
        {name: F.col(name).cast(windowed_df.schema[name].dataType) for name in sums}
    )
    # The filter on the keys is pushed down below the window, so rows with hot keys never reach it.
    return (
        windowed_df.filter(~is_hot_key(keys, hot)).unionByName(sliced_df)
        if keys
        else sliced_df
    )


def _build_window_aggregates(
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Collection[str],
    lasts: Collection[str],
) -> dict[str, Column]:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        **{name: zero_if_null(F.sum(name).over(preceding_window)) for name in sums},
        **{
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in lasts
        },
    }


def _sort_into_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally, adding `SLICE_COLUMN` and a `POSITION_COLUMN` that is consecutive within each slice.

    The result is materialized because the range boundaries are sampled and would change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                POSITION_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )


def _aggregate_across_slices(
    values_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Collection[str],
    lasts: Collection[str],
) -> DataFrame:
    sliced_df = _sort_into_slices(values_df, [*keys, *order_by])
    # Only the first key of a slice can have rows in a preceding slice, which bounds the size of both broadcasts.
    boundary_keys_df = sliced_df.filter(
        F.col(POSITION_COLUMN) % POSITIONS_PER_SLICE == 0
    ).select(*keys)
    cross_slice_df = (
        null_safe_join(sliced_df, F.broadcast(boundary_keys_df), keys, "left_semi")
        if keys
        else sliced_df
    )
    slice_totals_df = cross_slice_df.groupBy(SLICE_COLUMN, *keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.col(POSITION_COLUMN))).alias(
                name
            )
            for name in lasts
        ),
    )
    carry_over = F.struct(
        *(
            value.alias(name)
            for name, value in _build_window_aggregates(
                keys, [SLICE_COLUMN], sums, lasts
            ).items()
        )
    )
    carry_over_df = slice_totals_df.select(
        SLICE_COLUMN, *keys, carry_over.alias("_inherited")
    )

    within_slice_df = sliced_df.withColumns(
        _build_window_aggregates([SLICE_COLUMN, *keys], [POSITION_COLUMN], sums, lasts)
    )
    merged_aggregates = {
        **{name: F.col(name) + zero_if_null(f"_inherited.{name}") for name in sums},
        **{name: F.coalesce(name, f"_inherited.{name}") for name in lasts},
    }
    joined_df = null_safe_join(
        within_slice_df, F.broadcast(carry_over_df), [SLICE_COLUMN, *keys], "left"
    )
    return joined_df.withColumns(merged_aggregates).select(*values_df.columns)
