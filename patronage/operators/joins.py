"""Null-safe joins and set differences."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.frames import union_with_label


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns, treating nulls as equal.

    Also use this to join skewed data to an aggregate grouped by the join key. A regular join would
    reuse the aggregate's partitioning, which prevents adaptive query execution (AQE) from splitting skewed
    partitions. The null-safe condition forces a separate shuffle on each side, which AQE can split.
    """
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(right_key_aliases[key])) for key in keys),
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_key_aliases), join_condition, how
    ).drop(*right_key_aliases.values())


def left_join_skewed_right(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join against a skewed right side. Both inputs are read twice.

    AQE can split skewed partitions only on the left side of a left join, but on either side of an inner join.
    """
    unmatched_df = null_safe_join(
        left_df, right_df.select(*keys).distinct(), keys, "left_anti"
    )
    return null_safe_join(left_df, right_df, keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def compute_key_presence(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Return one row per distinct key, with a boolean column per table indicating whether it contains the key.

    A single aggregation compares any number of tables, and partial aggregation deduplicates keys before the shuffle.
    """
    labeled_df = union_with_label(
        "_table", {name: df.select(*keys) for name, df in tables.items()}
    )
    return labeled_df.groupBy(*keys).agg(
        *(F.bool_or(F.col("_table") == name).alias(name) for name in tables)
    )


def key_difference(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in `left_df` that are missing from `right_df`."""
    return (
        compute_key_presence(keys, _in_left=left_df, _in_right=right_df)
        .filter(~F.col("_in_right"))
        .select(*keys)
    )


def key_symmetric_difference(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    side_labels: tuple[str, str] = ("left_only", "right_only"),
) -> DataFrame:
    """Return the distinct keys found in only one input, with that input's label in the `side` column."""
    return (
        compute_key_presence(keys, _in_left=left_df, _in_right=right_df)
        .filter(F.col("_in_left") != F.col("_in_right"))
        .select(
            *keys,
            F.when(F.col("_in_left"), side_labels[0])
            .otherwise(side_labels[1])
            .alias("side"),
        )
    )
