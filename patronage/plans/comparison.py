"""Diff a candidate build of the marts against the current build before release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.operators.frames import union_with_label
from patronage.plans import lineage
from patronage.session import run_concurrently
from patronage.sources.namespace import Namespace

# Tolerance for comparing doubles, relative to the larger magnitude. Floating-point sums depend on summation order.
DOUBLE_TOLERANCE = 1e-9


def compare_marts(
    current: Namespace, candidate: Namespace, output: Namespace
) -> DataFrame:
    """Count the rows added, removed, changed and set to null in `candidate`, for each column of each mart.

    Neither build is modified. Row-level diffs are written to `<mart>_differences` in `output`; see `diff_tables`.
    """

    def compare_mart(mart: str) -> DataFrame:
        before_df = current.read(mart)
        diff_df = output.table(f"{mart}_differences").overwrite(
            diff_tables(before_df, candidate.read(mart), CUSTOMER_UNIQUE_ID)
        )
        return _summarize_diff(diff_df, before_df.count())

    summaries = run_concurrently(current.spark, compare_mart, lineage.MARTS)
    return union_with_label("model", dict(zip(lineage.MARTS, summaries)))


def diff_tables(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return the row-level diff of two tables that each have one row per key. Key matching is null-safe.

    `change` is `added`, `removed` or `changed`. The `before` and `after` structs hold the non-key columns, and
    `changed_columns` lists those that differ.
    """
    column_types = {
        name: data_type for name, data_type in before_df.dtypes if name != key
    }
    join_sides = (
        df.select(F.struct(key).alias("key"), F.struct(*column_types).alias(side))
        for side, df in {"before": before_df, "after": after_df}.items()
    )

    def has_changed(name: str) -> Column:
        old = F.col("before")[name]
        new = F.col("after")[name]
        if column_types[name] != "double":
            return ~old.eqNullSafe(new)
        is_close = (
            F.try_divide(F.abs(old - new), F.greatest(F.abs(old), F.abs(new)))
            <= DOUBLE_TOLERANCE
        )
        return ~old.eqNullSafe(new) & ~is_close.eqNullSafe(True)

    change_type = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("after"), "removed")
        .otherwise("changed")
    )
    changed_columns = F.array_compact(
        F.array(
            *(
                F.when((change_type == "changed") & has_changed(name), name)
                for name in column_types
            )
        )
    )
    return (
        next(join_sides)
        .join(next(join_sides), "key", "full")
        .select(
            "key.*",
            change_type.alias("change"),
            changed_columns.alias("changed_columns"),
            "before",
            "after",
        )
        .filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))
    )


def _summarize_diff(diff_df: DataFrame, before_count: int) -> DataFrame:
    def build_column_stats(name: str) -> Column:
        is_changed = F.array_contains("changed_columns", name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col("change") == "added").alias("added_rows"),
            F.count_if(F.col("change") == "removed").alias("removed_rows"),
            (before_count - F.count_if(F.col("change") == "removed")).alias(
                "matched_rows"
            ),
            F.count_if(is_changed).alias("changed_rows"),
            F.count_if(is_changed & F.col("after")[name].isNull()).alias("nulled_rows"),
        )

    column_stats = F.array(
        *map(build_column_stats, diff_df.schema["before"].dataType.names)
    )
    return diff_df.agg(column_stats.alias("columns")).select(F.inline("columns"))
