"""Distinct counts from HyperLogLog sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from patronage.functions.numbers import zero_if_null
from patronage.functions.sql import quote_identifier
from patronage.functions.times import month_start
from patronage.models.orders import filter_dated_orders
from patronage.operators.frames import create_local_dataframe, union_with_label
from patronage.sketches.merging import merge_group

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
REGISTER_BITS = 14


def distinct_sketch(column: Column) -> Column:
    """Build an HLL sketch of non-null values. Hashing first supports any type and ensures empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), REGISTER_BITS
    )


def buyer_summaries(orders: DataFrame) -> DataFrame:
    """Compute the order count and an HLL sketch of buyers for each month and state."""
    grouped_orders = filter_dated_orders(orders).groupBy(
        month_start(PURCHASED_AT).alias("purchase_month"), STATE
    )
    return grouped_orders.agg(
        F.count("*").alias("order_count"),
        distinct_sketch(F.col(CUSTOMER_UNIQUE_ID)).alias("buyers"),
    )


def estimate_active_customers(summaries: DataFrame) -> DataFrame:
    """Estimate distinct buyers by month and state, by each alone, and overall, without rescanning the orders."""
    group_level = F.lit(["month_state", "month", "state", "all"])[
        F.grouping_id().cast("int")
    ]
    totals = summaries.cube("purchase_month", STATE).agg(
        group_level.alias("group_level"),
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_persons"),
    )
    return totals.select(
        "group_level", "purchase_month", STATE, "order_count", "approx_persons"
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column, in one scan per table."""
    summaries = union_with_label(
        "table_name", {name: _summarize_columns(df) for name, df in tables.items()}
    )
    # Placeholder rows ensure that the columns of empty tables appear in the result.
    table_columns = [
        (name, column) for name, df in tables.items() for column in df.columns
    ]
    placeholders = create_local_dataframe(
        summaries.sparkSession, table_columns, "table_name string, column_name string"
    )
    return (
        summaries.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            zero_if_null(F.sum("rows")).alias("row_count"),
            zero_if_null(F.sum("rows") - F.sum("values")).alias("null_count"),
            zero_if_null(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).alias(
                "approx_distinct"
            ),
        )
    )


def _summarize_columns(df: DataFrame) -> DataFrame:
    def summarize_column(name: str) -> Column:
        column = F.col(quote_identifier(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(column).alias("values"),
            distinct_sketch(column).alias("sketch"),
        )

    column_summaries = F.array(*map(summarize_column, df.columns)).alias("columns")
    return (
        df.groupBy(merge_group())
        .agg(F.count("*").alias("rows"), column_summaries)
        .select("rows", F.inline("columns"))
    )
