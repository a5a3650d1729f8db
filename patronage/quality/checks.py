"""Data quality checks that return their violations for debugging. An empty result means the check passed."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.columns import ORDER_STAGES, CUSTOMER_UNIQUE_ID
from patronage.functions.rules import PAYMENT_TOLERANCE
from patronage.operators.joins import null_safe_join, compute_key_presence
from patronage.quality.reconciliation import order_balances, overpayment_amount


def not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null value in `columns`, with the null column's name in `column_name`."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(column), column) for column in columns))
    )
    # A plain IS NULL predicate is pushed down to the scan, where Parquet null counts prune row groups without nulls.
    violations = df.filter(" OR ".join(f"{column} IS NULL" for column in columns))
    return violations.withColumn("column_name", F.explode(null_columns))


def unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values as `key_value` and `row_count`."""
    key_counts = df.groupBy(F.col(column).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    return key_counts.filter(F.isnotnull("key_value") & (F.col("row_count") > 1))


def accepted_values(df: DataFrame, column: str, allowed_values: Sequence) -> DataFrame:
    """Return non-null values outside `allowed_values` as `bad_value` and `row_count`."""
    violations = df.filter(~F.col(column).isin(*allowed_values))
    return violations.groupBy(F.col(column).alias("bad_value")).agg(
        F.count("*").alias("row_count")
    )


def relationships(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str | None = None,
) -> DataFrame:
    """Return child rows whose non-null foreign key has no match in the parent."""
    parent_keys = parent_df.select(F.col(parent_column or column).alias(column))
    return null_safe_join(
        child_df.filter(F.isnotnull(column)), parent_keys, [column], "left_anti"
    )


def find_out_of_order_stages(orders: DataFrame) -> DataFrame:
    """Return one row per order and `stage` timestamped before a preceding stage, which would skew delivery times."""
    preceding_columns, stage_structs = [], []
    for stage, column in ORDER_STAGES.items():
        if preceding_columns:
            not_before = F.array_max(F.array(*preceding_columns)).alias("not_before")
            stage_structs.append(
                F.struct(
                    F.lit(stage).alias("stage"),
                    F.col(column).alias("dated"),
                    not_before,
                )
            )
        preceding_columns.append(column)
    return orders.select("order_id", F.inline(F.array(*stage_structs))).filter(
        F.col("dated") < F.col("not_before")
    )


def non_negative_ltv(ltv: DataFrame) -> DataFrame:
    """Return customers with a negative lifetime value, usually caused by refunds exceeding payments."""
    return ltv.filter(F.least("historical_ltv", "estimated_ltv") < 0)


def payment_reconciliation(
    items: DataFrame, summary: DataFrame, tolerance: Decimal = PAYMENT_TOLERANCE
) -> DataFrame:
    """Return orders whose payment and item totals differ by more than `tolerance`.

    `diff` holds the absolute difference. Orders missing either total are excluded.
    """
    return (
        order_balances(items, summary)
        .withColumn("diff", F.abs(overpayment_amount()))
        .filter(F.col("diff") > tolerance)
    )


def mart_coverage(rfm: DataFrame, churn: DataFrame, ltv: DataFrame) -> DataFrame:
    """Return one row per customer and coverage `problem`.

    The churn and LTV marts must contain the same customers, and the RFM mart a subset of them.
    """
    in_rfm = F.col("rfm")
    in_churn = F.col("churn")
    in_ltv = F.col("ltv")
    problems = F.array(
        F.when(in_churn & ~in_ltv, "churn_not_in_ltv"),
        F.when(in_ltv & ~in_churn, "ltv_not_in_churn"),
        F.when(in_rfm & ~in_churn, "rfm_not_in_churn"),
    )
    key_presence = compute_key_presence(
        [CUSTOMER_UNIQUE_ID], rfm=rfm, churn=churn, ltv=ltv
    )
    return key_presence.select(
        CUSTOMER_UNIQUE_ID, F.explode(problems).alias("problem")
    ).filter(F.isnotnull("problem"))
