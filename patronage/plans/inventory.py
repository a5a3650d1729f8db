"""Profile a namespace's published tables and views: row counts, control totals and a data dictionary."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID, STATE
from patronage.functions.numbers import zero_if_null
from patronage.operators.frames import (
    create_local_dataframe,
    union_all,
    union_with_label,
)
from patronage.plans import lineage
from patronage.plans.glossary import meaning
from patronage.quality.model_checks import MODEL_CHECKS, PRIMARY_KEYS
from patronage.sources.namespace import Namespace

KEY_COLUMNS = {
    **PRIMARY_KEYS,
    "stg_order_items": "order_id",
    "stg_order_payments": "order_id",
    lineage.HISTORY_MODEL: CUSTOMER_UNIQUE_ID,
}

# A table's control total is the sum of the first of these columns found in its schema.
CONTROL_TOTAL_COLUMNS = (
    "item_total",
    "price",
    "payment_value",
    "lifetime_spend",
    "monetary",
    "historical_ltv",
)

DICTIONARY_SCHEMA = (
    "model string, model_description string, parents string, position int, column_name string, meaning string, "
    "data_type string, checks string"
)


def count_rows(namespace: Namespace, tables: Collection[str]) -> DataFrame:
    """Return the `row_count` for each `table_name`."""
    return _aggregate_tables(namespace, tables, lambda table, df: F.lit(None))


def count_keys(namespace: Namespace, models: Collection[str]) -> DataFrame:
    """Return each model's row count and the number of distinct non-null values in its key column."""
    distinct_keys = F.count_distinct("value").alias("distinct_keys")
    return _aggregate_tables(
        namespace, models, lambda model, df: F.col(KEY_COLUMNS[model]), distinct_keys
    )


def build_model_inventory(namespace: Namespace, models: Collection[str]) -> DataFrame:
    """Return each model's materialization (view or table), row count and distinct key count."""
    views = namespace.spark.sql(f"SHOW VIEWS IN {namespace.name}").collect()
    model = F.col("table_name")
    materialization = F.when(
        model.isin([view.viewName for view in views if not view.isTemporary]), "view"
    ).otherwise("table")
    return count_keys(namespace, models).select(
        model.alias("model"),
        materialization.alias("kind"),
        "row_count",
        "distinct_keys",
    )


def read_customer_profiles(namespace: Namespace) -> DataFrame:
    """Join the stored marts and item table aggregates into one profile per customer with a non-null ID."""
    read = namespace.read
    item_stats_df = (
        read(lineage.ITEMS_MODEL)
        .join(read("customer_orders"), "order_id")
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.count("*").alias("item_rows"),
            F.count("product_category_name_english").alias("translated_items"),
            F.sum("item_total").alias("items_total"),
        )
    )
    return (
        read("dim_customers")
        .select(CUSTOMER_UNIQUE_ID, STATE, "last_order_date", "lifetime_order_count")
        .join(
            read("customer_rfm").select(CUSTOMER_UNIQUE_ID, "rfm_segment"),
            CUSTOMER_UNIQUE_ID,
            "left",
        )
        .join(
            read("customer_churn_risk").select(
                CUSTOMER_UNIQUE_ID,
                "recency_days",
                "avg_review_score",
                "churn_risk_tier",
            ),
            CUSTOMER_UNIQUE_ID,
        )
        .join(read("customer_ltv"), CUSTOMER_UNIQUE_ID)
        .join(item_stats_df, CUSTOMER_UNIQUE_ID, "left")
        .withColumns({name: zero_if_null(name) for name in item_stats_df.columns[1:]})
    )


def compute_control_totals(namespace: Namespace, tables: Collection[str]) -> DataFrame:
    """Return each table's row count and monetary total, for reconciling a refresh against its sources."""

    def get_amount_column(table: str, df: DataFrame) -> Column:
        return next(
            (F.col(column) for column in CONTROL_TOTAL_COLUMNS if column in df.columns),
            F.lit(None),
        )

    return _aggregate_tables(
        namespace,
        tables,
        get_amount_column,
        F.sum("value").cast("decimal(38,2)").alias("control_total"),
    )


def data_dictionary(namespace: Namespace, models: Collection[str]) -> DataFrame:
    """Return one row per model column, with its description, lineage, data type, checks, and row and null counts."""
    model_dfs = {model: namespace.read(model) for model in models}
    entries = [
        (
            model,
            lineage.DESCRIPTIONS[model],
            ", ".join(lineage.PARENTS.get(model, ())),
            position,
            column,
            meaning(model, column),
            data_type,
            ", ".join(
                sorted(
                    check.name
                    for check in MODEL_CHECKS
                    if (check.model, check.column) == (model, column)
                )
            ),
        )
        for model, df in model_dfs.items()
        for position, (column, data_type) in enumerate(df.dtypes)
    ]

    def count_nulls(df: DataFrame) -> DataFrame:
        null_counts_sql = ", ".join(
            f"count_if({column} IS NULL)" for column in df.columns
        )
        counts_df = df.selectExpr(
            "count(*) AS row_count", f"array({null_counts_sql}) AS nulls"
        )
        return counts_df.selectExpr(
            "row_count", "posexplode(nulls) AS (position, null_count)"
        )

    metadata_df = create_local_dataframe(namespace.spark, entries, DICTIONARY_SCHEMA)
    null_counts_df = union_with_label(
        "model", {model: count_nulls(df) for model, df in model_dfs.items()}
    )
    return metadata_df.join(null_counts_df, ["model", "position"]).select(
        *metadata_df.columns, "row_count", "null_count"
    )


def _aggregate_tables(
    namespace: Namespace,
    tables: Collection[str],
    get_value_column: Callable[[str, DataFrame], Column],
    *aggregates: Column,
) -> DataFrame:
    """Compute each table's row count and `aggregates` over its `value` column in a single aggregation.

    A sentinel row per table ensures that empty tables appear in the result.
    """

    def select_values(table: str) -> DataFrame:
        df = namespace.read(table)
        return df.select(F.lit(table), F.lit(True), get_value_column(table, df)).toDF(
            "table_name", "is_row", "value"
        )

    sentinel_df = create_local_dataframe(
        namespace.spark,
        [(table, False) for table in tables],
        "table_name string, is_row boolean",
    )
    return (
        union_all(
            [*map(select_values, tables), sentinel_df], allow_missing_columns=True
        )
        .groupBy("table_name")
        .agg(F.count_if("is_row").alias("row_count"), *aggregates)
    )
