"""Helpers for creating and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union the DataFrames by column name."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There are no frames to unite.")
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps the query plan shallow, so analysis stays fast with many DataFrames.
    midpoint = len(dfs) // 2
    left_df, right_df = (
        union_all(half, allow_missing_columns)
        for half in (dfs[:midpoint], dfs[midpoint:])
    )
    return left_df.unionByName(right_df, allow_missing_columns)


def union_with_label(label: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a column named by `label` that holds each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs_by_name.items()
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with size statistics available to the query planner."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
