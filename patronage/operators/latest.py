"""Select the latest row or the top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values. Nulls sort lowest in each column.

    End `order_by` with a tiebreaker for deterministic results. This uses an aggregation, so each task
    shuffles only one row per key, and it also works on streaming DataFrames.
    """
    non_key_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*non_key_cols), F.struct(*order_by)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so a hot key cannot overload a single partition.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)
