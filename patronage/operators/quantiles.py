"""Exact quantile scores, equivalent to a global `ntile` without moving all rows to a single partition.

Only the bucket boundaries are looked up. Each row is then scored within its partition by comparing it
with those boundaries, so the full table is neither sorted nor shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.selection import MAX_SORTED_ROWS, SortOrder, find_keys_at_ranks


@dataclass(frozen=True)
class Measure:
    """A column to score. Null counts as lower than any value."""

    column: str
    higher_is_better: bool = True


def with_quantile_scores(
    df: DataFrame,
    measures: Mapping[str, Measure],
    tiebreaker_col: str,
    *,
    buckets: int = 5,
    where: Column | None = None,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Add one score column per entry in `measures`, ranging from 1 (worst) to `buckets` (best).

    Buckets are sized as evenly as possible, with larger ones first. Ties are broken by the unique column
    `tiebreaker_col`, so equal values can get different scores; the split is deterministic but
    arbitrary. Rows that do not match `where` are excluded from ranking and get null scores. `df` is scanned
    several times, so materialize it first, preferably as Parquet.
    """
    if buckets < 1:
        raise ValueError("There must be at least one bucket.")
    where = F.lit(True) if where is None else where
    eligible_df = df.filter(where)
    row_count = eligible_df.count()
    bucket_size, remainder = divmod(row_count, buckets)
    boundary_ranks = [
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, min(buckets, row_count))
    ]

    sort_orders = [
        SortOrder(
            measure.column, tiebreaker_col, descending=not measure.higher_is_better
        )
        for measure in measures.values()
    ]
    boundary_keys = find_keys_at_ranks(
        eligible_df, row_count, sort_orders, boundary_ranks, max_sorted_rows
    )
    return df.withColumns(
        {
            name: F.when(where, 1 + sort_order.keys_reached(df, keys))
            for name, sort_order, keys in zip(
                measures, sort_orders, boundary_keys, strict=True
            )
        }
    )
