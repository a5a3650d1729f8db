"""Heavy hitters from a frequent-items sketch."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql import quote_identifier
from patronage.sketches.merging import merge_group

# The sketch's count error is at most 3.5 * total_rows / num_counters. Allocating this many counters
# per candidate keeps the error well within the margin set by THRESHOLD_FACTOR.
COUNTERS_PER_HEAVY_HITTER = 40
# Scale the requested frequency threshold by this factor to prevent false negatives.
THRESHOLD_FACTOR = 0.75


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Find all values that occur in at least `min_share` of the column's non-null rows.

    Values below half that share are never included. Returns `key_value`, its `approx_rows` and the exact `total_rows`.
    """
    max_candidates = ceil(1 / (min_share * THRESHOLD_FACTOR))
    num_counters = max_candidates * COUNTERS_PER_HEAVY_HITTER
    merged_sketch = (
        df.filter(F.isnotnull(column))
        .groupBy(merge_group())
        .agg(
            F.expr(
                f"approx_top_k_accumulate({quote_identifier(column)}, {num_counters}) AS sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {max_candidates})")
    candidates = merged_sketch.select(
        F.inline(top_k).alias("key_value", "approx_rows"), "total_rows"
    )
    return candidates.filter(
        F.col("approx_rows") >= F.col("total_rows") * min_share * THRESHOLD_FACTOR
    )
