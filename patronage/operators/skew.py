"""Data skew detection: find hot keys that have too many rows for a single task."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.session import get_shuffle_partitions

# A key with fewer rows fits easily in one task, regardless of its share of the table.
MIN_HOT_ROWS = 10_000
# Expected number of sampled rows for a key at the threshold. Determines the sampling fraction.
HOT_KEY_SAMPLE_HITS = 100


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = MIN_HOT_ROWS
) -> list[int]:
    """Return the hashes of keys that would each roughly fill a shuffle partition, estimated from a sample.

    The number of hot keys therefore never exceeds the partition count. Null is treated as a regular key.
    The result is approximate, so use it only to choose between equivalent query plans.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = min(HOT_KEY_SAMPLE_HITS / min_rows, 1.0)
    sample_df = df.select(F.xxhash64(*keys).alias("hash")).sample(fraction, seed=0)
    counts_df = (
        sample_df.rollup("hash").count().filter(F.col("count") >= fraction * min_rows)
    )
    top_counts = dict(counts_df.orderBy(F.desc("count")).take(num_partitions + 1))
    sample_size = top_counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in top_counts.items()
        if count * num_partitions >= sample_size
    ]


def is_hot_key(keys: Sequence[str], hot_key_hashes: Collection[int]) -> Column:
    """Return a predicate that is true for rows whose key hash was returned by `find_hot_keys`."""
    return F.xxhash64(*keys).isin(list(hot_key_hashes))
