"""Joining many rows to a lookup table that may be too large to broadcast.

The lookup rows for a sample of the keys are broadcast. The sample has a fixed size, and favours the keys that most
rows carry. Only the rows that find nothing there are shuffled to the whole table, so luck changes no result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.scratch import materialize_as_parquet

BROADCAST_KEYS = 200_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, sample_from: DataFrame | None = None
) -> DataFrame:
    """A left join on `key`. With `sample_from`, a stored table with keys like those of `rows`, common keys stay put.

    That takes a few small jobs at once, and may read `rows` twice.
    """
    if sample_from is None:
        return rows.join(lookup, key, "left")
    if lookup.count() <= BROADCAST_KEYS:
        return rows.join(F.broadcast(lookup), key, "left")
    fraction = BROADCAST_KEYS / max(sample_from.count(), BROADCAST_KEYS)
    sampled = sample_from.select(key).sample(fraction, seed=0).distinct()
    common = F.broadcast(
        materialize_as_parquet(lookup.join(F.broadcast(sampled), key, "left_semi"))
    )
    return rows.join(common, key).unionByName(
        rows.join(common, key, "left_anti").join(lookup, key, "left")
    )
