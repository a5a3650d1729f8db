"""Deterministic surrogate keys and hash-based pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PLACEHOLDER = "_null_"


def surrogate_key(*parts: Column | str) -> Column:
    """Return the MD5 hash of the parts cast to strings and joined by `-`, with nulls encoded as `_null_`."""
    columns = [F.col(part) if isinstance(part, str) else part for part in parts]
    string_columns = [
        F.coalesce(column.cast("string"), F.lit(NULL_PLACEHOLDER)) for column in columns
    ]
    return F.md5(F.concat_ws("-", *string_columns))


def hash_fraction(key: Column | str, seed: str) -> Column:
    """Hash the key and seed to a deterministic value uniformly distributed over [0, 1)."""
    num_buckets = 2**40
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(num_buckets)) / num_buckets
