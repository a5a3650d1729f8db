"""Bloom filter pre-filtering, to avoid shuffling rows that cannot match in a join.

The other side's join keys are added to a Bloom filter, a bounded-size table of 64-bit words, and only the filter is
broadcast. It has no false negatives. Rows that pass it still go through the exact join, so a saturated filter
prunes fewer rows but does not affect the result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import null_safe_join
from patronage.scratch import materialize_as_parquet

# A 4 MB bit array. The low bits of a key's hash select the word; the bits at each offset select a bit within it.
WORDS = 1 << 19
BIT_OFFSETS = (32, 40, 48)


def flag_possible_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` that is false only if no row in `other_df` has the same keys. Matching is null-safe."""
    # Equal values of different types hash differently, so keys with mismatched types are left to the exact join.
    key_hash = F.xxhash64(
        F.lit(0),
        *(
            key
            for key in keys
            if df.schema[key].dataType == other_df.schema[key].dataType
        )
    )
    bit_positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in BIT_OFFSETS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_index = key_hash.bitwiseAND(WORDS - 1)
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter_df = other_df.groupBy(word_index.alias("_sieve_word")).agg(
        F.bit_or(mask).alias("_sieve_bits")
    )
    probed_df = df.join(
        F.broadcast(bloom_filter_df), word_index == F.col("_sieve_word"), "left"
    )
    return probed_df.withColumn(
        flag_column, F.col("_sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop(*bloom_filter_df.columns)


def sieve(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into definite non-matches and possible matches against `other_df`. Each output scans `df`."""
    flag_column = "_sieve_candidate"
    flagged_df = flag_possible_matches(df, other_df, keys, flag_column)
    return flagged_df.filter(~F.col(flag_column)).drop(flag_column), flagged_df.filter(
        flag_column
    ).drop(flag_column)


def matching(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi join with a Bloom pre-filter, so that few non-matching rows are shuffled. `other_df` is scanned twice."""
    _, candidates_df = sieve(df, other_df, keys)
    return null_safe_join(candidates_df, other_df, keys, "left_semi")


def flag_possible_duplicates(
    df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` that is false only if the row's key is unique. Only key hashes are shuffled."""
    hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys))
    duplicate_hashes_df = materialize_as_parquet(
        hashed_df.groupBy("_key_hash").count().filter("count > 1")
    )
    return flag_possible_matches(
        hashed_df, duplicate_hashes_df, ["_key_hash"], flag_column
    ).drop("_key_hash")


def split_possible_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with definitely unique keys and possible duplicates. Only key hashes are shuffled."""
    flag_column = "_sieve_candidate"
    flagged_df = flag_possible_duplicates(df, keys, flag_column)
    return flagged_df.filter(~F.col(flag_column)).drop(flag_column), flagged_df.filter(
        flag_column
    ).drop(flag_column)
