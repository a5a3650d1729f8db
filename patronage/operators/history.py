"""Slowly changing dimension (SCD) Type 2 operators that track each version of a key and its validity period."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.keys import surrogate_key
from patronage.functions.times import timestamp_ntz_literal
from patronage.operators.running import with_running_aggregates
from patronage.scratch import materialize


def update_scd2_snapshot(
    history_df: DataFrame | None,
    source_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Merge `source_df`, which must have one row per key, into the SCD Type 2 history.

    A new key inserts a version. A change in a tracked column closes the open version at `as_of`
    (`valid_to` is exclusive) and inserts another. Untracked columns are included but do not trigger new versions.
    Keys missing from the source stay open, and null keys are dropped. A rerun with the same `as_of` corrects
    the versions it inserted. A change dated before the open version raises an error.
    """
    as_of_ts = timestamp_ntz_literal(as_of)
    source_df = source_df.filter(F.col(key).isNotNull())
    scd_metadata = {
        "scd_id": surrogate_key(key, as_of_ts),
        "updated_at": as_of_ts,
        "valid_from": as_of_ts,
        "valid_to": F.lit(None).cast("timestamp_ntz"),
    }
    candidates_df = source_df.withColumns(scd_metadata)
    if history_df is None:
        return candidates_df

    def build_version_struct(side: str, overrides: Mapping[str, Column]) -> Column:
        overrides = {key: F.col(key), **overrides}
        fields = (
            overrides.get(name, F.col(side)[name]).alias(name)
            for name in candidates_df.columns
        )
        return F.when(F.isnotnull(side), F.struct(*fields)).alias(side)

    # Reduce shuffle size by keeping the key out of the structs and deriving new SCD metadata after the join.
    non_key_cols = [name for name in candidates_df.columns if name != key]
    open_versions_df = history_df.filter(F.isnull("valid_to")).select(
        key, F.struct(*non_key_cols).alias("stored")
    )
    incoming_df = source_df.select(
        key,
        F.struct(*(name for name in non_key_cols if name not in scd_metadata)).alias(
            "seen"
        ),
    )
    joined_df = open_versions_df.join(incoming_df, key, "full").select(
        build_version_struct("stored", {}), build_version_struct("seen", scd_metadata)
    )

    existing = F.col("stored")
    incoming = F.col("seen")
    existing_values, incoming_values = (
        F.struct(*(side[name].alias(name) for name in tracked_cols))
        for side in (existing, incoming)
    )
    versions = (
        F.when(existing.isNull(), F.array(incoming))
        .when(
            incoming.isNull() | (existing_values == incoming_values), F.array(existing)
        )
        .when(
            existing["valid_from"] < as_of_ts,
            F.array(existing.withField("valid_to", as_of_ts), incoming),
        )
        .when(existing["valid_from"] == as_of_ts, F.array(incoming))
        .otherwise(
            F.raise_error(f"The history holds versions that are later than {as_of}.")
        )
    )
    return joined_df.select(F.inline(versions)).unionByName(
        history_df.filter(F.isnotnull("valid_to"))
    )


def join_as_of(
    facts_df: DataFrame, history_df: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Add a `version` struct with the history row valid for each fact's key at `timestamp_col`, or null.

    A range join would compare each fact with every version of its key. Instead, this unions both inputs and
    forward-fills the latest version onto each fact, so the work is linear even for a hot key with many versions.
    """
    version = F.col("version")
    is_fact = F.isnull("_opens")
    version_starts_df = history_df.select(
        key, F.col("valid_from").alias(timestamp_col), F.struct("*").alias("_opens")
    )
    timeline_df = materialize(
        facts_df.unionByName(version_starts_df, allowMissingColumns=True)
    )
    # The hash lets a hot key be split even when its facts share a timestamp.
    order_by = [timestamp_col, is_fact, F.xxhash64(*facts_df.columns)]
    matched_df = with_running_aggregates(
        timeline_df, [key], order_by, lasts={"version": F.col("_opens")}
    ).filter(is_fact)
    is_version_valid = version["valid_to"].isNull() | (
        version["valid_to"] > F.col(timestamp_col)
    )
    return matched_df.select(
        *facts_df.columns, F.when(is_version_valid, version).alias("version")
    )
