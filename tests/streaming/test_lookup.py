import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patronage.streaming.lookup import BucketedLookup
from tests.comparing import assert_same_rows, reads_only_part_of


@pytest.fixture
def source(spark, tmp_path):
    """Return a function that overwrites one file with 100 keys and a null key, all with the given value, and returns a reader."""

    def write_source(value):
        path = tmp_path / "a source.parquet"
        pq.write_table(
            pa.table({"key": [*map(str, range(100)), None], "value": [value] * 101}),
            path,
        )
        os.utime(path, (value, value))
        return lambda: spark.read.parquet(str(path))

    return write_source


@pytest.fixture
def lookup(tmp_path):
    return lambda df: BucketedLookup(df, "key", f"{tmp_path}/lookup")


def test_lookup_reads_only_matching_buckets_without_scanning_source(
    source, lookup, frame
):
    source_df = source(1)()
    bucketed_lookup = lookup(source_df)
    with reads_only_part_of(bucketed_lookup.table):
        matched_df = bucketed_lookup.matching(
            frame("key string", ["7"], ["7"], ["unknown"], [None])
        )
    assert_same_rows(matched_df, [("7", 1)])
    assert not set(matched_df.inputFiles()) & set(source_df.inputFiles())


def test_restart_reuses_materialized_lookup(source, lookup):
    read_source = source(1)
    original_files = lookup(read_source()).table.read().inputFiles()
    assert sorted(lookup(read_source()).table.read().inputFiles()) == sorted(
        original_files
    )


def test_lookup_is_rebuilt_when_source_files_or_query_change(source, lookup, frame):
    batch_df = frame("key string", ["7"], ["new"])
    assert_same_rows(lookup(source(1)()).matching(batch_df), [("7", 1)])
    read_source = source(2)
    assert_same_rows(lookup(read_source()).matching(batch_df), [("7", 2)])
    assert_same_rows(
        lookup(read_source().selectExpr("key", "value + 1 AS value")).matching(
            batch_df
        ),
        [("7", 3)],
    )
    for value in (4, 5):
        bucketed_lookup = lookup(
            read_source().union(frame("key string, value long", ("new", value)))
        )
        assert_same_rows(bucketed_lookup.matching(batch_df), [("7", 2), ("new", value)])
    assert len(bucketed_lookup.table.unused_folders()) == 4


def test_empty_batch_or_lookup_returns_no_matches(source, lookup, frame):
    assert lookup(source(1)()).matching(frame("key string")).isEmpty()
    assert (
        lookup(frame("key string, value long"))
        .matching(frame("key string", ["7"]))
        .isEmpty()
    )
