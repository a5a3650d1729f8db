from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from patronage.operators.history import join_as_of, update_scd2_snapshot
from tests.comparing import assert_same_rows

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def advance(frame):
    def apply_snapshot(history_df, as_of, *rows):
        return update_scd2_snapshot(
            history_df,
            frame("key string, city string, zip string", *rows),
            "key",
            ["city"],
            as_of,
        )

    return apply_snapshot


def select_version_columns(history_df):
    return history_df.select("key", "city", "zip", "valid_from", "valid_to")


def test_only_tracked_column_changes_create_new_versions(advance):
    initial_df = advance(
        None,
        JANUARY,
        ("mover", "x", "1"),
        ("stayer", None, "1"),
        ("gone", "x", "1"),
        (None, "x", "1"),
    )
    current_rows = [("mover", None, "2"), ("stayer", None, "2"), ("new", "y", "3")]
    updated_df = advance(initial_df, FEBRUARY, *current_rows)
    expected = [
        ("mover", "x", "1", JANUARY, FEBRUARY),
        ("mover", None, "2", FEBRUARY, None),
        ("stayer", None, "1", JANUARY, None),
        ("gone", "x", "1", JANUARY, None),
        ("new", "y", "3", FEBRUARY, None),
    ]
    assert_same_rows(select_version_columns(updated_df), expected)
    assert updated_df.select("scd_id").distinct().count() == len(expected)
    assert_same_rows(advance(updated_df, FEBRUARY, *current_rows), updated_df)


def test_rerun_at_same_timestamp_overwrites_version(advance):
    corrected_df = advance(
        advance(None, JANUARY, ("a", "x", "1")), JANUARY, ("a", "y", "1")
    )
    assert_same_rows(
        select_version_columns(corrected_df), [("a", "y", "1", JANUARY, None)]
    )


def test_rejects_backdated_change(advance):
    with pytest.raises(SparkRuntimeException, match="later than"):
        advance(
            advance(None, MARCH, ("a", "x", "1")), JANUARY, ("a", "y", "1")
        ).collect()


def test_as_of_join_includes_valid_from_and_excludes_valid_to(advance, frame):
    history_df = advance(
        advance(None, FEBRUARY, ("a", "x", "1")), MARCH, ("a", "y", "1")
    )
    facts_df = frame(
        "key string, time timestamp_ntz",
        ("a", JANUARY),
        ("a", FEBRUARY),
        ("a", MARCH),
        ("b", MARCH),
    )
    joined_df = join_as_of(facts_df, history_df, "key", "time").select(
        "key", "time", "version.city"
    )
    assert_same_rows(
        joined_df,
        [
            ("a", JANUARY, None),
            ("a", FEBRUARY, "x"),
            ("a", MARCH, "y"),
            ("b", MARCH, None),
        ],
    )
