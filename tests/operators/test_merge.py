from datetime import datetime, timedelta

import pytest

from patronage.operators.merge import (
    apply_edits,
    compute_change_set,
    filter_by_high_watermark,
    merge_upsert,
    update_matching,
)
from tests.comparing import assert_same_rows

KEY_VALUE_SCHEMA = "key string, value int"
DAYS = [datetime(2024, 3, day, 2, 30) for day in (9, 10, 11)]


def test_upsert_replaces_inserts_and_is_idempotent(frame):
    batch_df = frame(KEY_VALUE_SCHEMA, ("b", None), ("c", 4), ("c", 5))
    merged_df = merge_upsert(
        frame(KEY_VALUE_SCHEMA, ("a", 1), ("b", 2), ("b", 3)), batch_df, ["key"]
    )
    assert_same_rows(merged_df, [("a", 1), ("b", None), ("c", 4), ("c", 5)])
    assert_same_rows(merge_upsert(merged_df, batch_df, ["key"]), merged_df)


def test_update_does_not_insert_unmatched_rows(frame):
    updated_df = update_matching(
        frame(KEY_VALUE_SCHEMA, ("a", 1), ("b", 2)),
        frame(KEY_VALUE_SCHEMA, ("b", None), ("c", 4)),
        ["key"],
    )
    assert_same_rows(updated_df, [("a", 1), ("b", None)])


def test_applies_latest_edit_per_key(frame):
    edit_rows = [("a", 2, 5, 9), ("a", 3, 6, 1), ("a", 4, 6, 2), ("b", 5, 1, 3)]
    edits_df = frame(f"{KEY_VALUE_SCHEMA}, edited_at int, edit_id int", *edit_rows)
    assert_same_rows(
        apply_edits(frame(KEY_VALUE_SCHEMA, ("a", 1), ("a", 1)), edits_df, ["key"]),
        [("a", 4), ("b", 5)],
    )


@pytest.mark.parametrize(
    ("stored", "lookback", "expected"),
    [
        (DAYS[:2], None, DAYS[2:]),
        (DAYS[:2], timedelta(days=1), DAYS[1:]),
        ([], None, [*DAYS, None]),
        ([None], timedelta(days=1), [*DAYS, None]),
    ],
    ids=["strict", "lookback", "empty target", "no time stored"],
)
def test_filter_by_high_watermark(frame, stored, lookback, expected):
    source, target, expected = (
        frame("time timestamp_ntz", *zip(times))
        for times in ([*DAYS, None], stored, expected)
    )
    assert_same_rows(
        filter_by_high_watermark(source, target, "time", lookback), expected
    )


def test_change_set_excludes_unchanged_rows(frame):
    old_df = frame(KEY_VALUE_SCHEMA, ("same", None), ("changed", 1), ("gone", None))
    new_df = frame(KEY_VALUE_SCHEMA, ("same", None), ("changed", None), (None, 2))
    changes_df = compute_change_set(old_df, new_df, ["key"]).select(
        "key", "change_type", "old.value", "new.value"
    )
    expected = [
        ("changed", "update", 1, None),
        ("gone", "delete", None, None),
        (None, "insert", None, 2),
    ]
    assert_same_rows(changes_df, expected)
