from patronage.operators.joins import (
    null_safe_join,
    key_difference,
    key_symmetric_difference,
    left_join_skewed_right,
)
from patronage.operators.latest import get_latest_per_key, get_top_n_per_key
from tests.comparing import assert_same_rows


def test_null_safe_join_matches_null_keys(frame):
    left = frame("key string", ["a"], [None], [""])
    right = frame("key string, value int", (None, 1), ("A", 2))
    assert_same_rows(
        null_safe_join(left, right, ["key"], "left"),
        [("a", None), (None, 1), ("", None)],
    )


def test_left_join_skewed_right_matches_standard_left_join(frame):
    left = frame("key int", [1], [2])
    right = frame("key int, value int", (1, 7), (1, 7), (1, 8), (3, 9))
    assert_same_rows(
        left_join_skewed_right(left, right, ["key"]), left.join(right, "key", "left")
    )


def test_difference_and_symmetric_difference_return_distinct_keys(frame):
    left = frame("key int", [1], [1], [2], [None])
    right = frame("key int", [2], [3], [None])
    assert_same_rows(key_difference(left, right, ["key"]), [(1,)])
    assert_same_rows(
        key_symmetric_difference(left, right, ["key"]),
        [(1, "left_only"), (3, "right_only")],
    )


def test_latest_per_key_returns_entire_row_and_ranks_null_times_last(frame):
    df = frame(
        "key string, time int, id int, value string",
        *[
            ("a", 1, 1, "old"),
            ("a", 2, 2, "tied"),
            ("a", 2, 3, None),
            ("a", None, 4, "undated"),
        ],
        (None, None, 5, "only"),
    )
    assert_same_rows(
        get_latest_per_key(df, ["key"], ["time", "id"]),
        [("a", 2, 3, None), (None, None, 5, "only")],
    )


def test_top_n_per_key(frame):
    df = frame("key string, value int", ("a", 3), ("a", 1), ("a", 2), (None, 9))
    assert_same_rows(
        get_top_n_per_key(df, ["key"], ["value"], 2, "rank"),
        [("a", 1, 1), ("a", 2, 2), (None, 9, 1)],
    )
