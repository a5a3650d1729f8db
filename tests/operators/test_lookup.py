import pytest

from patronage.operators import lookup
from tests.comparing import assert_same_rows
from tests.volumes import SINGLE_PASS_BYTES, ROWS, filler, shuffles_less_than


@pytest.mark.parametrize("broadcast_keys", [1, 4, 100])
def test_lookup_matches_left_join_for_any_broadcast_limit(
    frame, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(lookup, "BROADCAST_KEYS", broadcast_keys)
    df = frame("key string", *zip(["a", "a", "a", "twice", "blank", "unknown", None]))
    lookup_df = frame(
        "key string, size int",
        ("a", 1),
        ("twice", 2),
        ("twice", 3),
        ("blank", None),
        (None, 4),
        ("idle", 5),
    )
    expected = [
        *[("a", 1)] * 3,
        ("twice", 2),
        ("twice", 3),
        ("blank", None),
        ("unknown", None),
        (None, None),
    ]
    assert_same_rows(lookup.join_lookup(df, lookup_df, "key", sample_from=df), expected)


def test_large_lookup_join_avoids_shuffle_for_frequent_keys(spark, frame, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_KEYS", 20)
    keys = [0 if n % 10 else n for n in range(ROWS)]
    df = frame(
        "key int, note string", *((key, filler(n)) for n, key in enumerate(keys))
    )
    lookup_df = frame("key int, size int", *((n, n) for n in range(ROWS)))
    with shuffles_less_than(spark, SINGLE_PASS_BYTES / 4):
        joined_rows = lookup.join_lookup(df, lookup_df, "key", sample_from=df).collect()
    assert sorted(row.size for row in joined_rows) == sorted(keys)
