from patronage.plans.comparison import differences
from tests.comparing import assert_same_rows

ROWS = "key string, city string, mean double"


def test_null_equals_only_null_and_doubles_may_differ_in_their_last_digits(frame):
    before = frame(
        ROWS,
        (None, None, 0.0),
        ("close", "x", 1.0),
        ("far", "x", 1.0),
        ("case", "x", 0.0),
        ("old", "x", 1),
    )
    after = frame(
        ROWS,
        (None, None, 0.0),
        ("close", "x", 1 + 1e-12),
        ("far", None, 1 + 1e-8),
        ("case", "X", None),
    )
    found = differences(
        before, after.union(frame(ROWS, ("new", None, None))), "key"
    ).drop("before", "after")
    changed = [(key, "changed", ["city", "mean"]) for key in ("far", "case")]
    assert_same_rows(found, [*changed, ("old", "removed", []), ("new", "added", [])])
