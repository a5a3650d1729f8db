from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.mining.category_sets import find_frequent_category_sets
from tests.comparing import assert_same_rows


def test_support_and_lift_match_hand_computed_values(frame):
    """Across eight baskets, category a appears in five, b and c in four each, and d in two."""
    baskets = ["abc", "abc", "abcd", "ab", "ad", "c", "e", "f"]
    purchases = [
        (f"p{index}", category)
        for index, basket in enumerate(baskets)
        for category in basket
    ]
    assert_same_rows(
        find_frequent_category_sets(
            frame(f"{CUSTOMER_UNIQUE_ID} string, category string", *purchases)
        ),
        [
            ("a|b", 2, 4, 0.5, 1.6),
            ("a|c", 2, 3, 0.375, 1.2),
            ("b|c", 2, 3, 0.375, 1.5),
            ("a|b|c", 3, 3, 0.375, 2.4),
        ],
    )
