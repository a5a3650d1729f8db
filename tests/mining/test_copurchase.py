from itertools import permutations

import numpy as np
import pytest

from patronage.mining import copurchase
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "min_hot_rows", [1, 10**6], ids=["hot basket split", "no key hot"]
)
def test_pagerank_with_large_baskets_matches_adjacency_matrix_reference(
    frame, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(copurchase, "MIN_HOT_ROWS", min_hot_rows)
    num_products, iterations = 220, 3
    baskets = [range(200), range(130, 219), [0, 219], [0, 219, 64]]
    adjacency = np.zeros((num_products, num_products))
    for basket in baskets:
        for a, b in permutations(basket, 2):
            adjacency[a, b] += 1
    ranks = np.full(num_products, 1 / num_products)
    for _ in range(iterations):
        ranks = 0.15 / num_products + 0.85 * adjacency @ (ranks / adjacency.sum(axis=1))

    items = [
        (str(order), str(product))
        for order, basket in enumerate(baskets)
        for product in basket
    ]
    isolated_items = [
        ("alone", "x"),
        ("alone", "x"),
        ("alone", None),
        (None, "y"),
        (None, "z"),
    ]
    items_df = frame(
        "order_id string, product_id string", *items, *items[:9], *isolated_items
    )
    expected = [
        (str(product), np.count_nonzero(adjacency[product]), ranks[product])
        for product in range(num_products)
    ]
    assert_same_rows(copurchase.compute_copurchase_rank(items_df, iterations), expected)
